"""Repairing the structure of conversations by their cheapest edits, found by an auction for shortest paths."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.storage import stored
from cairn.llm.text import SPACES

# After nothing, a system turn, a user turn, an assistant turn. A conversation may end after nothing or an answer.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = START, ASSISTANT
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which ties are settled
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt "
PIECE_BITS = 12
STRIDE = 16
ROWS_AT_ONCE = 10_000
EDITS = "place long, edit string, position long, new_role string, cost long"


def _after(state: int, initial: str) -> int | None:
    """The state after a turn of this role, None if it may not come here."""
    if initial == "s":
        return SYSTEM if state == START else None
    return {"u": USER, "a": ASSISTANT}.get(initial) if (initial == "a") == (state == USER) else None


class Lattice:
    """All ways to edit a conversation into a legal one: a node for each number of turns read and state.

    `marks` has two letters a turn: the initial of its role and its fault. A node's price never exceeds its
    distance to the end. Where it equals that distance, the node is settled.
    """

    def __init__(self, marks: str):
        self.turns = [marks[i:i + 2] for i in range(0, len(marks), 2)]
        self.end = 4 * len(self.turns) + 4
        self.prices = [0] * (self.end + 1)
        self.settled = {self.end}
        # From the last turns to the first, so that no search goes further than some turns ahead. No way from
        # before them is shorter than the shortest from them, so prices start there.
        for turn in range(len(self.turns) // STRIDE * STRIDE, 0, -STRIDE):
            least = min(self.distance(4 * turn + state) for state in range(4))
            self.prices[4 * (turn - STRIDE):4 * turn] = [least] * (4 * STRIDE)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(edit, cost, next node) in the order of the edits' letters."""
        turn, state = divmod(node, 4)
        wanted = ASSISTANT if state == USER else USER
        insert = INSERT, COST[INSERT], 4 * turn + wanted
        if turn == len(self.turns):
            return [("", 0, self.end), insert] if state in MAY_END else [insert]
        initial, fault = self.turns[turn]
        found = [(DELETE, COST[DELETE], node + 4), insert]
        if fault not in (BLANK, DUPLICATE):
            more, kept = TRUNCATED_COST * (fault == TRUNCATED), _after(state, initial)
            if kept is not None:
                found.append((KEEP, COST[KEEP] + more, 4 * turn + 4 + kept))
            found.append((REROLE, COST[REROLE] + more, 4 * turn + 4 + wanted))
        return found

    def distance(self, node: int) -> int:
        """The cost of the cheapest way from a node to the end.

        A path grows from the node along the arcs that its last node's price pays for. Where none is, that price
        rises to what the cheapest costs and the path shrinks by one node.
        """
        prices, path = self.prices, [node]
        while path[-1] not in self.settled:
            last = path[-1]
            best, following = min((cost + prices[j], j) for _, cost, j in self.arcs(last))
            if prices[last] == best:
                path.append(following)
            else:
                prices[last] = best
                if len(path) > 1:
                    path.pop()
        self.settled.update(path)
        return prices[node]

    def edits(self) -> list[tuple[str, int, int]]:
        """(edit, cost, state after it) of the cheapest way; of equally cheap ones, that with the least letters.

        Every arc of a cheapest way is tight: the prices of its ends differ by its cost.
        """
        node, found = START, []
        while node != self.end:
            here = self.distance(node)
            edit, cost, node = next(arc for arc in self.arcs(node) if here == arc[1] + self.distance(arc[2]))
            if edit:
                found.append((edit, cost, node % 4))
        return found


@functools.lru_cache(maxsize=50_000)
def cheapest_edits(marks: str) -> tuple[tuple[str, int, int], ...]:
    """`Lattice.edits`, remembered, as many short conversations have the same marks."""
    return tuple(Lattice(marks).edits())


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of each conversation."""
    for batch in batches:
        rows: list[tuple] = []
        for conversation, pieces in zip(batch["conv_id"].to_pylist(), batch["pieces"]):
            pieces = pieces.as_py()
            positions = (p["position"] + i for p in pieces for i in range(len(p["marks"]) // 2))
            marks = "".join(p["marks"] for p in pieces)
            for place, (edit, cost, state) in enumerate(
                    cheapest_edits(marks) if len(marks) < 100 else Lattice(marks).edits()):
                # Inserted turns get numbers that no turn has, different ones so that the join spreads them.
                position = next(positions) if edit != INSERT else -1 - pieces[0]["position"] - place
                role = ("user" if state == USER else "assistant") if edit in (INSERT, REROLE) else None
                rows.append((conversation, place, edit, position, role, cost))
                if len(rows) == ROWS_AT_ONCE:
                    yield _record_batch(rows, batch.schema.field("conv_id").type)
                    rows = []
        yield _record_batch(rows, batch.schema.field("conv_id").type)


def _record_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["conv_id", "place", "edit", "position", "new_role", "cost"])


def _marked(turns: DataFrame) -> DataFrame:
    """The turns in order, numbered, each with its first fault."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    # Sorted over all tasks, so that a long conversation is spread over several.
    ordered = stored(filled.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text")
                     .withColumn("position", F.monotonically_increasing_id())
                     .withColumn("said", F.md5(F.concat("role", F.lit(":"), "text"))), "ordered-turns")
    first = stored(ordered.groupBy("conv_id", "said").agg(F.min("position").alias("first")), "first-turns")
    last_letter = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = (F.when(last_letter == "", BLANK).when(F.col("position") > F.col("first"), DUPLICATE)
             .when(~last_letter.isin(*".!?"), TRUNCATED).otherwise(SOUND))
    same = ordered["conv_id"].eqNullSafe(first["conv_id"]) & (ordered["said"] == first["said"])
    return stored(ordered.join(first, same).select(ordered["conv_id"], "turn", "role", "text", "position", fault.alias("fault")),
                  "marked-turns")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation legal: nothing, or a system turn at most and then questions
    of the user, each with an answer of the assistant.

    `turns` has conv_id, turn (its number), role and text. Returns one row for each edit, in the order of `place`
    within its conversation: conv_id, place, edit, cost, turn, role and text as they were, fault and new_role.

    Edits: K keeps a turn (costs 0), R makes it one of the user or assistant (1), D deletes it (2), I inserts an
    empty one (5). A role counts by its initial. Faults: `b` (no text but white space) and `d` (role and text
    occurred before) demand D; `t` (doesn't end in ``.``, ``!`` or ``?``) costs 5 more unless deleted. Of equally
    cheap ways, that with the least letters is taken.

    * A null role or text counts as one space. Turns without a number come first; turns of the same number follow
      each other by role and text. Rows without a conversation form one.
    * Repeated rows are duplicates. No rows in, no rows out. Further columns are ignored.
    * Texts stay spread over all tasks. The search of a conversation takes two letters a turn.
    """
    marked = _marked(turns)
    initial = F.substring("role", 1, 1)
    mark = F.concat(F.when(initial.isin(*"sua"), initial).otherwise("-"), "fault")
    in_order = F.sort_array(F.collect_list(F.struct("position", mark.alias("mark"))))
    pieces = marked.groupBy("conv_id", F.shiftright("position", PIECE_BITS).alias("piece")).agg(
        F.min("position").alias("position"), F.array_join(F.transform(in_order, lambda t: t["mark"]), "").alias("marks"))
    signatures = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "marks"))).alias("pieces"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    edits = signatures.mapInArrow(_planned, f"conv_id {id_type}, {EDITS}")
    return edits.join(marked.drop("conv_id"), "position", "left").select(
        "conv_id", "place", "edit", "cost", "turn", "role", "text", "fault", "new_role")


class _Summary:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conversation):
        self.conversation, self.edits, self.digest = conversation, [], hashlib.sha256()
        self.cost = self.illegal = self.distinct = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED, SOUND, None), 0)
        self.first = self.turn = self.initial = None
        self.lines = False

    def add(self, edit: str, cost: int, turn: int | None, role: str | None, text: str | None, fault: str | None,
            new_role: str | None) -> None:
        self.edits.append(edit)
        self.cost += cost
        self.faults[fault] += 1
        if edit != INSERT:
            if self.initial is not None:
                self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.distinct = turn, self.distinct + 1
        if edit != DELETE:
            line = f"{new_role or role}:{text or ''}"
            self.digest.update(("\n" * self.lines + line).encode("utf-8", "surrogatepass"))
            self.lines = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conversation, gaps, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal,
                self.cost, "".join(self.edits), self.digest.hexdigest())


SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of `repair_conversations`.

    Returns conv_id; gaps (numbers missing between its first and last turn); blank, duplicate and truncated (turns
    with that fault); illegal (neighbours whose roles may not follow each other); cost; audit (its edits' letters);
    repaired_sha256 (digest of its repaired turns as lines ``role:text``).

    A conversation's turns pass through one task in order, one batch at a time, as a digest demands it.
    """
    columns = ["edit", "cost", "turn", "role", "text", "fault", "new_role"]
    id_type = edits.schema["conv_id"].dataType

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conversation, *row in zip(*(batch[c].to_pylist() for c in ["conv_id", *columns])):
                if current is None or current.conversation != conversation:
                    if current:
                        done.append(current.row())
                    current = _Summary(conversation)
                current.add(*row)
            yield as_batch(done)
        if current:
            yield as_batch([current.row()])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        from pyspark.sql.pandas.types import to_arrow_type
        types = [to_arrow_type(id_type), *[pa.int64()] * 6, pa.string(), pa.string()]
        names = ["conv_id", *(c.split()[0] for c in SUMMARY.split(", "))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 9, types)], names)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", *columns).mapInArrow(
        summarize, f"conv_id {id_type.simpleString()}, {SUMMARY}")
