"""Conversation repair against a search that keeps the best way to each state, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

from cairn.llm import conversation_repair as repair

SPACES = " \t\n\x0b\x0c\r"
COLUMNS = "conv_id long, turn long, role string, text string, position int, fault int"


def with_inserts(best: dict) -> dict:
    """Also the states reached by inserted turns. States are the initials so far, in short: '', s, u or a."""
    best = dict(best)
    for _ in range(4):
        for state, (cost, audit, turns) in list(best.items()):
            new = "a" if state == "u" else "u"
            way = cost + 5, audit + "I", turns + ((new, None),)
            best[new] = min(best.get(new, way), way, key=lambda w: w[:2])
    return best


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Cost, audit and (new initial, place) of the turns that stay, of (initial, fault)."""
    best = {"": (0, "", ())}
    for place, (initial, fault) in enumerate(turns):
        following: dict = {}
        for state, (cost, audit, kept) in with_inserts(best).items():
            wanted, more = "a" if state == "u" else "u", 5 * (fault == "t")
            ways = [(state, 2, "D", ())]
            if fault not in ("b", "d"):
                ways.append((wanted, 1 + more, "R", ((wanted, place),)))
                if initial == wanted or initial == "s" and state == "":
                    ways.append((initial, more, "K", ((None, place),)))
            for new, extra, edit, turn in ways:
                way = cost + extra, audit + edit, kept + turn
                following[new] = min(following.get(new, way), way, key=lambda w: w[:2])
        best = following
    return min((w for s, w in with_inserts(best).items() if s in ("", "a")), key=lambda w: w[:2])


def test_auction_finds_the_cheapest_edits():
    rng = random.Random(3)
    for _ in range(500):
        turns = [(rng.choice("suuaa-"), rng.choice("bdtt     ")) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17, 40]))]
        edits = repair.Lattice("".join(map("".join, turns))).edits()
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == plain_repair(turns)[:2], turns


def test_long_conversation_takes_linear_time():
    """With prices that start at zero, this many turns would take minutes."""
    rng = random.Random(3)
    edits = repair.Lattice("".join(rng.choice("sua-") + rng.choice("bdt  ") for _ in range(20_000))).edits()
    assert sum(e[0] != "I" for e in edits) == 20_000


def made_up_conversations() -> list[tuple]:
    rng = random.Random(9)
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randint(1, 12)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Made up.", "Why? ", "no end", "", " \n", "Yes!\t", None, f"Turn {turn}."])
            rows += [(conversation, rng.choice([turn, turn, turn + 3, None]), role, text, 1, 1)] * rng.choice([1, 1, 1, 2])
    # One long conversation, spread over several tasks and pieces.
    return rows + [(99, t, "user" if t % 2 else "assistant", f"Turn {t // 3}.", 1, 1) for t in range(9000)]


def test_conversations(spark):
    rows = made_up_conversations()
    edits = repair.repair_conversations(spark.createDataFrame(rows, COLUMNS).repartition(4))
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.summarize_repairs(edits).collect()}
    conversations: dict = {}
    for conversation, turn, role, text, *_ in rows:
        blank = lambda x: " " if x is None else x
        conversations.setdefault(conversation, []).append((turn is not None, turn or 0, blank(role), blank(text)))
    assert got.keys() == conversations.keys()
    for conversation, turns in conversations.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            text_only = text.strip(SPACES)
            faults.append("b" if not text_only else "d" if (role, text) in seen else "t" if text_only[-1] not in ".!?" else " ")
            seen.add((role, text))
        initials = [role[:1] for _, _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for known, t, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        summary = gaps, *(faults.count(f) for f in "bdt"), illegal
        assert got[conversation][:5] == summary, conversation
        if len(turns) < 1000:
            cost, audit, kept = plain_repair([(i if i in ("s", "u", "a") else "-", f) for i, f in zip(initials, faults)])
            names = {"u": "user", "a": "assistant"}
            lines = [f"{names.get(new) or turns[at][2]}:{'' if at is None else turns[at][3]}" for new, at in kept]
            assert got[conversation][5:] == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_no_conversations(spark):
    edits = repair.repair_conversations(spark.createDataFrame([], COLUMNS))
    assert edits.count() == 0
    assert repair.summarize_repairs(edits).count() == 0
