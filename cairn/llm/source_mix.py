"""Mixing sources to target weights by pivotal dependent rounding."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cairn.llm.storage import stored
from cairn.llm.text import WORD, text_or_empty

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
BUCKET_ROWS = 5000
TREE_FAN_IN = 64


def mixture_targets(sources: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
                    max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to a table of one row per source (source, source_size).

    Sources in code-point order, null last, get the weights in turn and share `total_share` times the
    sum of all sizes. No target exceeds `max_repeats` times its source's size; what is cut off goes to
    the others by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)).cast("int") + 1)
    table = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Every source gets `level` times its weight or its cap, whichever is less. In order of cap / weight,
    # the level is found at the first source that stays below its cap; after it, it only falls.
    fill = Window.orderBy("full_at", F.col("source").isNull(), "source")
    rest = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    capped = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    table = (table.withColumn("full_at", F.col("cap") / F.col("weight"))
             .withColumn("total", F.sum("source_size").over(everything) * total_share)
             .withColumn("level", (F.col("total") - capped) / rest))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return table.withColumn("target", F.least("cap", F.coalesce(level, F.lit(math.inf)) * F.col("weight"))).select(
        "source", "source_size", "n_docs", "target")


def settle_pairs(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Pivotal rounding: one chance after another becomes 0 or 1, at most one stays between.

    The open document meets the next one. Mass (chance times size) moves from one to the other until one
    of the two is settled; the direction is drawn so that each chance keeps its expected value. The sum
    of chance times size never changes.
    """
    out = chances.astype(float).tolist()
    sizes = sizes.astype(float).tolist()
    held = 0
    for new, draw in enumerate(draws.tolist()[1:], start=1):
        if not 0 < out[held] < 1:
            held = new
            continue
        p, q, a, b = out[held], out[new], sizes[held], sizes[new]
        to_held, to_new = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draw * (to_held + to_new) < to_new:
            held_settles = (1 - p) * a <= q * b
            p, q = (1.0, q - to_held / b) if held_settles else (p + to_held / a, 0.0)
        else:
            held_settles = p * a <= (1 - q) * b
            p, q = (0.0, q + to_new / b) if held_settles else (p - to_new / a, 1.0)
        out[held], out[new] = p, q
        if held_settles:
            held = new
    return np.clip(out, 0, 1)


def _settling(last: bool) -> Callable[[pa.Table], pa.Table]:
    def settle(table: pa.Table) -> pa.Table:
        # Long documents first: the one left open at the end is then mostly a short one.
        table = table.sort_by([("size", "descending"), ("key", "ascending")])
        draws = table["draw"].to_numpy()
        chances = settle_pairs(table["chance"].to_numpy(), table["size"].to_numpy(), draws)
        if last:
            chances = np.round(chances)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances.astype(float)))

    return settle


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Decide how often each document enters a mix in which every source meets its target size.

    A source is taken target / size times: each document the whole number of times below that, and once
    more by a rounding in which documents trade their chances, so that a source's taken words differ from
    its target by at most half a document. Returns one row per input row: doc_id, size (words), source_size,
    target, copies, taken (copies * size).

    * A null or blank text has size 0 and is never taken; a source of only such texts has target 0.
    * Rows with a null source form one source, the last.
    * Repeated rows are rounded one by one. Equal input gives equal results, however it is partitioned.
    * No rows in, no rows out. Further columns of `docs` are ignored.
    """
    return _mixed(docs, weights, total_share, max_repeats, id_col, text_col, source_col, bucket_rows, {})


def _mixed(docs: DataFrame, weights: tuple, total_share: float, max_repeats: int, id_col: str, text_col: str,
           source_col: str, bucket_rows: int, further: dict[str, Column]) -> DataFrame:
    """The rows of `mix_sources` with further columns, computed from those of `docs`."""
    sized = stored(docs.select(
        *[column.alias(name) for name, column in further.items()],
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.regexp_count(text_or_empty(F.col(text_col)), F.lit(WORD)).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(mixture_targets(sources, weights, total_share, max_repeats)
                     .withColumn("buckets", F.ceil(F.col("n_docs") / bucket_rows).cast("int"))
                     .withColumnRenamed("source", "of"), "targets")
    share = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size"), 12)).otherwise(0.0)
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "n_docs")
            .withColumn("key", F.xxhash64("doc_id"))
            .withColumn("bucket", F.pmod("key", "buckets").cast("int"))
            .withColumn("copies", F.when(F.col("size") > 0, F.floor(share)).otherwise(0))
            .withColumn("chance", F.when(F.col("size") > 0, share - F.floor(share)).otherwise(0.0)))

    # A reduction tree: every bucket leaves at most one open document, and these meet in fewer buckets.
    buckets = targets.agg(F.max("buckets")).first()[0] or 1
    done = []
    level = 0
    while True:
        last = buckets == 1
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(level), "key", "size"), 11) * F.lit(2.0 ** -53)
        rows = rows.withColumn("draw", draw)
        rows = stored(rows.groupBy("source", "bucket").applyInArrow(_settling(last), rows.schema), "mix")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(rows.where(~is_open))
        if last:
            break
        buckets = math.ceil(buckets / TREE_FAN_IN)
        rows = rows.where(is_open).withColumn("bucket", F.floor(F.col("bucket") / TREE_FAN_IN).cast("int"))
        level += 1
    copies = F.col("copies") + F.col("chance").cast("long")
    return functools.reduce(DataFrame.unionByName, done).select(
        *further, "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE,
             max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The mix itself: each row of `docs`, all columns, as often as `mix_sources` takes its document.

    Rows without words are left out. Rows of one id, source and text are one document: it comes as often as all
    of them are taken, with the further columns of one of them.
    """
    # Joined by id, source and text, as ids can be missing or repeated. Within a struct, nulls are equal.
    key = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                   F.unhex(F.sha2(text_or_empty(F.col(text_col)), 256)).alias("digest"))
    copies = (_mixed(docs, weights, total_share, max_repeats, id_col, text_col, source_col, bucket_rows, {"__key": key})
              .where("copies > 0").groupBy("__key").agg(F.sum("copies").alias("__copies")))
    return (docs.withColumn("__key", key).join(copies, "__key").dropDuplicates(["__key"])
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies"))))
            .drop("__key", "__copies", "__copy"))
