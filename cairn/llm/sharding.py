"""Placing documents in shards by jump consistent hashing (Lamping and Veach, 2014)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from cairn.llm.storage import stored
from cairn.llm.text import text_or_empty

SLOT_BINS = 1024


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: with one more shard, a key stays or moves to the new one."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    jump = np.zeros(len(keys), np.int64)
    while (active := jump < shards).any():
        shard[active] = jump[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0 ** 31 / ((state[active] >> np.uint64(33)).astype(np.float64) + 1)
        jump[active] = np.minimum((shard[active] + 1) * step, 2.0 ** 62).astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number, 0 to shards - 1, from the key's value alone."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for hashes in batches:
            yield pd.Series(jump_shards(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each document a shard and a slot in it; the id and the number of shards alone decide the shard.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (0, 1, ... without gaps in each shard) and grown_shard (its shard if there were one more).

    * A null text has no bytes: size 1, checksum 0.
    * Null ids share one shard. Repeated rows share a shard and get different slots.
    * No rows in, no rows out. Further columns of `docs` are ignored.
    """
    text = text_or_empty(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = stored(rows.select("*", shard_of(F.col("doc_id"), shards).alias("shard"),
                              shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
                              F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(SLOT_BINS)).cast("int").alias("bin")),
                  "shards")
    # Slots are counted bin by bin: a shard is never sorted in one task. The table of bins has at most
    # shards * SLOT_BINS rows.
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("shard", "bin").agg(F.count("*").alias("n")).select(
        "shard", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("rank", F.row_number().over(within)).join(bins, ["shard", "bin"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"),
                    "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write the rows of `docs`, all columns, in one folder for each shard (``shard=0``, ``shard=1``, ...)."""
    docs.withColumn("shard", shard_of(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)
