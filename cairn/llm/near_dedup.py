"""Near-duplicate detection: one-permutation MinHash with optimal densification, banding and star-shaped candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cairn.llm.components import connected_components
from cairn.llm.storage import stored
from cairn.llm.text import text_or_empty

BANDS = 32
ROWS_PER_BAND = 4
SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK = 1024
COLUMNS_AT_ONCE = 4096
# An odd factor with well-mixed bits, for combining hashes.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled one-to-one, so that all its bits look random."""
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _folded(columns: Iterator[np.ndarray]) -> np.ndarray:
    total = np.uint64(0)
    for column in columns:
        total = total * SPREAD + column
    return _mixed(total)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct runs of `words` words, ascending; of the whole text if it has fewer words.

    Words lie between ASCII white space; the case of A-Z doesn't count.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, object), categorize=False)
    width = min(words, len(hashes))
    n = len(hashes) - width + 1
    return np.unique(_folded(hashes[i:i + n] for i in range(width)))


class Sketcher:
    """Band hashes of shingle sets. Two sets share a band with probability similarity ** rows."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS_PER_BAND):
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        # An empty bin borrows from the first filled one in an order of its own, the same for every document.
        rng = np.random.default_rng(7)
        self.borrow = np.array([rng.permutation(self.bins) for _ in range(self.bins)])
        self.starts = np.array([(i * 2 ** 64 + self.bins - 1) // self.bins for i in range(self.bins)], np.uint64)

    def __call__(self, shingle_set: np.ndarray) -> np.ndarray:
        # The set is sorted, so the first hash at or after a bin's start is the bin's minimum.
        first = np.searchsorted(shingle_set, self.starts)
        filled = first < np.append(first[1:], len(shingle_set))
        minima = shingle_set[np.minimum(first, len(shingle_set) - 1)]
        empty = np.flatnonzero(~filled)
        order = self.borrow[empty]
        minima[empty] = minima[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
        bands = _folded(minima.reshape(self.bands, self.rows).T)
        return _mixed(bands + np.arange(self.bands, dtype=np.uint64)).view(np.int64)


def _key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_or_empty(F.col(text_col)))


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, key, n_shingles, set_hash (equal for equal sets) and bands of every document."""
    sketch = Sketcher()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        for batch in batches:
            sets = [shingles(t, words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["key"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "key", "n_shingles", "set_hash", "bands"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _key("doc_id", "text").alias("key")).mapInArrow(
        add, f"doc_id {id_type}, key long, n_shingles long, set_hash binary, bands array<long>")


def _confirmed(candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Those (a, b, text_a, text_b) whose full shingle sets are similar enough, as (a, b)."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, a_set = None, None
        for batch in batches:
            similar = []
            for a, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "text_a", "text_b"))):
                if a != last:  # the rows of a star usually follow each other
                    last, a_set = a, shingles(text_a, words)
                b_set = shingles(text_b, words)
                both = len(np.intersect1d(a_set, b_set, assume_unique=True))
                similar.append(100 * both >= percent * (len(a_set) + len(b_set) - both))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return candidates.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def links_in_block(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Similar pairs that connect different groups: enough to connect whatever similar pairs connect.

    All pairs are compared by matrix products over the shingles that at least two of the sets hold; the
    others can't be in an intersection.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held > 1
    number = np.cumsum(common) - 1
    use = common[column]
    owner, column = owner[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        holds = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(common.sum()) - start)), np.float32)
        holds[owner[lo:hi], column[lo:hi] - start] = 1
        both += holds @ holds.T
    either = sizes[:, None] + sizes - both
    found = []
    groups = groups.copy()
    for i, j in zip(*np.nonzero(np.triu(100 * both >= percent * either, 1) & (groups[:, None] != groups))):
        if groups[i] != groups[j]:
            found.append((int(i), int(j)))
            groups[groups == groups[j]] = groups[i]
    return found


def _rest_links(members: DataFrame, texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of one bucket that the stars leave in different components."""
    grouped = members.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "bucket", "key", F.coalesce("component", "key").alias("component"))
    # Buckets of the same members count once. A bucket of many members is compared block by block.
    open_buckets = (grouped.groupBy("bucket")
                    .agg(F.min("component").alias("low"), F.max("component").alias("high"),
                         F.count("*").alias("n"), F.expr("bit_xor(xxhash64(key))").alias("who"))
                    .where("low < high").groupBy("who", "n").agg(F.min("bucket").alias("bucket"))
                    .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64(F.lit(1), "key"), "blocks").cast("int")
    dealt = (grouped.join(open_buckets, "bucket").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "key", "component", F.least("mine", "other").alias("i"),
                     F.greatest("mine", "other").alias("j"))
             .join(texts, "key"))

    def compare(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        sets = [shingles(t, words) for t in table["text"].to_pylist()]
        pairs = links_in_block(sets, table["component"].to_numpy(), percent)
        return pa.table({"a": pa.array([keys[i] for i, _ in pairs], pa.int64()),
                         "b": pa.array([keys[j] for _, j in pairs], pa.int64())})

    return dealt.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by similar word shingles (intersection at least `min_percent` % of the union).

    Returns one row per input row: doc_id, n_shingles, component_id (smallest id of those it reaches by
    links, itself included), kept (its id is that id).

    Documents meet in the buckets of 32 bands of 4 minima: two sets of similarity 0.8 miss each other
    once in twenty million times. In a bucket, each document is first compared with one centre, so that a
    group of n copies costs n comparisons; then whatever is left in different components is compared inside
    the bucket. Every link is confirmed on the full sets.

    * Documents without words have no shingles and are linked with nothing.
    * Rows of equal shingle sets are one node: thousands of exact copies cost as much as one document.
    * A null id takes no part in the choice of the smallest; a group without any id has a null component_id
      and keeps all its rows. Repeated rows with the smallest id are all marked kept.
    * No rows in, no rows out. Further columns of `docs` are ignored.
    """
    return _placed_documents(docs, shingle_words, min_percent, id_col, text_col, [])


def _placed_documents(docs: DataFrame, shingle_words: int, min_percent: int, id_col: str, text_col: str,
                      further: list[str]) -> DataFrame:
    """The rows of `near_duplicates` and, if `further` names it, each document's key."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min("key").alias("key"), F.first("bands").alias("bands"))
    entries = sets.select(F.explode("bands").alias("bucket"), "key")
    # Written, so that Spark can split a large bucket's rows in the join.
    shared = stored(entries.groupBy("bucket").agg(F.min("key").alias("centre"), F.count("*").alias("n"))
                    .where("n > 1").select("bucket", "centre"), "shared-buckets")
    members = stored(entries.join(shared, "bucket"), "buckets")

    needed = members.select("key").distinct()
    texts = stored(docs.withColumn("key", _key("doc_id", "text")).join(needed, "key", "left_semi")
                   .select("key", "text").dropDuplicates(["key"]), "candidate-texts")
    stars = members.where("key > centre").select(F.col("centre").alias("a"), F.col("key").alias("b")).distinct()
    candidates = (stars.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a"))
    links = stored(_confirmed(candidates, shingle_words, min_percent), "links")
    groups = connected_components(links)
    rest = stored(_rest_links(members, texts, groups, shingle_words, min_percent), "more-links")
    groups = connected_components(groups.where("node != component").select(
        F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest))

    nodes = sets.select("set_hash", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "set_hash", F.coalesce("component", "key").alias("component"))
    placed = sketches.select("doc_id", "key", "n_shingles", "set_hash").join(
        nodes, "set_hash", "left").withColumn("alone", F.col("n_shingles") == 0)
    placed = stored(placed.select("doc_id", "n_shingles", "alone", "component", *further), "placed")
    # Written, so that Spark can split the rows of a large group in the join.
    names = stored(placed.where("NOT alone").groupBy("component").agg(F.min("doc_id").alias("smallest")), "group-names")
    return placed.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
        *further).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, that have the smallest id of their group; rows without an id stay."""
    # Joined by id and text: another text with the same id is another document.
    dropped = _placed_documents(docs, shingle_words, min_percent, id_col, text_col, ["key"]).where(
        "NOT kept AND doc_id IS NOT NULL").select(F.col("key").alias("__key")).distinct()
    return docs.withColumn("__key", _key(id_col, text_col)).join(dropped, "__key", "left_anti").drop("__key")
