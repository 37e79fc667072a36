"""Near-duplicate detection by SimHash: fingerprints compared exactly, tile by tile."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.components import connected_components
from cairn.llm.storage import stored
from cairn.llm.text import text_or_empty

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
BITS = 64
PARTS = 4
TILE = 512
HASHES_AT_ONCE = 1_000_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half of the hashes of a text's runs of `words` words, repeats included.

    Words lie between ASCII white space; the case of A-Z doesn't count. Fewer words are one run, no words give 0.
    """
    import xxhash
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined, width = b" ".join(found), min(words, len(found))
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.append(0, ends)[:len(found) - width + 1]
    runs = zip(starts.tolist(), (ends[width - 1:] - 1).tolist())
    counts = np.zeros(BITS, np.uint64)
    while hashes := [xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in itertools.islice(runs, HASHES_AT_ONCE)]:
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, BITS // 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def _with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every document."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(add, f"doc_id {id_type}, fingerprint long")


def links_between(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of fingerprints, one of each tile, that connect whatever pairs within the radius connect.

    Every fingerprint is compared with every other; of each connected group only the pairs of a search through it are kept.
    """
    near = np.bitwise_count(left[:, None] ^ right) <= radius
    found = []
    for start in np.flatnonzero(near.any(1)):
        rows = np.array([start])
        # What has been reached is taken out of the matrix.
        while len(columns := np.flatnonzero(near[rows].any(0))):
            found += zip(left[rows[near[np.ix_(rows, columns)].argmax(0)]].tolist(), right[columns].tolist())
            near[rows] = False
            rows = np.flatnonzero(near[:, columns].any(1))
            if len(rows):
                found += zip(left[rows].tolist(), right[columns[near[np.ix_(rows, columns)].argmax(1)]].tolist())
            near[:, columns] = False
    return found


def _shifts(parts: int, radius: int) -> list[list[int]]:
    """Differences between the bit counts of two fingerprints' parts that the radius allows, one of each pair of opposites."""
    steps = itertools.product(range(-radius, radius + 1), repeat=parts)
    return [list(s) for s in steps if sum(map(abs, s)) <= radius and s >= (0,) * parts]


def _tiles(prints: DataFrame, parts: int) -> DataFrame:
    """The fingerprints in tiles of about `TILE` that have the same number of bits in each part."""
    width = BITS // parts
    mask = (1 << width) - 1 if parts > 1 else -1
    counts = F.array(*(F.bit_count(F.shiftrightunsigned("fingerprint", width * i).bitwiseAND(F.lit(mask))) for i in range(parts)))
    counted = prints.withColumn("counts", counts)
    sizes = counted.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").cast("int").alias("tile")
    return counted.join(sizes, "counts").groupBy("counts", tile).agg(F.collect_list("fingerprint").alias("prints"))


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, parts: int = PARTS) -> DataFrame:
    """(a, b): links that connect whatever pairs of distinct `fingerprint`s with at most `radius` differing bits connect.

    Each bit that differs changes the number of bits set in its part by one. So two tiles whose counts differ
    by more than the radius in total hold no such pair and never meet. All others are compared in full.
    More parts mean more, smaller tiles and fewer comparisons: 4 suit up to about 100 million fingerprints, 8 more.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = [[batch[name][i].values.to_numpy().view(np.uint64) for i in range(len(batch))] for name in ("left", "right")]
            found = [link for left, right in zip(*tiles) for link in links_between(left, right, radius)]
            ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    tiles = stored(_tiles(prints, parts), "tiles")
    shifts = F.explode(F.array(*(F.array(*map(F.lit, s)) for s in _shifts(parts, radius))))
    left = tiles.select(F.col("counts").alias("own"), F.col("tile").alias("left_tile"), F.col("prints").alias("left"),
                        shifts.alias("shift")).withColumn("counts", F.zip_with("own", "shift", lambda n, s: n + s))
    pairs = left.join(tiles.withColumnRenamed("prints", "right"), "counts").where(
        (F.col("own") != F.col("counts")) | (F.col("left_tile") <= F.col("tile")))
    return pairs.select("left", "right").mapInArrow(compare, "a long, b long").where("a != b")


def simhash_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, parts: int = PARTS,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by fingerprints of 64 bits that differ in at most `radius`.

    Returns one row per input row: doc_id, fingerprint (16 hexadecimal digits), component_id (the smallest id
    it reaches by links, its own included).

    Only distinct fingerprints are compared, so that any number of copies costs as much as one document.

    * A text without words, or null, has fingerprint zero and is linked like any other.
    * A null id takes no part in the choice of the smallest; a group without any id has a null component_id.
    * Ids may repeat. No rows in, no rows out. Further columns of `docs` are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(F.col(text_col)).alias("text"))
    printed = stored(_with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), radius, parts))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    # Written, so that Spark can split the rows of a very common fingerprint in the join.
    named = stored(placed.join(names, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
