"""Approximate nearest neighbours by a two-level index (inverted lists, Jégou et al., 2011).

A tenant with many entries gets coarse cells of similar vectors, and each coarse cell its own leaf cells of a few
thousand entries. Both are fitted by spherical k-means on a bounded sample. An entry finds its nearest leaves by
comparing itself with the coarse cells and then with the leaves of the nearest ones.

``search_approx`` scores each entry against the entries of its nearest leaves, with exact cosine. So every returned
pair is a true pair; pairs in other leaves are missed. The number of leaves looked into grows with the square root
of their number. Tenants of up to `EXACT_BELOW` entries are one leaf and searched in full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from cairn.operators.similarity import cosine_topk
from cairn.session import ensure_checkpoint_dir

CELL_SIZE = 2048
EXACT_BELOW = 8192
SAMPLE = 20_000
ROUNDS = 6
BLOCK = 4096
PROBES = 2
# Leaves of one coarse cell are numbered from here on, so that no two of a tenant's cells share a number.
LEAVES = 1_000_000

# Cells are built per tenant and vector length: vectors of different lengths never match.
GROUP = ["user_id", "dim"]
CELLS = "user_id string, dim int, cell long, parent long, centroid array<float>"


def embedded(entries: DataFrame) -> DataFrame:
    """Live entries with a usable vector (non-empty, finite, non-zero): user_id, dim, id, record_type, vec."""
    live = entries.where(F.col("deleted_at").isNull() & F.col("embedding").isNotNull()
                         & (F.size("embedding") > 0))
    norm2 = F.aggregate(F.col("embedding"), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x)
    # NaN counts as greater than any number.
    return live.where((norm2 > 0) & (norm2 < math.inf)).select(
        "user_id", F.size("embedding").alias("dim"), "id", "record_type", F.col("embedding").alias("vec"))


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.array(vectors.tolist(), np.float64)
    norms = np.sqrt((matrix ** 2).sum(1, keepdims=True))
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def k_means(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centroids of at most `k` groups of unit vectors. The same vectors in any order give the same."""
    vectors = vectors[np.lexsort(vectors.T)]
    centroids = vectors[np.random.default_rng(0).permutation(len(vectors))[:k]]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts)
        norms = np.sqrt((sums ** 2).sum(1, keepdims=True))
        moved = centroids.copy()
        moved[found] = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids[found])
        centroids = moved
    return centroids


def _fitted(points: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    """`wanted` cells for each group in `counts` (keys, n, wanted), from a sample of its points."""
    share = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1_000_000)) < F.lit(1_000_000.0 * SAMPLE) / F.col("n")
    sample = points.join(counts, keys).where(share).select(*GROUP, "parent", "vec", "wanted")

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        centroids = k_means(_unit(group["vec"]), int(group["wanted"].iloc[0]))
        parent = None if pd.isna(key[2]) else int(key[2])
        first = 0 if parent is None else (parent + 1) * LEAVES
        return pd.DataFrame({"user_id": key[0], "dim": key[1], "cell": first + np.arange(len(centroids)),
                             "parent": pd.Series([parent] * len(centroids), dtype="Int64"), "centroid": list(centroids)})

    return sample.groupBy(*GROUP, "parent").applyInPandas(fit, CELLS)


def nearest_cells(vectors: np.ndarray, cells: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the vector, cell, rank from 0) of the `n` best leaves for each vector, or coarse cells without leaves.

    Only leaves of the nearest coarse cells are looked at, about three times as many as are wanted.
    """
    coarse = cells[cells["parent"].isna()]
    names, near = coarse["cell"].to_numpy(), vectors @ _unit(coarse["centroid"]).T
    if len(coarse) == len(cells):
        found = [(np.repeat(np.arange(len(vectors)), len(names)), np.tile(names, len(vectors)), near.ravel())]
    else:
        wanted = max(3, math.ceil(3 * n * len(coarse) / (len(cells) - len(coarse))))
        probes = names[np.argsort(-near, axis=1)[:, :wanted]]
        found = []
        for parent, leaves in cells[cells["parent"].notna()].groupby("parent"):
            rows = np.flatnonzero((probes == parent).any(1))
            scores = vectors[rows] @ _unit(leaves["centroid"]).T
            found.append((np.repeat(rows, len(leaves)), np.tile(leaves["cell"].to_numpy(), len(rows)), scores.ravel()))
    row, cell, score = map(np.concatenate, zip(*found))
    order = np.lexsort((cell, -score, row))
    row, cell = row[order], cell[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < n], cell[rank < n], rank[rank < n]


def assign_cells(points: DataFrame, cells: DataFrame, n_probe: int | None = 1) -> DataFrame:
    """user_id, dim, id, cell, rank (0 = the nearest) of every point whose tenant has cells.

    Without `n_probe`, an entry gets `PROBES` times as many as the square root of the tenant's number of leaves.
    A large tenant is spread over many tasks.
    """
    blocks = points.groupBy(*GROUP).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    dealt = points.join(blocks, GROUP).select(*GROUP, "id", "vec", block)
    copies = cells.join(blocks, GROUP).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def assign(block_points: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if block_points.empty or own.empty:
            none = np.empty(0, np.int64)
            return pd.DataFrame({"user_id": none.astype(str), "dim": none, "id": none.astype(str), "cell": none, "rank": none})
        n = n_probe or math.ceil(PROBES * own["parent"].notna().sum() ** 0.5)
        row, cell, rank = nearest_cells(_unit(block_points["vec"]), own, n)
        return block_points[[*GROUP, "id"]].iloc[row].assign(cell=cell, rank=rank)

    keys = [*GROUP, "block"]
    return dealt.groupBy(*keys).cogroup(copies.select(*keys, "cell", "parent", "centroid").groupBy(*keys)).applyInPandas(
        assign, "user_id string, dim int, id string, cell long, rank int")


def build_search_cells(entries: DataFrame, cell_size: int = CELL_SIZE, exact_below: int = EXACT_BELOW) -> DataFrame:
    """user_id, dim, cell, parent, centroid: the coarse cells (without a parent) and leaves of every large tenant.

    Tenants with at most `exact_below` usable vectors of one length have no cells. No task reads more than a
    sample of about `SAMPLE` vectors, or one block of them.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    points = embedded(entries)
    large = points.groupBy(*GROUP).agg(F.count("*").alias("n")).where(F.col("n") > exact_below).checkpoint()
    if large.isEmpty():
        return entries.sparkSession.createDataFrame([], CELLS)
    most = SAMPLE // 16
    wanted = F.least(F.ceil(F.sqrt(F.col("n") / cell_size)), F.lit(most)).cast("int").alias("wanted")
    points = points.join(large, GROUP, "left_semi")
    coarse = _fitted(points.withColumn("parent", F.lit(None).cast("long")), large.select("*", wanted), GROUP).checkpoint()
    homes = assign_cells(points, coarse).select(*GROUP, "id", F.col("cell").alias("parent")).checkpoint()
    counts = homes.groupBy(*GROUP, "parent").agg(F.count("*").alias("n")).select(
        "*", F.least(F.ceil(F.col("n") / cell_size), F.lit(most)).cast("int").alias("wanted"))
    leaves = _fitted(points.join(homes, [*GROUP, "id"]), counts, [*GROUP, "parent"])
    return coarse.unionByName(leaves)


def search_approx(entries: DataFrame, cells: DataFrame, n_probe: int | None = None, threshold: float = 0.5,
                  k: int = 10) -> DataFrame:
    """Like related_entries, but an entry of a large tenant is compared only with those of its nearest leaves.

    `n_probe` is how many leaves that is, by default `PROBES` times the square root of the tenant's number of leaves.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    points = embedded(entries)
    place = F.concat_ws("/", *GROUP)
    if cells.isEmpty():
        asking = found = points.withColumn("place", place)
    else:
        probes = assign_cells(points, cells, n_probe).select("id", F.concat_ws("/", *GROUP, "cell").alias("leaf"), "rank").checkpoint()
        asking = points.join(probes, "id", "left").withColumn("place", F.coalesce("leaf", place))
        found = asking.where("rank IS NULL OR rank = 0")
    queries = asking.select("place", F.col("id").alias("qid"), F.col("vec").alias("qvec"),
                            F.lit(float(threshold)).alias("threshold"), F.lit(int(k)).alias("k"))
    candidates = found.select("place", F.col("id").alias("cid"), F.col("vec").alias("cvec"))
    hits = cosine_topk(queries, candidates, ["place"], exclude_self=True)
    kinds = points.select(F.col("id").alias("cid"), F.col("record_type").alias("related_record_type"))
    return hits.join(kinds, "cid").select(F.col("qid").alias("id"), F.col("rank").cast("int").alias("rank"),
                                          F.col("cid").alias("related_id"), "related_record_type", "similarity")
