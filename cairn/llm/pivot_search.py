"""Exact top-k search by inner product, with candidates ruled out by a pivot table."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cairn.llm.storage import stored

LEVELS = 256
PIVOTS = 16
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048


def quantized(vector: Column, levels: int = LEVELS) -> Column:
    """Each component x as the integer floor(levels * x); null if the vector or a component isn't a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * levels)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(float)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _add_distances(pivots: dict[int, np.ndarray], batches):
    for batch in batches:
        vectors = [np.array(v, float) for v in batch["vector"].to_pylist()]
        far = [_distances(v[None], pivots[len(v)])[0].tolist() if len(v) in pivots else [] for v in vectors]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far, pa.list_(pa.float64()))],
                                         [*batch.schema.names, "distances"])


def best_in_bound_order(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray,
                        k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (score, id) among the candidates, and no candidate that can't be among them is scored.

    `bounds` are upper bounds of the scores. Candidates are scored in descending order of their bounds
    until the next bound is below the k-th best score.
    """
    order = np.argsort(-bounds)
    scores, found = np.empty(0), np.empty(0, np.int64)
    start, step = 0, 64
    while start < len(order) and (len(scores) < k or bounds[order[start]] >= scores[-1]):
        chosen = order[start:start + step]
        chosen = chosen[ids[chosen] != own_id]
        scores = np.concatenate([scores, vectors[chosen] @ query])
        found = np.concatenate([found, ids[chosen]])
        best = np.lexsort((found, -scores))[:k]
        scores, found = scores[best], found[best]
        start, step = start + step, step * 2
    return scores, found


def _searching(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(queries) and len(candidates):
            q, x = _matrix(queries["vector"]), _matrix(candidates["vector"])
            q_far, x_far = _matrix(queries["distances"]), np.ascontiguousarray(_matrix(candidates["distances"]).T)
            ids, norms = candidates["vec_id"].to_numpy(), (x ** 2).sum(1)
            for query, far, own_id in zip(q, q_far, queries["vec_id"].to_pylist()):
                # |q - x| is at least |d(q, p) - d(x, p)| for every pivot p, and 2 qx = |q|^2 + |x|^2 - |q - x|^2.
                apart = np.zeros(len(ids))
                for d, column in zip(far, x_far):
                    np.maximum(apart, np.abs(column - d), out=apart)
                squares = query @ query + norms
                bounds = (squares - apart ** 2) / 2 + 1e-9 * squares + 0.5
                scores, found = best_in_bound_order(query, own_id, ids, x, bounds, k)
                rows += [(own_id, int(i), int(s)) for s, i in zip(scores, found)]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return search


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          levels: int = LEVELS, pivots: int = PIVOTS) -> DataFrame:
    """For each row that the condition `queries` (on `vec_id`) selects, the k other rows of highest inner product.

    Components are turned into integers first, so scores are exact. Returns query_id, rank (from 1), vec_id,
    score; ties go to the smaller id; a query with fewer than k other rows gets all of them.

    * Rows with a null id, a null vector, or a null or non-finite component take no part.
    * Of rows with the same id, the one with the smallest vector takes part.
    * Vectors are compared with those of their own length.
    * No rows in, no rows out. Further columns are ignored.
    * Scores are exact below 2 ** 53, which components up to 100,000 don't reach with 10,000 dimensions.
    """
    usable = (vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                             quantized(F.col(vector_col), levels).alias("vector"))
              .where("vec_id IS NOT NULL AND vector IS NOT NULL")
              .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    # A fixed number of vectors serve as pivots; only they reach the driver.
    chosen: dict[int, list] = {}
    for row in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect():
        chosen.setdefault(len(row["vector"]), []).append(row["vector"])
    table = stored(usable.mapInArrow(
        functools.partial(_add_distances, {n: np.array(v, float) for n, v in chosen.items()}),
        "vec_id long, vector array<long>, distances array<double>").withColumn("length", F.size("vector")), "pivot-table")

    n_all, n_queries = table.agg(F.count("*"), F.count(F.when(queries, 1))).first()
    blocks, query_blocks = math.ceil(n_all / CANDIDATE_BLOCK) or 1, math.ceil(n_queries / QUERY_BLOCK) or 1
    here = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    mine = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = table.where(queries).withColumn("query_block", mine).withColumn("block", every(blocks))
    stock = table.withColumn("block", here).withColumn("query_block", every(query_blocks))
    keys = ["length", "query_block", "block"]
    found = asked.groupBy(*keys).cogroup(stock.groupBy(*keys)).applyInArrow(
        _searching(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
