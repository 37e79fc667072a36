"""Exact deduplication by merging sorted runs of text digests in a binary tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cairn.llm.storage import stored
from cairn.llm.text import single_spaced

MERGE_ROUNDS = 4


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(single_spaced(text), 256))


def merge_runs(runs: DataFrame, rounds: int = MERGE_ROUNDS) -> DataFrame:
    """Merge 2 ** rounds runs of (digest, n_bytes, first, copies) pairwise until one is left.

    In each round two neighbouring runs become one. A round groups by run and digest, so its work
    is spread by digest over all tasks, the last round's too, and a text with very many copies
    enters a round as at most one row per run.
    """
    for _ in range(rounds):
        runs = runs.groupBy(F.shiftright("run", 1).alias("run"), "digest", "n_bytes").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies"))
    return runs


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rounds: int = MERGE_ROUNDS) -> DataFrame:
    """Group documents of equal text; texts are equal when only runs of white space differ.

    Returns one row per input row: doc_id, keep_id (smallest id of its group), group_size, kept,
    text_sha256 (of the white-space-normalised text). Exactly one row of each group is kept.

    * A null text equals an empty one.
    * A null id comes after all others; a group without any id keeps one row and has a null keep_id.
    * Of repeated rows with the smallest id, one is kept.
    * No rows in, no rows out. Further columns of `docs` are ignored.
    """
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        _digest(F.col(text_col)).alias("digest"),
        F.octet_length(single_spaced(F.col(text_col))).alias("n_bytes"),
    ), "text-digests")
    # The upper bits of a row number name the partition that wrote it.
    run = F.shiftright("row", 33) % F.lit(2 ** rounds)
    leaves = rows.groupBy(run.alias("run"), "digest", "n_bytes").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("copies"))
    groups = merge_runs(leaves, rounds).select("digest", "n_bytes", "first", "copies")
    return rows.join(groups, ["digest", "n_bytes"]).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `exact_duplicates` keeps, with all their columns."""
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id"),
        F.unhex("text_sha256").alias("__digest"))
    # Joined by id and text, so the copies of one text are spread over all tasks.
    marked = docs.withColumns({"__id": key, "__digest": _digest(F.col(text_col))})
    return (marked.join(kept, ["__id", "__digest"], "left_semi")
            .dropDuplicates(["__id", "__digest"]).drop("__id", "__digest"))
