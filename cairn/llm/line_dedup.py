"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cairn.llm.storage import stored
from cairn.llm.text import SPACES, ascii_lower, text_or_empty

MIN_KEY_CHARS = 10
NO_ID = 2 ** 63 - 1


def _lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Keep a line that several documents hold only in the document with the smallest id.

    Lines are compared without outer white space and without the case of A-Z; lines shorter than
    `min_key_chars` characters always stay. Returns one row per input row: doc_id, n_lines,
    n_dropped, kept_text.

    * A null or empty text is one empty line.
    * Rows with the same id are one document: they don't make a line shared.
    * Rows with a null id count together as one document that comes after all others.
    * No rows in, no rows out. Further columns of `docs` are ignored.
    """
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc")
    text = F.xxhash64(text_or_empty(F.col(text_col))).alias("text_hash")
    key = ascii_lower(F.btrim(F.col("line"), F.lit(SPACES)))
    lines = stored(
        docs.select(doc, text, F.posexplode(_lines(F.col(text_col))).alias("pos", "line"))
        .select("doc", "text_hash", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_key_chars)
        # Two differently seeded hashes: 128 bits, so different lines don't meet even among trillions.
        .select("doc", "text_hash", "pos", F.xxhash64("key").alias("h1"),
                F.xxhash64(F.lit(1), F.col("key")).alias("h2")),
        "line-keys")
    # The number of distinct documents is over one exactly when the smallest and largest id differ;
    # both are aggregated before the shuffle, so a very common line is a few rows.
    # Written, because Spark splits a very common line's rows in the join only if both sides are plainly shuffled.
    shared = stored(lines.groupBy("h1", "h2").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc"))
                    .where("first_doc < last_doc").select("h1", "h2", "first_doc"), "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).where("doc > first_doc")
               .groupBy("doc", "text_hash").agg(F.collect_set("pos").alias("dropped")))
    whole = docs.select(F.col(id_col).alias("doc_id"), doc, text, _lines(F.col(text_col)).alias("lines"))
    none = F.array().cast("array<int>")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", none))
    return (whole.join(dropped, ["doc", "text_hash"], "left")
            .select("doc_id", "lines", kept.alias("kept"))
            .select("doc_id",
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n").alias("kept_text")))
