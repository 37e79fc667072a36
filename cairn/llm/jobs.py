"""The corpus operators applied to the whole tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.llm import (exact_dedup, language_id, licences, line_dedup, main_text, near_dedup, pieces, pivot_search,
                       sharding, simhash, source_mix, token_alignment)

SHARDS = 16
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def predict_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are marked `held_out`."""
    docs = _table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    profiles = language_id.fit_profiles(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")


def remove_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what is left."""
    return line_dedup.drop_shared_lines(_table(spark, base, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document enter a mix of all sources by weight."""
    return source_mix.mix_sources(_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return pivot_search.top_k(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def find_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents"))


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of each document among 16 shards, and its shard if there were 17."""
    return sharding.assign_shards(_table(spark, base, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def find_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents with similar pairs of words that each document belongs to, and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, base, "documents"), shingle_words=2)


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_pages(_table(spark, base, "pages").select("page_id", "url", "html"))


def encode_documents(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text.

    `tokenizers` is the folder of the model's file, by default that of the environment variable TOKENIZER_DIR.
    """
    model = pieces.load_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return pieces.encode_texts(_table(spark, base, "documents"), model)


def find_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licence that each document is, or that its lines name."""
    return licences.scan_licences(_table(spark, base, "documents"), licences.known_licences())


def align_tokenizers(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of every document under two tokenizers fit together, with the digest of its groups.

    `tokenizers` is the folder of both files, by default that of the environment variable TOKENIZER_DIR.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    aligned = token_alignment.align_tokens(_table(spark, base, "documents"), (folder / BYTE_VOCABULARY).read_bytes(),
                                           (folder / PIECE_MODEL).read_bytes())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def find_similar_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents with similar fingerprints that each document belongs to."""
    return simhash.simhash_duplicates(_table(spark, base, "documents"))
