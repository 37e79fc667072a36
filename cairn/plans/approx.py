"""Approximate similarity jobs: cells of similar entries, and search among the cells near an entry's own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import approx as AP
from cairn.session import ensure_checkpoint_dir
from cairn.sources.tables import Tables


def build_search_cells(spark: SparkSession, base: str) -> DataFrame:
    return AP.build_search_cells(Tables(spark, base).entries)


def search_approx(spark: SparkSession, base: str, n_probe: int | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    entries = Tables(spark, base).entries
    return AP.search_approx(entries, AP.build_search_cells(entries).checkpoint(), n_probe)
