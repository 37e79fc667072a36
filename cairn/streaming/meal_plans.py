"""meal_plans kept current from create_meal_plan calls arriving on the request stream.

Each micro-batch upserts its changes into the latest snapshot and writes the
result as the table's next version (one folder per batch id). The snapshot
keeps, per slot, the seq of the change it reflects and of the change that
created it, so a change that arrives after a later-seq change of the same
slot is ordered correctly and a redelivered change is a no-op. A replayed
batch id overwrites its own version, so a restart after a stop adds nothing
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.operators import meals as ML
from cairn.functions import json as J
from cairn.sources.requests import tenants
from cairn.streaming.capture import request_stream

VERSION_PREFIX = "version="


def _version_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"{VERSION_PREFIX}{batch_id:010d}")


def initial_snapshot(plans: DataFrame) -> DataFrame:
    return plans.select(*ML.PLAN_COLUMNS, F.lit(None).cast("bigint").alias("last_seq"),
                        F.lit(None).cast("bigint").alias("first_seq"))


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upserts accepted changes into a snapshot that carries last_seq and first_seq per slot."""
    ok = changes.where(F.col("reason").isNull())
    per_slot = ok.groupBy(*ML.SLOT).agg(
        F.max_by(F.struct("recipe_id", "custom_meal", "servings", "notes", F.col("seq").alias("seq")), "seq")
        .alias("last"),
        F.min_by(F.struct(F.col("request_id").alias("id"), F.col("received_at").alias("created_at"),
                          F.col("seq").alias("seq")), "seq").alias("first"))
    j = snapshot.join(per_slot, ML.SLOT, "full")
    newer = F.col("last").isNotNull() & (F.col("last_seq").isNull() | (F.col("last.seq") > F.col("last_seq")))
    existing_stored = F.col("id").isNotNull() & F.col("first_seq").isNull()
    earlier_first = F.col("first").isNotNull() & ~existing_stored & (
        F.col("first_seq").isNull() | (F.col("first.seq") < F.col("first_seq")))
    return j.select(
        F.when(earlier_first, F.col("first.id")).otherwise(F.col("id")).alias("id"), *ML.SLOT,
        *[F.when(newer, F.col("last." + c)).otherwise(F.col(c)).alias(c)
          for c in ("recipe_id", "custom_meal", "servings", "notes")],
        F.when(earlier_first, F.col("first.created_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(newer, F.col("last.seq")).otherwise(F.col("last_seq")).alias("last_seq"),
        F.when(earlier_first, F.col("first.seq")).otherwise(F.col("first_seq")).alias("first_seq"))


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the complete versions under ``table_dir``, listed through Hadoop (works on shared storage)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(VERSION_PREFIX):]))
    return sorted(ids)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """The newest complete version folder, optionally older than batch ``before``."""
    ids = [i for i in _versions(spark, table_dir) if before is None or i < before]
    return _version_path(table_dir, ids[-1]) if ids else None


def start_meal_plan_stream(spark: SparkSession, log_dir: str, plans: DataFrame, recipes: DataFrame,
                           users: DataFrame, table_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = request_stream(spark, log_dir, max_files_per_trigger).where(F.col("tool") == "create_meal_plan")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        calls = batch.dropDuplicates(["request_id"]).join(tenants(users), "oidc_subject", "inner")
        calls = calls.withColumn("args", J.parse(F.col("arguments"))).where(J.is_object(F.col("args")))
        changes = ML.parse_meal_plan_changes(calls, recipes)
        previous = latest_version(s, table_dir, before=batch_id)
        snapshot = s.read.parquet(previous) if previous else initial_snapshot(plans)
        merge_changes(snapshot, changes).write.mode("overwrite").parquet(_version_path(table_dir, batch_id))

    return (stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_meal_plans(spark: SparkSession, table_dir: str, plans: DataFrame | None = None) -> DataFrame:
    """The newest version; ``plans`` (the starting table) when no batch has run yet."""
    latest = latest_version(spark, table_dir)
    if latest is None:
        return plans.select(*ML.PLAN_COLUMNS)
    return spark.read.parquet(latest).select(*ML.PLAN_COLUMNS)
