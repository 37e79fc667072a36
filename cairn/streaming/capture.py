"""Capture as a stream: web texts are captured as they arrive in the request log.

The log is delivered at least once, late and in any order. A request is captured unless an entry with its id
is stored already, so no request is too late, and neither a redelivery nor a repeated batch adds anything.
Redeliveries repeat the whole row, so entries are stored by day of arrival and only the days of a batch are
searched for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.functions import json as J
from cairn.operators import capture_flow as CF
from cairn.sources.requests import tenants
from cairn.sources.tables import SCHEMAS

def request_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["api_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_dir)


def captured_entries(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Entries from the capture calls of known tenants among these requests."""
    caps = requests.where(F.col("tool") == "capture").dropDuplicates(["request_id"])
    caps = caps.join(tenants(users), "oidc_subject", "inner")
    args = J.parse(F.col("arguments"))
    texts = caps.where(J.is_object(args)).select(
        "request_id", "user_id", "received_at", J.Args(args).string("text").alias("text"))
    return CF.capture(texts, source="web")


def read_captured(spark: SparkSession, sink: str) -> DataFrame:
    """All entries stored so far."""
    stored = spark.read.schema(f"{SCHEMAS['entries'].toDDL()}, day date").parquet(sink)
    return stored.select(SCHEMAS["entries"].fieldNames())


def append_captured(batch: DataFrame, users: DataFrame, sink: str) -> None:
    """Store the entries of a batch of requests that aren't stored yet."""
    spark = batch.sparkSession
    batch = batch.where(F.col("tool") == "capture")
    first, last = batch.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
    if first is None:
        return
    stored = spark.read.schema("id string, day date").parquet(sink).where(F.col("day").between(first, last))
    new = batch.join(stored.select(F.col("id").alias("request_id")), "request_id", "left_anti")
    captured_entries(new, users).withColumn("day", F.to_date("created_at")).write.mode("append").partitionBy(
        "day").parquet(sink)


def start_capture(spark: SparkSession, log_dir: str, users: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    # An empty first write makes the folder, so that the first batch can look into it.
    spark.createDataFrame([], f"{SCHEMAS['entries'].toDDL()}, day date").write.mode("append").parquet(sink)
    writer = (request_stream(spark, log_dir, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: append_captured(batch, users, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
