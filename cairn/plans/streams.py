"""Streaming jobs run to completion over the log available now.

Each job keeps its sink and checkpoint below the session's shared
checkpoint folder, keyed by the input folder, so running it again resumes
from the checkpoint instead of capturing anything twice.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cairn.session import scratch_path
from cairn.sources.tables import Tables
from cairn.streaming import capture as SC
from cairn.streaming import meal_plans as SM


def request_log_glob(base: str) -> str:
    """Every request-log file in the folder; new files landing there join the stream."""
    return os.path.join(base, "api_requests*.parquet")


def _home(spark: SparkSession, job: str, base: str) -> str:
    key = hashlib.sha1(base.encode("utf-8")).hexdigest()[:16]
    return scratch_path(spark, f"{job}/{key}")


def capture_stream(spark: SparkSession, base: str) -> DataFrame:
    """Entries captured from the web texts of the request log, as a checkpointed stream."""
    t = Tables(spark, base)
    home = _home(spark, "capture_stream", base)
    q = SC.start_capture(spark, request_log_glob(base), t.mcp_users, f"{home}/entries",
                         f"{home}/checkpoint")
    q.awaitTermination()
    return SC.read_captured(spark, f"{home}/entries")


def create_meal_plan_stream(spark: SparkSession, base: str) -> DataFrame:
    """meal_plans after every create_meal_plan call in the log, applied batch by batch."""
    t = Tables(spark, base)
    home = _home(spark, "create_meal_plan_stream", base)
    q = SM.start_meal_plan_stream(spark, request_log_glob(base), t.meal_plans, t.recipes, t.mcp_users,
                                  f"{home}/meal_plans", f"{home}/checkpoint")
    q.awaitTermination()
    return SM.current_meal_plans(spark, f"{home}/meal_plans", t.meal_plans)
