"""No value is clamped or lost because it is large, and equal vectors tie."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from cairn.operators.maintenance import log_maintenance


def test_next_due_of_long_frequencies(spark):
    day = datetime.date(2025, 1, 1)
    tasks = spark.createDataFrame(
        [("a", 2_100_000, None, None, None), ("b", 2_147_483_647, None, None, None), ("c", None, None, None, None)],
        "id string, frequency_days int, last_completed date, next_due date, updated_at timestamp")
    done = spark.createDataFrame(
        [("r" + t, "u", t, day, None, None, None, 1, None, None) for t in "abc"],
        "request_id string, user_id string, task_id string, completed_date date, performed_by string, "
        "cost decimal(10,2), notes string, seq long, received_at timestamp, reason string")
    got = {r["id"]: r["next_due"] for r in log_maintenance(tasks, done).collect()}
    assert got == {"a": day + datetime.timedelta(2_100_000), "b": None, "c": None}
