"""The capture stream stores each request once, whatever the order and number of deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.plans import core
from cairn.sources.tables import Tables
from cairn.streaming import capture as SC


def test_late_and_repeated_deliveries(spark, small, tmp_path):
    tables = Tables(spark, small)
    log, sink, checkpoint = (str(tmp_path / name) for name in ("log", "entries", "checkpoint"))
    middle = tables.api_requests.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    newer = F.unix_micros("received_at") >= middle

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(log)
        SC.start_capture(spark, log, tables.mcp_users, sink, checkpoint).awaitTermination()

    deliver(tables.api_requests.where(newer))
    deliver(tables.api_requests.where(~newer))  # months late, after a restart
    deliver(tables.api_requests.where(newer))  # everything once more
    SC.append_captured(tables.api_requests, tables.mcp_users, sink)  # a batch that is run again
    got = sorted(r["id"] for r in SC.read_captured(spark, sink).select("id").collect())
    assert got == sorted(r["id"] for r in core.capture_web_requests(spark, small).select("id").collect())
