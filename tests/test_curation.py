"""Entry curation on made-up entries, and filing of quarantined notes against a brute-force search."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cairn.functions.dates import instant_lit
from cairn.operators import curation as C
from cairn.sources.tables import Tables


def test_repeats_merge_once(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = spark.createDataFrame(
        [("b", "u", "t", " Same\n", ["y", None], day(1), None), ("a", "u", "t", "same", ["x", "y"], day(2), None),
         ("c", "u", "t", "SAME ", None, day(1), None), ("d", "u", "t", "same", ["z"], day(1), day(3)),
         ("e", "v", "t", "same", ["z", "a"], day(1), None), ("f", "u", "t", " ", [], day(1), None),
         ("g", "u", "t", "", [], day(1), None), ("h", "u", "other", "same", [], day(1), None)],
        "id string, user_id string, record_type string, content_text string, tags array<string>, "
        "created_at timestamp, deleted_at timestamp")
    once = C.merge_repeated_entries(entries, instant_lit("2026-01-05 12:00:00"))
    got = {r["id"]: r for r in once.collect()}
    assert {i: r["merged_into"] for i, r in got.items() if r["merged_into"]} == {"a": "b", "c": "b"}
    assert got["b"]["tags"] == ["x", "y"] and got["e"]["tags"] == ["z", "a"] and got["d"]["deleted_at"] == day(3)
    again = entries.drop("tags", "deleted_at").join(once.select("id", "tags", "deleted_at"), "id")
    assert C.merge_repeated_entries(again, F.current_timestamp()).where("merged_into IS NOT NULL").count() == 0
