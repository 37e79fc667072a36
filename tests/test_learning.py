"""Record types learned from stored entries, and topics voted for by similar thoughts."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import topics
from cairn.plans import core
from cairn.sources.tables import Tables

SPACE = " \t\n\r\f\v  　"


def test_open_extraction_quarantines_few_texts(spark, small):
    got = Counter(r["record_type"] for r in core.capture_web_requests(spark, small).select("record_type").collect())
    assert got["note.unstructured"] < 0.3 * sum(got.values())


def test_topics_enter_payload_and_tags(spark, small):
    entries = Tables(spark, small).entries
    assigned = topics.assign_topics(entries)
    after = topics.with_topics(entries, assigned)
    assert after.columns == entries.columns and after.count() == entries.count()
    for r in after.join(assigned.select("id", "topics"), "id").join(
            entries.select("id", F.col("payload").alias("before")), "id").collect():
        assert json.loads(r["payload"]) == json.loads(r["before"]) | {"topics": r["topics"]}
        assert set(r["topics"]) <= set(r["tags"])
