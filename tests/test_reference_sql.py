"""Jobs compared with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from cairn.plans import core
from tests.conftest import duck


def test_empty_tenants_are_exactly_the_tenants_missing_from_the_export(spark, small):
    exported = {r["user_id"] for r in core.tenant_scan(spark, small).select("user_id").distinct().collect()}
    users = {row[0] for row in duck(small).execute("SELECT id FROM mcp_users").fetchall()}
    empty = {r["user_id"] for r in core.empty_tenants(spark, small).collect()}
    assert empty == users - exported and not (empty & exported)
