"""The raw API request log: at-least-once delivery, login subjects, JSON arguments.

Every tool call in the log becomes a row of one of the jobs. The log is
delivered at least once, and a redelivery repeats the whole row, so one row
per ``request_id`` is kept. The login subject is resolved to a tenant by an
equi-join to ``mcp_users``; arguments are parsed once into a VARIANT.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import json as J


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id. Copies are whole-row equal, so any one will do."""
    return requests.dropDuplicates(["request_id"])


def tenants(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), "oidc_subject")


def with_tenant(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``user_id``: the user whose subject equals the request's exactly, else NULL."""
    return requests.join(tenants(users), on="oidc_subject", how="left")


def calls(requests: DataFrame, users: DataFrame, tools: str | Iterable[str], *,
          known_tenant: bool = True, object_args: bool = True) -> DataFrame:
    """Distinct calls of some tools with tenant and parsed arguments.

    Columns: request_id, seq, tool, oidc_subject, user_id, received_at,
    args (VARIANT) and args_ok (arguments are a JSON object). With
    ``known_tenant`` only calls of a known user remain; with ``object_args``
    only calls whose arguments are a JSON object.
    """
    tools = [tools] if isinstance(tools, str) else list(tools)
    picked = requests.where(F.col("tool").isin(tools)).select(
        "request_id", "seq", "tool", "oidc_subject", "arguments", "received_at")
    out = with_tenant(distinct_requests(picked), users)
    out = out.withColumn("args", J.parse(F.col("arguments"))).withColumn("args_ok", J.is_object(F.col("args")))
    if known_tenant:
        out = out.where(F.col("user_id").isNotNull())
    if object_args:
        out = out.where(F.col("args_ok"))
    return out
