"""Jobs over the request log, tenancy and capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import capture as C
from cairn.operators import capture_flow as CF
from cairn.operators import tenancy
from cairn.operators.models import LearnedExtractor
from cairn.operators.record_types import fit_record_types
from cairn.sources.requests import calls
from cairn.sources.tables import Tables


def resolve_tenant(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tenancy.resolve_tenant(t.api_requests, t.mcp_users).drop("oidc_subject")


def ingest_requests(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tenancy.ingest_requests(t.api_requests, t.mcp_users).select(*tenancy.INGEST_COLUMNS)


def tenant_scan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return tenancy.tenant_scan(t.entries, t.mcp_users)


def classify_text(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    captures = C.capture_texts(calls(t.api_requests, t.mcp_users, "capture", known_tenant=False))
    return C.classify_text(captures)


def resolve_record_types(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return _typed_items(t).drop("received_at")


def validate_payloads(spark: SparkSession, base: str) -> DataFrame:
    return C.validate_payloads(Tables(spark, base).entries)


def validate_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return C.validate_envelopes(Tables(spark, base).entries)


def quarantine_invalid(spark: SparkSession, base: str) -> DataFrame:
    return C.quarantine_invalid(Tables(spark, base).entries)


# --- capture ----------------------------------------------------------------------

def _web_texts(t: Tables) -> DataFrame:
    return C.capture_texts(calls(t.api_requests, t.mcp_users, "capture")).select(
        "request_id", "user_id", "received_at", "text")


def _typed_items(t: Tables) -> DataFrame:
    return C.resolve_record_types(calls(t.api_requests, t.mcp_users, "add_item"))


def extract_fields(spark: SparkSession, base: str) -> DataFrame:
    return CF.extract_fields(_typed_items(Tables(spark, base)).where("accepted")).drop("received_at")


def learned_extractor(t: Tables) -> LearnedExtractor:
    """An extractor that knows record types from the stored entries."""
    return LearnedExtractor(fit_record_types(t.entries))


def extract_envelopes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return CF.extract_envelopes(_web_texts(t), learned_extractor(t)).drop("text")


def extract_thought_metadata(spark: SparkSession, base: str) -> DataFrame:
    return CF.extract_thought_metadata(_web_texts(Tables(spark, base)))


def capture_web_requests(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return CF.capture(_web_texts(t), source="web", extractor=learned_extractor(t))


def capture_typed_items(spark: SparkSession, base: str) -> DataFrame:
    return CF.capture_typed(_typed_items(Tables(spark, base)), source="mcp")


def embed_missing_entries(spark: SparkSession, base: str) -> DataFrame:
    return CF.embed_missing(Tables(spark, base).entries)


# --- reference SQL (DuckDB) stating what some of these jobs return ------------------

RESOLVE_TENANT_SQL = """
SELECT r.request_id, r.tool, u.id AS user_id, u.id IS NOT NULL AS accepted
FROM (SELECT DISTINCT request_id, tool, oidc_subject FROM api_requests) r
LEFT JOIN mcp_users u ON u.oidc_subject = r.oidc_subject
"""

INGEST_REQUESTS_SQL = """
SELECT r.request_id, r.seq, r.tool, u.id AS user_id,
       CASE WHEN u.id IS NULL THEN 'unknown_subject'
            WHEN coalesce(CASE WHEN json_valid(r.arguments) THEN json_type(r.arguments) END, '') <> 'OBJECT'
                 THEN 'bad_arguments'
            ELSE 'ok' END AS status,
       r.received_at
FROM (SELECT DISTINCT * FROM api_requests) r
LEFT JOIN mcp_users u ON u.oidc_subject = r.oidc_subject
"""

TENANT_SCAN_SQL = """
SELECT id, user_id, record_type, source, content_text, created_at
FROM entries
WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM mcp_users)
"""

def empty_tenants(spark: SparkSession, base: str) -> DataFrame:
    """Known tenants that own no live entry, each reported with the error 'empty tenant'."""
    t = Tables(spark, base)
    return tenancy.empty_tenants(t.entries, t.mcp_users)
