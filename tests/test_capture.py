"""Classification, payload validation, verdicts and quarantine."""

from __future__ import annotations

import json

import pytest
from cairn.plans import core
from cairn.sources.tables import Tables
from tests import pyref

# Made-up texts for the classification rules and their edges.
EDGE_TEXTS = [
    ("Ada, ada@example.com", "crm.contact", 0.8),
    ("order 1234567890", "crm.contact", 0.8),
    ("fix the sink, call 555-010-0199", "maintenance.task", 0.8),
    ("every 1 week", "maintenance.task", 0.8),
    ("applied via https://example.com/j", "jobhunt.application", 0.8),
    ("check the offer", "jobhunt.application", 0.72),
    ("read https://example.com", "note.thought", 0.75),
    ("filter every 90 days", None, 0.0),
    ("interview ada@example.com", None, 0.0),
    ("café fixé", "maintenance.task", 0.8),
    ("prefixed", None, 0.0),
    ("position\tat Acme", "jobhunt.application", 0.72),
    ("position\x0bat Acme", None, 0.0),
    ("(555) 123-4567", "crm.contact", 0.8),
    ("", None, 0.0),
]


# Made-up payloads around each schema rule.
PAYLOADS = [
    ("crm.contact", '{"name":"Ada Lovelace","company":"Analytical Engines"}', True),
    ("note.thought", '{"content":"What is the meaning of life?"}', True),
    ("crm.contact", '{"company":"Acme"}', False),
    ("crm.contact", '{"name":"Bob","unknown_field":"oops"}', False),
    ("crm.contact", '{"name":1}', False),
    ("crm.contact", '{"name":null}', False),
    ("crm.contact", '{"name":""}', False),
    ("crm.contact", '{"name":"a","tags":["a",null]}', False),
    ("crm.contact", '{"name":"a","email":"nope"}', True),
    ("maintenance.task", '{"name":"a","frequency_days":0}', False),
    ("maintenance.task", '{"name":"a","frequency_days":1.5}', False),
    ("maintenance.task", '{"name":"a","frequency_days":"7"}', False),
    ("maintenance.task", '{"name":"a","frequency_days":7.0}', True),
    ("maintenance.task", '{"name":"a","frequency_days":1e2}', True),
    ("jobhunt.application", '{"company_name":"c","title":"t","status":"Applied","applied_date":"x"}', False),
    ("jobhunt.application", '{"company_name":"c","title":"t","status":"offer","applied_date":"x","salary_min":0}',
     True),
    ("crm.interaction", '{"person_name":"p","interaction_type":"call","summary":"s","interaction_date":"d",'
                        '"contact_ref":{"entry_id":"e"}}', True),
    ("crm.interaction", '{"person_name":"p","interaction_type":"call","summary":"s","interaction_date":"d",'
                        '"contact_ref":{"other":"e"}}', False),
    ("note.thought", '[1]', False),
    ("note.thought", 'not json', False),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_validate_payloads_matches_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    entries = Tables(spark, base).entries
    rows = {r["id"]: r for r in entries.select("id", "record_type", "schema_version", "payload").collect()}
    got = core.validate_payloads(spark, base).collect()
    for r in got:
        e = rows[r["id"]]
        assert r["valid"] == pyref.payload_valid(e["record_type"], e["payload"]), e["payload"]
    expected_n = sum(1 for e in rows.values() if e["schema_version"] == "1.0.0" and e["record_type"] in pyref.SCHEMAS)
    assert len(got) == expected_n


# Made-up envelopes: the validation cases and the order of checks.
ENVELOPES = [
    ("crm.contact", "1.0.0", "Added contact Ada Lovelace", 0.92, '{"name":"Ada Lovelace"}', True, None),
    ("crm.contact", "1.0.0", "Some text", 0.5, '{"name":"Bob"}', False, "low_confidence"),
    ("crm.contact", "1.0.0", "Some contact", 0.9, '{"company":"Acme"}', False, "validation_failure"),
    ("unknown.type", "1.0.0", "Some text", 0.9, "{}", False, "validation_failure"),
    ("unknown.type", "1.0.0", "Some text", 0.5, "{}", False, "low_confidence"),
    ("crm.contact", "1.0.0", "", 0.9, '{"name":"Bob"}', False, "validation_failure"),
    ("crm.contact", "1.0.0", "x", 0.7, '{"name":"Bob"}', True, None),
    ("crm.contact", "1.0.0", "x", None, '{"name":"Bob"}', False, "low_confidence"),
    ("crm.contact", "", "x", 0.9, '{"name":"Bob"}', False, "validation_failure"),
    ("crm.contact", "1.0.0", "x", 0.9, "{bad", False, "validation_failure"),
]


def _envelopes(spark):
    return spark.createDataFrame(
        [(str(i), "u", rt, sv, txt, conf, p) for i, (rt, sv, txt, conf, p, _, _) in enumerate(ENVELOPES)],
        "id string, user_id string, record_type string, schema_version string, content_text string, "
        "confidence double, payload string")
