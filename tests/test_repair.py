"""Repaired payloads compared with a plain Python repair; retried notes; the week's agenda. Made-up rows unless read from tables."""

from __future__ import annotations

import datetime
import json
import re

import pytest
from cairn.operators.schemas import PAYLOAD_FIELDS
from cairn.plans import domains
from cairn.sources.tables import Tables
from tests.pyref import payload_valid

PAYLOADS = [
    ("crm.interaction", '{"person_name":"Ann","interaction_type":" Coffee\\n","summary":"x","interaction_date":"d","extra":1,"b":null}'),
    ("crm.interaction", '{"person_name":"Ann","interaction_type":"dinner","summary":"x","interaction_date":"d"}'),
    ("maintenance.task", '{"name":"Filter","frequency_days":" 0090 ","next_due":7}'),
    ("maintenance.task", '{"name":"Filter","frequency_days":"0"}'),
    ("maintenance.task", '{"name":"Filter","frequency_days":1.5,"category":null}'),
    ("maintenance.task", '{"name":"","frequency_days":1}'),
    ("note.thought", '{"content":"x","topics":["a",1,null,"b"],"people":"Ann","thought_type":"IDEA"}'),
    ("note.thought", '[1]'), ("note.thought", '{"content":'), ("note.thought", None), ("note.thought", "{}"),
    ("crm.interaction", '{"person_name":"A","interaction_type":"call","summary":"x","interaction_date":"d","contact_ref":{"entry_id":1}}'),
    ("crm.interaction", '{"person_name":"A","interaction_type":"CALL","summary":"x","interaction_date":"d","contact_ref":{"entry_id":"1"}}'),
    ("jobhunt.application", '{"company_name":"A","title":"B","status":"Applied","applied_date":"d","salary_min":"0","salary_max":-1}'),
]


def plainly_repaired(record_type: str, text: str | None) -> tuple:
    if text is not None and payload_valid(record_type, text):
        return "valid", json.loads(text), []
    try:
        stored = json.loads(text)
    except (TypeError, ValueError):
        return "invalid", text, []
    if not isinstance(stored, dict):
        return "invalid", stored, []
    schema, kept = PAYLOAD_FIELDS[record_type], {}
    least = {"str": "", "str+": "x"}
    for name, value in stored.items():
        if name not in schema:
            continue
        kind, required = schema[name][:2]
        if kind == "enum" and isinstance(value, str):
            value = value.strip().lower()
        elif kind.startswith("int") and isinstance(value, str) and re.fullmatch("[0-9]+", value.strip()):
            value = int(value)
        elif kind == "strs" and isinstance(value, list):
            value = [x for x in value if isinstance(x, str)]
        kept[name] = value
    # A field breaks the schema if a sound payload with that field added is no longer sound.
    sound = {n: s[2][0] if s[0] == "enum" else least.get(s[0], "x") or "x" for n, s in schema.items() if s[1]}
    kept = {n: v for n, v in kept.items() if schema[n][1] or payload_valid(record_type, json.dumps(sound | {n: v}))}
    if payload_valid(record_type, json.dumps(kept)):
        return "repaired", kept, sorted(stored.keys() - kept.keys())
    return "invalid", stored, []


def _loaded(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return text


def test_agenda_holds_every_item_of_the_week_in_order(spark, small):
    rows = domains.week_agenda(spark, small).collect()
    t, first, last = Tables(spark, small), datetime.date(2026, 1, 5), datetime.date(2026, 1, 11)
    of = lambda kind: {(r.id, r.day, r.title) for r in rows if r.kind == kind}
    assert {r.kind for r in rows} >= {"activity", "date", "meal", "maintenance", "follow_up"}
    assert of("maintenance") == {(r.id, max(r.next_due, first), r.name) for r in t.maintenance_tasks.collect() if r.next_due and r.next_due <= last}
    assert of("follow_up") == {(r.id, max(r.follow_up_date, first), r.name) for r in t.professional_contacts.collect()
                               if r.follow_up_date and r.follow_up_date <= last}
    assert of("activity") == {(r.id, r.occurs_on, r.title) for r in domains.get_week_schedule(spark, small).collect()}
    assert of("date") == {(r.id, r.target, r.title) for r in domains.get_upcoming_dates(spark, small).collect() if r.target <= last}
    days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
    assert of("meal") == {(r.id, first + datetime.timedelta(days.index(r.day_of_week)), r.meal)
                          for r in domains.get_meal_plan(spark, small).collect() if r.day_of_week in days}
    order = sorted(rows, key=lambda r: (r.user_id, r.day, r.starts_at or "", r.kind, r.id))
    ranks: dict[str, int] = {}
    for r in order:
        ranks[r.user_id] = ranks.get(r.user_id, 0) + 1
        assert r.rank == ranks[r.user_id]
