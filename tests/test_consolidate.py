"""Migration, integrity and the remaining domain jobs."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.plans import consolidate, domains, streams
from cairn.sources.tables import Tables


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_migrate_thoughts_payload_rules(spark, request, folder):
    base = request.getfixturevalue(folder)
    src = {r["id"]: r for r in Tables(spark, base).thoughts.collect()}
    for r in consolidate.migrate_thoughts(spark, base).collect():
        s = src[r["id"]]
        try:
            meta = json.loads(s["metadata"]) if s["metadata"] is not None else {}
        except ValueError:
            meta = {}
        if not isinstance(meta, dict):
            meta = {}
        p = json.loads(r["payload"])
        assert set(p) == {"content", "thought_type", "topics", "people", "action_items", "dates_mentioned"}
        assert p["content"] == s["content"] == r["content_text"]
        t = meta.get("type")
        want_type = t if isinstance(t, str) else (json.dumps(t, separators=(",", ":")) if t is not None else None)
        assert p["thought_type"] == (want_type if want_type else "observation")
        for k in ("topics", "people", "action_items", "dates_mentioned"):
            assert p[k] == meta.get(k, [])
        topics = meta.get("topics")
        assert r["tags"] == ([x for x in topics if isinstance(x, str)] if isinstance(topics, list) else [])
        src_val = meta.get("source")
        want_source = "migrated" if src_val is None else (src_val if isinstance(src_val, str) else None)
        if want_source is not None:
            assert r["source"] == want_source
        assert r["created_at"] is not None and r["updated_at"] is not None


def test_migrate_contacts_and_maintenance_texts(spark, small):
    contacts = {r["id"]: r for r in Tables(spark, small).professional_contacts.collect()}
    for r in consolidate.migrate_contacts(spark, small).collect():
        c = contacts[r["id"]]
        want = "contact: " + c["name"] + (f" at {c['company']}" if c["company"] is not None else "") + (
            f" ({c['title']})" if c["title"] is not None else "")
        assert r["content_text"] == want
        p = json.loads(r["payload"])
        assert p["tags"] == (c["tags"] or []) and all(v is not None for v in p.values())
        assert r["tags"] == (c["tags"] or [])
    tasks = {r["id"]: r for r in Tables(spark, small).maintenance_tasks.collect()}
    for r in consolidate.migrate_maintenance(spark, small).collect():
        t = tasks[r["id"]]
        p = json.loads(r["payload"])
        assert p.get("frequency_days") == t["frequency_days"]
        assert p.get("next_due") == (t["next_due"].isoformat() if t["next_due"] else None)


def test_migrate_all_is_rerunnable_and_reconciles(spark, small):
    t = Tables(spark, small)
    first = consolidate.MG.migrate_all(t.entries, consolidate._migrated_parts(t)).cache()
    ids = [r["id"] for r in first.select("id").collect()]
    assert len(ids) == len(set(ids))
    again = consolidate.MG.migrate_all(first, consolidate._migrated_parts(t))
    assert again.count() == first.count()
    report = {r["item"]: r["n"] for r in consolidate.reconcile_migration(spark, small).collect()}
    assert report["actual"] >= report["expected"]
    assert report["expected"] == sum(report[k] for k in ("thoughts", "professional_contacts",
                                                         "contact_interactions", "maintenance_tasks",
                                                         "job_applications"))


def test_cascade_delete_actions(spark, odd):
    t = Tables(spark, odd)
    users = {r["id"] for r in t.mcp_users.collect()}
    actions = consolidate.cascade_delete(spark, odd).collect()
    deletes = {(a["table_name"], a["row_id"]) for a in actions if a["action"] == "delete"}
    for name in consolidate.CASCADE_TABLES:
        for r in getattr(t, name).collect():
            if r["user_id"] not in users:
                assert (name, r["id"]) in deletes
    for a in actions:
        if a["action"] == "set_null":
            assert (a["table_name"], a["row_id"]) not in deletes


def test_shopping_list_rows(spark, small):
    t = Tables(spark, small)
    recipes = {(r["id"], r["user_id"]): r for r in t.recipes.collect()}
    want = Counter()
    for p in t.meal_plans.where(F.col("week_start") == F.lit("2026-01-05").cast("date")).collect():
        rec = recipes.get((p["recipe_id"], p["user_id"]))
        if rec is None:
            continue
        try:
            items = json.loads(rec["ingredients"])
        except ValueError:
            continue
        ok = isinstance(items, list) and all(
            isinstance(i, dict) and all(i.get(k) is None or isinstance(i.get(k), str)
                                        for k in ("name", "quantity", "unit")) for i in items)
        if not ok:
            continue
        for pos, i in enumerate(items):
            want[(p["user_id"], p["id"], pos, i.get("name") or "", i.get("quantity") or None,
                  i.get("unit") or None, rec["name"])] += 1
    got = Counter(tuple(r) for r in domains.generate_shopping_list(spark, small).collect())
    assert got == want


def test_link_thought_appends_in_arrival_order(spark, small):
    before = {r["id"]: r["notes"] for r in Tables(spark, small).professional_contacts.collect()}
    after = domains.link_thought_to_contact(spark, small).collect()
    assert len(after) == len(before)
    for r in after:
        old = before[r["id"]] or ""
        if r["notes"] != before[r["id"]]:
            assert r["notes"].startswith(old) and "[Linked thought " in r["notes"][len(old):]


def test_capture_stream_restart_adds_nothing(spark, small):
    first = streams.capture_stream(spark, small)
    n = first.count()
    ids = [r["id"] for r in first.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert streams.capture_stream(spark, small).count() == n
