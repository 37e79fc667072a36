"""Change replays compared with applying the same calls one at a time in Python."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from cairn.plans import domains
from cairn.sources.tables import Tables, table_path
from cairn.streaming import meal_plans as SM
from tests.conftest import assert_same, rows_of


def _calls(spark, base, tool):
    t = Tables(spark, base)
    users = {r["oidc_subject"]: r["id"] for r in t.mcp_users.collect()}
    seen, out = set(), []
    for r in t.api_requests.where(f"tool = '{tool}'").orderBy("seq").collect():
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        uid = users.get(r["oidc_subject"])
        try:
            args = json.loads(r["arguments"])
        except ValueError:
            continue
        if uid is not None and isinstance(args, dict):
            out.append((r, uid, args))
    return out


def _s(args, k):
    v = args.get(k)
    return v if isinstance(v, str) and v != "" else None


def _n(args, k):
    v = args.get(k)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _date(s):
    if s is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.date.fromisoformat(s)
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
            return dt.datetime.strptime(s, "%m/%d/%Y").date()
    except ValueError:
        return None
    return None


def _tags(s):
    if s is None:
        return None
    parts = [p.strip() for p in s.split(",")]
    parts = [p for p in parts if p]
    return parts or None


def meal_plans_sequential(spark, base):
    t = Tables(spark, base)
    recipes = {(r["id"], r["user_id"]) for r in t.recipes.collect()}
    table = {}
    for r in t.meal_plans.collect():
        table[(r["user_id"], r["week_start"], r["day_of_week"], r["meal_type"])] = r.asDict()
    for r, uid, a in _calls(spark, base, "create_meal_plan"):
        ws, day, meal = _date(_s(a, "week_start")), _s(a, "day_of_week"), _s(a, "meal_type")
        if ws is None or day is None or meal is None:
            continue
        rid = _s(a, "recipe_id")
        if rid is not None and (rid, uid) not in recipes:
            continue
        sv = _n(a, "servings")
        key = (uid, ws, day.lower(), meal.lower())
        row = table.get(key) or {"id": r["request_id"], "user_id": uid, "week_start": ws, "day_of_week": key[2],
                                 "meal_type": key[3], "created_at": r["received_at"]}
        row.update(recipe_id=rid, custom_meal=_s(a, "custom_meal"), servings=int(sv) if sv and sv > 0 else 4,
                   notes=_s(a, "notes"))
        table[key] = row
    return table.values()


PLAN_COLS = ["id", "user_id", "week_start", "day_of_week", "meal_type", "recipe_id", "custom_meal", "servings",
             "notes", "created_at"]


def _counter(rows, cols):
    from collections import Counter
    from tests.conftest import _norm
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_create_meal_plan_equals_sequential(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = _counter(meal_plans_sequential(spark, base), PLAN_COLS)
    assert_same(rows_of(domains.create_meal_plan(spark, base), PLAN_COLS), want)


def test_meal_plan_stream_survives_reordering_and_restart(spark, small, tmp_path):
    """Log split in files whose seq order is reversed, with a redelivery, fed one file per batch."""
    log = pq.read_table(table_path(small, "api_requests"))
    log = log.filter(pq_compute_equal(log, "create_meal_plan"))
    n = log.num_rows
    chunks = [log.slice(2 * n // 3, n - 2 * n // 3), log.slice(n // 3, n // 3), log.slice(0, n // 3),
              log.slice(0, max(1, n // 10))]
    logdir = tmp_path / "log"
    logdir.mkdir()
    t = Tables(spark, small)
    table_dir, ckpt = str(tmp_path / "plans"), str(tmp_path / "ckpt")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, str(logdir / f"part-{i}.parquet"))
        q = SM.start_meal_plan_stream(spark, str(logdir), t.meal_plans, t.recipes, t.mcp_users, table_dir, ckpt,
                                      max_files_per_trigger=1)
        q.awaitTermination()
    got = rows_of(SM.current_meal_plans(spark, table_dir, t.meal_plans), PLAN_COLS)
    assert_same(got, rows_of(domains.create_meal_plan(spark, small), PLAN_COLS))


def pq_compute_equal(table, tool):
    import pyarrow.compute as pc
    return pc.equal(table["tool"], tool)


def recipes_sequential(spark, base):
    t = Tables(spark, base)
    table = {r["id"]: r.asDict() for r in t.recipes.collect()}
    for r, uid, a in _calls(spark, base, "update_recipe"):
        rid = _s(a, "recipe_id")
        if rid is None or rid not in table or table[rid]["user_id"] != uid:
            continue
        patch = {}
        for f in ("name", "cuisine", "notes", "ingredients", "instructions"):
            if _s(a, f) is not None:
                patch[f] = _s(a, f)
        bad = False
        for f in ("ingredients", "instructions"):
            if f in patch:
                try:
                    json.loads(patch[f])
                except ValueError:
                    bad = True
        if bad:
            continue
        for f in ("prep_time_minutes", "cook_time_minutes", "servings"):
            if _n(a, f) is not None:
                patch[f] = int(_n(a, f))
        if _s(a, "tags") is not None:
            patch["tags"] = _tags(_s(a, "tags"))
        if not patch:
            continue
        table[rid].update(patch)
        table[rid]["updated_at"] = r["received_at"]
    return table.values()


RECIPE_COLS = ["id", "user_id", "name", "cuisine", "prep_time_minutes", "cook_time_minutes", "servings",
               "ingredients", "instructions", "tags", "notes", "created_at", "updated_at"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_update_recipe_equals_sequential(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = _counter(recipes_sequential(spark, base), RECIPE_COLS)
    assert_same(rows_of(domains.update_recipe(spark, base), RECIPE_COLS), want)


def tasks_sequential(spark, base):
    t = Tables(spark, base)
    table = {r["id"]: r.asDict() for r in t.maintenance_tasks.collect()}
    for r, uid, a in _calls(spark, base, "log_maintenance"):
        tid = _s(a, "task_id")
        if tid is None or tid not in table or table[tid]["user_id"] != uid:
            continue
        text = _s(a, "completed_date")
        done = _date(text) if text is not None else r["received_at"].date()
        if done is None:
            continue
        task = table[tid]
        task["last_completed"] = done
        f = task["frequency_days"]
        task["next_due"] = done + dt.timedelta(days=f) if f is not None else None
        task["updated_at"] = r["received_at"]
    return table.values()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_maintenance_equals_sequential(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["id", "user_id", "name", "frequency_days", "last_completed", "next_due", "updated_at"]
    assert_same(rows_of(domains.log_maintenance(spark, base), cols), _counter(tasks_sequential(spark, base), cols))


def contacts_sequential(spark, base):
    t = Tables(spark, base)
    table = {r["id"]: dict(r.asDict(), interaction_count=0) for r in t.professional_contacts.collect()}
    for i in t.contact_interactions.collect():
        c = table.get(i["contact_id"])
        if c is not None and c["user_id"] == i["user_id"]:
            c["interaction_count"] += 1
    for r, uid, a in _calls(spark, base, "log_interaction"):
        cid = _s(a, "contact_id")
        if cid is None or cid not in table or table[cid]["user_id"] != uid:
            continue
        if _s(a, "interaction_type") is None or _s(a, "summary") is None:
            continue
        text = _s(a, "interaction_date")
        day = _date(text) if text is not None else r["received_at"].date()
        if day is None:
            continue
        c = table[cid]
        c["last_contacted"], c["updated_at"] = day, r["received_at"]
        c["interaction_count"] += 1
    return table.values()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_interaction_equals_sequential(spark, request, folder):
    base = request.getfixturevalue(folder)
    cols = ["id", "user_id", "name", "last_contacted", "updated_at", "interaction_count"]
    assert_same(rows_of(domains.log_interaction(spark, base), cols), _counter(contacts_sequential(spark, base), cols))
