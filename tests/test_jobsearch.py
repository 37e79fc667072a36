"""Job-search tables rebuilt from made-up calls: feedback, counts, upcoming interviews, recent applications."""

from __future__ import annotations

import datetime as dt
import json

from cairn.operators import jobsearch as JS
from cairn.operators import loads as LD
from cairn.sources.requests import calls
from cairn.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def _log(spark, rows):
    out = []
    for i, (tool, subject, args) in enumerate(rows):
        out.append((f"r{i}", i + 1, subject, tool, json.dumps(args), None, T0 + dt.timedelta(hours=i)))
    return spark.createDataFrame(out, SCHEMAS["api_requests"])


def test_pipeline_views(spark):
    # Made-up tenants and calls.
    users = spark.createDataFrame([("u1", "Ann", "sub|a", None), ("u2", "Bo", "sub|b", None)], SCHEMAS["mcp_users"])
    log = _log(spark, [
        ("add_company", "sub|a", {"name": "Co"}),                                             # r0
        ("add_job_posting", "sub|a", {"company_id": "r0", "title": "Dev"}),                   # r1
        ("submit_application", "sub|a", {"job_posting_id": "r1", "applied_date": "2025-12-01"}),  # r2
        ("submit_application", "sub|a", {"job_posting_id": "r1", "status": "offer",
                                         "applied_date": "2025-12-03"}),                      # r3
        ("schedule_interview", "sub|a", {"application_id": "r2", "interview_type": "phone",
                                         "scheduled_at": "2026-01-06 10:00"}),                # r4
        ("schedule_interview", "sub|a", {"application_id": "r3", "interview_type": "onsite",
                                         "scheduled_at": "2026-01-12 12:00:00"}),             # r5
        ("schedule_interview", "sub|a", {"application_id": "r3", "interview_type": "onsite",
                                         "scheduled_at": "2026-01-12T12:00:01Z"}),            # r6
        ("log_interview_notes", "sub|a", {"interview_id": "r4", "feedback": "good", "rating": 4.5}),  # r7
        ("log_interview_notes", "sub|a", {"interview_id": "r4", "feedback": "again", "rating": 9}),   # r8
        ("log_interview_notes", "sub|b", {"interview_id": "r5", "feedback": "not mine"}),            # r9
        ("log_interview_notes", "sub|a", {"interview_id": "r11", "feedback": "too early"}),          # r10
        ("schedule_interview", "sub|a", {"application_id": "r3", "interview_type": "onsite",
                                         "scheduled_at": "2026-03-01 12:00"}),               # r11
    ])
    apps_loaded = LD.load_applications(log, users)
    interviews = JS.interviews_table(LD.load_interviews(log, users, apps_loaded))
    notes = JS.parse_interview_notes(calls(log, users, "log_interview_notes"), interviews)
    done = {r["id"]: r for r in JS.log_interview_notes(interviews, notes).collect()}
    assert done["r4"]["status"] == "completed" and done["r4"]["feedback"] == "again" and done["r4"]["rating"] is None
    assert done["r5"]["status"] == "scheduled" and done["r11"]["status"] == "scheduled"
    apps = JS.applications_table(apps_loaded)
    counts = {(r["status"], r["rank"]): r["n"] for r in JS.application_status_counts(apps).collect()}
    assert counts == {("applied", 1): 1, ("offer", 2): 1, (None, None): 2}
    ivs = JS.interviews_table(LD.load_interviews(log, users, apps_loaded))
    up = JS.get_upcoming_interviews(JS.log_interview_notes(ivs, notes), apps, "2026-01-05 12:00:00").collect()
    assert [(r["interview_id"], r["rank"]) for r in sorted(up, key=lambda r: r["rank"])] == [("r5", 1)]
    n = {r["user_id"]: r["n"] for r in JS.upcoming_interview_count(
        JS.log_interview_notes(ivs, notes), users, "2026-01-05 12:00:00").collect()}
    assert n == {"u1": 1, "u2": 0}
    recent = [r["application_id"] for r in sorted(JS.recent_applications(apps).collect(), key=lambda r: r["rank"])]
    assert recent == ["r3", "r2"]
    overview = {r["user_id"]: r for r in JS.job_search_overview(apps, JS.log_interview_notes(ivs, notes), users,
                                                                 "2026-01-05 12:00:00").collect()}
    assert overview["u1"]["total_applications"] == 2 and overview["u1"]["recent_application_ids"] == ["r3", "r2"]
    assert overview["u2"]["status_counts"] == {} and overview["u2"]["total_applications"] == 0
