"""Deleting rows that others refer to, over chains of several tables. All rows are made up."""

from __future__ import annotations

import pytest

from cairn.operators.integrity import cascade_delete, preview_delete
from cairn.plans import consolidate, storing
from cairn.sources.store import Store
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def tables(spark):
    def table(reference, *rows):
        return spark.createDataFrame(list(rows), f"id string, user_id string, {reference} string")
    return {
        "job_companies": table("name", ("c1", "u", "A"), ("c2", "u", "B"), ("c3", "gone", "C")),
        "job_contacts": table("company_id", ("k1", "u", "c1"), ("k2", "v", "c1"), ("k3", "u", "c9"), ("k4", "u", None)),
        "job_postings": table("company_id", ("p1", "u", "c1"), ("p2", "u", "c1"), ("p3", "u", "c9"), ("p4", "u", "c2")),
        "job_applications": table("job_posting_id", ("a1", "u", "p1"), ("a2", "u", "p2"), ("a3", "u", "p3")),
        "job_interviews": table("application_id", ("i1", "u", "a1"), ("i2", "u", "a1"), ("i3", "u", "a2"), ("i4", "u", "a3")),
    }


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([("u",), ("v",)], "id string")


def test_a_missing_company_takes_three_levels_with_it(tables, users):
    actions, left = cascade_delete(tables, users)
    assert set(rows_of(actions)) == {
        ("job_companies", "c3", "delete", None), ("job_postings", "p3", "delete", None), ("job_applications", "a3", "delete", None),
        ("job_interviews", "i4", "delete", None), ("job_contacts", "k3", "set_null", "company_id"),
        ("job_contacts", "k2", "set_null", "company_id")}
    assert {r.id for r in left["job_interviews"].collect()} == {"i1", "i2", "i3"}
    again, _ = cascade_delete(left, users)
    assert again.isEmpty()


def test_preview_counts_rows_at_any_depth(tables, users):
    found = {tuple(r) for r in preview_delete(tables, users).collect()}
    of = lambda table, key: {r[3:] for r in found if r[:2] == (table, key)}
    assert of("job_companies", "c1") == {("job_contacts", "unlink", 1), ("job_postings", "delete", 2),
                                         ("job_applications", "delete", 2), ("job_interviews", "delete", 3)}
    assert of("job_companies", "c2") == {("job_postings", "delete", 1)}
    assert of("job_postings", "p1") == {("job_applications", "delete", 1), ("job_interviews", "delete", 2)}
    assert of("job_applications", "a3") == {("job_interviews", "delete", 1)}
    assert of("mcp_users", "v") == {("job_contacts", "delete", 1)}
    assert not of("job_companies", "c9") and not of("mcp_users", "gone")


def test_preview_agrees_with_deleting_a_contact(spark, small):
    tables = {name: rows.checkpoint() for name, rows in consolidate._tables_with_loads(consolidate.Tables(spark, small)).items()}
    users = consolidate.Tables(spark, small).mcp_users
    found = preview_delete(tables, users).where("table_name = 'professional_contacts'").checkpoint()
    busiest = found.where("affected_table = 'contact_interactions'").orderBy("n", ascending=False).first()
    picked = {n: tables[n] for n in ("professional_contacts", "contact_interactions", "opportunities")}
    before, _ = cascade_delete(picked, users)
    after, _ = cascade_delete(picked | {"professional_contacts": tables["professional_contacts"].where(f"id != '{busiest.id}'")}, users)
    more = after.exceptAll(before).groupBy("table_name").count()
    assert rows_of(more) == rows_of(found.where(f"id = '{busiest.id}'").select("affected_table", "n"))


def test_store_keeps_no_orphans(spark, odd, tmp_path):
    path = str(tmp_path / "store")
    version = storing.store_deletions(spark, odd, path)
    interactions = Store(spark, path).read("contact_interactions")
    contacts = Store(spark, path).read("professional_contacts")
    named = interactions.where("contact_id IS NOT NULL")
    assert named.join(contacts.selectExpr("id AS contact_id", "user_id"), ["contact_id", "user_id"], "left_anti").isEmpty()
    assert storing.store_deletions(spark, odd, path) == version
