"""Storing logged calls: what the store holds equals what the jobs return, and no run adds anything twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cairn.plans import domains, storing
from cairn.sources.store import Store, VersionConflict
from cairn.sources.tables import SCHEMAS, Tables
from tests.conftest import assert_same, rows_of


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory) -> Store:
    path = str(tmp_path_factory.mktemp("store") / "own")
    storing.store_calls(spark, small, path)
    return Store(spark, path)


def test_entries_are_those_of_the_job(spark, small, stored):
    job = storing.append_entries(spark, small)
    assert_same(rows_of(stored.read("entries"), job.columns), rows_of(job))
    new = stored.read("entries").join(Tables(spark, small).entries, "id", "left_anti")
    assert new.count() > 0
    assert new.where("embedding IS NULL OR entities IS NULL OR user_id IS NULL").count() == 0


@pytest.mark.parametrize("table, tool", sorted((table, tool) for tool, table in storing.LOADED.items()))
def test_loaded_rows_and_rejected_calls(spark, small, stored, table, tool):
    loaded = getattr(domains, tool)(spark, small)
    accepted = loaded.where("accepted").select(F.col("request_id").alias("id"), "user_id")
    here = stored.read(table).select("id", "user_id").join(accepted.select("id"), "id", "left_semi")
    assert_same(rows_of(here, ["id", "user_id"]), rows_of(accepted))
    rejected = stored.read(storing.HANDLED).where("reason IS NOT NULL").select("request_id")
    assert loaded.where("NOT accepted").join(rejected, "request_id", "left_anti").count() == 0


@pytest.mark.parametrize("table, job", [
    ("recipes", domains.update_recipe), ("maintenance_tasks", domains.log_maintenance), ("meal_plans", domains.create_meal_plan)])
def test_changed_rows(spark, small, stored, table, job):
    """Rows that were there before the log; the log's own rows can take changes too, which these jobs don't see."""
    before = getattr(Tables(spark, small), table).select("id")
    want = job(spark, small).join(before, "id", "left_semi")
    here = stored.read(table).join(before, "id", "left_semi")
    assert_same(rows_of(here, want.columns), rows_of(want))


def test_every_call_is_handled_once(spark, small, stored):
    handled = stored.read(storing.HANDLED)
    tools = ["capture", "add_item", *storing.LOADED, "schedule_interview", *storing.CHANGING]
    sent = Tables(spark, small).api_requests.where(F.col("tool").isin(tools)).select("request_id").distinct()
    assert_same(rows_of(handled.select("request_id")), rows_of(sent))


def test_another_run_changes_nothing(spark, small, stored):
    assert storing.store_calls(spark, small, stored.path) == stored.version


def test_a_stop_before_publishing_changes_nothing(spark, small, tmp_path, monkeypatch, stored):
    path = str(tmp_path / "own")
    version = storing.open_store(spark, small, path).version
    with monkeypatch.context() as stopped:
        stopped.setattr(Store, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            storing.store_captures(spark, small, path)
    assert Store(spark, path).version == version
    storing.store_captures(spark, small, path)
    columns = [c for c in SCHEMAS["entries"].fieldNames() if c != "embedding"]
    assert_same(rows_of(Store(spark, path).read("entries"), columns), rows_of(stored.read("entries"), columns))


def test_only_one_of_two_writers_publishes(spark, tmp_path):
    path = str(tmp_path / "own")
    first, second = Store(spark, path), Store(spark, path)
    first.commit({"numbers": spark.range(3)})
    with pytest.raises(VersionConflict):
        second.commit({"numbers": spark.range(5)})
    again = Store(spark, path)
    again.commit({"numbers": spark.range(3, 5)}, {"others": spark.range(1)})
    assert sorted(r["id"] for r in Store(spark, path).read("numbers").collect()) == [0, 1, 2, 3, 4]
    assert first.read("numbers").count() == 3
