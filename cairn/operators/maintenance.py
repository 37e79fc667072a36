"""Home maintenance: due tasks, logged completions and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import json as J
from cairn.functions.dates import date_lit, parse_date, utc_date
from cairn.functions.text import contains_ci
from cairn.operators.changes import owned_by_tenant, reject_unless, with_reason
from cairn.operators.lookup import ranked_matches
from cairn.operators.ranking import rank_within

# 9999-12-31, the last date there is, in days since 1970.
LAST_DAY = 2_932_896


def get_upcoming_maintenance(tasks: DataFrame, today: str, days: int = 30) -> DataFrame:
    """Tasks due within ``days`` of ``today``, overdue ones included; NULL due dates never."""
    due = tasks.where(F.col("next_due").isNotNull() & (F.col("next_due") <= F.date_add(date_lit(today), days)))
    due = rank_within(due, ["user_id"], "next_due", [F.col("next_due").asc(), F.col("id").asc()])
    return due.select("user_id", "rank", "id", "name", "category", "location", "next_due", "last_completed",
                      "frequency_days")


def parse_completions(changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """log_maintenance calls with cleaned fields and a rejection reason."""
    a = J.Args(F.col("args"))
    text = a.nonempty("completed_date")
    df = with_reason(changes.select(
        "request_id", "user_id", "seq", "received_at", a.nonempty("task_id").alias("task_id"),
        F.coalesce(parse_date(text), F.when(text.isNull(), utc_date(F.col("received_at")))).alias("completed_date"),
        a.nonempty("performed_by").alias("performed_by"),
        F.round(a.decimal("cost"), 2).try_cast("decimal(10,2)").alias("cost"),
        a.nonempty("notes").alias("notes")))
    df = reject_unless(df, F.col("task_id").isNotNull(), "missing task_id")
    df = reject_unless(df, F.col("completed_date").isNotNull(), "bad completed_date")
    return owned_by_tenant(df, "task_id", tasks, "unknown task")


def maintenance_logs(completions: DataFrame) -> DataFrame:
    """Accepted completions as log rows (id = request_id)."""
    return completions.where(F.col("reason").isNull()).select(
        F.col("request_id").alias("id"), "user_id", "task_id", "completed_date", "performed_by", "cost", "notes",
        "seq", F.col("received_at").alias("created_at"))


def log_maintenance(tasks: DataFrame, completions: DataFrame) -> DataFrame:
    """Next tasks snapshot: the latest-arriving completion sets last_completed and next_due."""
    last = maintenance_logs(completions).groupBy("task_id").agg(
        F.max_by(F.struct("completed_date", "created_at"), "seq").alias("last"))
    j = tasks.join(last, tasks["id"] == last["task_id"], "left")
    done = F.col("last").isNotNull()
    due_day = F.unix_date("last.completed_date") + F.col("frequency_days").cast("long")
    changed = {
        "last_completed": F.when(done, F.col("last.completed_date")).otherwise(F.col("last_completed")),
        "next_due": F.when(done, F.when(due_day <= LAST_DAY, F.date_from_unix_date(due_day.try_cast("int"))))
                     .otherwise(F.col("next_due")),
        "updated_at": F.when(done, F.col("last.created_at")).otherwise(F.col("updated_at")),
    }
    return j.select(*[changed[c].alias(c) if c in changed else tasks[c] for c in tasks.columns])


def search_maintenance_history(requests: DataFrame, logs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each request's tenant's earlier completions, latest first, with filters."""
    a = J.Args(F.col("args"))
    ft, tt = a.nonempty("from_date"), a.nonempty("to_date")
    reqs = requests.select("request_id", "user_id", "seq", a.nonempty("task_id").alias("f_task"),
                           a.nonempty("category").alias("f_category"), ft.alias("ft"), tt.alias("tt"),
                           parse_date(ft).alias("f_from"), parse_date(tt).alias("f_to"))
    reqs = reqs.where((F.col("ft").isNull() | F.col("f_from").isNotNull())
                      & (F.col("tt").isNull() | F.col("f_to").isNotNull()))
    t = tasks.select(F.col("id").alias("task_id"), "user_id", F.col("name").alias("task_name"), "category")
    rows = logs.select(F.col("id").alias("log_id"), "user_id", "task_id", "completed_date", "performed_by", "cost",
                       F.col("seq").alias("log_seq")).join(t, ["task_id", "user_id"], "inner")
    cond = ((F.col("log_seq") < F.col("seq"))
            & (F.col("f_task").isNull() | (F.col("task_id") == F.col("f_task")))
            & (F.col("f_category").isNull() | contains_ci(F.col("category"), F.col("f_category")))
            & (F.col("f_from").isNull() | (F.col("completed_date") >= F.col("f_from")))
            & (F.col("f_to").isNull() | (F.col("completed_date") <= F.col("f_to"))))
    return ranked_matches(reqs, rows, cond, {"f_category": ["category"]}, "completed_date", [F.col("completed_date").desc(), F.col("log_id").asc()],
                          ["log_id", "task_id", "task_name", "completed_date", "performed_by", "cost"], "log_id")
