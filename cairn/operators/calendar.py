"""Family calendar: weekly schedules, activity search and upcoming important dates."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import json as J
from cairn.functions.dates import date_lit
from cairn.functions.text import contains_ci
from cairn.operators.lookup import own_parent, ranked_matches
from cairn.operators.ranking import rank_within

# Weekday names as stored, Monday first; a recurring activity's offset in its week.
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def get_week_schedule(activities: DataFrame, members: DataFrame, week_start: str) -> DataFrame:
    """One row per occurrence in the seven days from ``week_start`` (a Monday)."""
    ws = date_lit(week_start)
    we = F.date_add(ws, 6)
    offset = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    once = F.when(~F.col("recurring") & F.col("start_date").between(ws, we), F.col("start_date"))
    weekly = F.when(F.col("recurring") & (offset > 0) & (F.col("start_date") <= we)
                    & (F.col("end_date").isNull() | (F.col("end_date") >= ws)),
                    F.date_add(ws, (offset - 1).cast("int")))
    occ = activities.withColumn("occurs_on", F.coalesce(once, weekly)).where(F.col("occurs_on").isNotNull())
    occ = own_parent(occ, members, "family_member_id", {"name": "member_name"})
    occ = occ.withColumn("member_name", F.coalesce("member_name", F.lit("Family")))
    order = [F.col("occurs_on").asc(), F.col("day_of_week").isNull().asc(), F.col("start_time").asc_nulls_last(),
             F.col("title").asc(), F.col("id").asc()]
    return rank_within(occ, ["user_id"], "occurs_on", order).select(
        "user_id", "occurs_on", "id", "title", "start_time", "end_time", "location", "member_name", "rank")


def search_activities(requests: DataFrame, activities: DataFrame, members: DataFrame) -> DataFrame:
    a = J.Args(F.col("args"))
    reqs = requests.select("request_id", "user_id", a.nonempty("query").alias("f_query"),
                           a.nonempty("activity_type").alias("f_type"),
                           a.nonempty("family_member_id").alias("f_member"))
    rows = own_parent(activities, members, "family_member_id", {"name": "member_name"}).withColumn(
        "member_name", F.coalesce("member_name", F.lit("Family")))
    cond = ((F.col("f_query").isNull() | contains_ci(F.col("title"), F.col("f_query"))
             | contains_ci(F.col("notes"), F.col("f_query")))
            & (F.col("f_type").isNull() | contains_ci(F.col("activity_type"), F.col("f_type")))
            & (F.col("f_member").isNull() | F.coalesce(F.col("family_member_id") == F.col("f_member"), F.lit(False))))
    terms = {"f_query": ["title", "notes"], "f_type": ["activity_type"]}
    return ranked_matches(reqs, rows, cond, terms, "start_date", [F.col("start_date").desc(), F.col("title").asc(), F.col("id").asc()],
                          ["id", "title", "activity_type", "start_date", "member_name"])


def agenda(parts: dict[str, DataFrame], week_start: str) -> DataFrame:
    """One ordered list per tenant of what the seven days from ``week_start`` hold.

    ``parts`` gives for each kind of item user_id, day, id, title and, where it has a time, starts_at (HH:mm:ss).
    What is overdue falls on the first day; later items are left out.
    """
    first = date_lit(week_start)
    items = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.withColumn("kind", F.lit(kind)) for kind, df in parts.items()])
    due = items.where(F.col("day") <= F.date_add(first, 6)).withColumn("day", F.greatest("day", first))
    order = [F.col("day").asc(), F.col("starts_at").asc_nulls_first(), F.col("kind").asc(), F.col("id").asc()]
    return rank_within(due, ["user_id"], "day", order).select("user_id", "rank", "day", "starts_at", "kind", "id", "title")


def get_upcoming_dates(dates: DataFrame, members: DataFrame, today: str, days: int = 30) -> DataFrame:
    """Important dates whose next target is within ``days`` of ``today``; yearly ones never wrap."""
    t = date_lit(today)
    year = F.year(t)
    feb29 = (F.month("event_date") == 2) & (F.dayofmonth("event_date") == 29)
    yearly = F.make_date(year, F.month("event_date"), F.when(feb29, F.lit(28)).otherwise(F.dayofmonth("event_date")))
    target = F.when(F.col("recurring_yearly"), yearly).otherwise(F.col("event_date"))
    d = dates.withColumn("target", target).where(F.col("target").between(t, F.date_add(t, days)))
    d = own_parent(d, members, "family_member_id", {"name": "member_name"})
    d = rank_within(d, ["user_id"], "target", [F.col("target").asc(), F.col("title").asc(), F.col("id").asc()])
    return d.select("user_id", "rank", "id", "title", "target",
                    F.datediff("target", t).cast("int").alias("days_until"), "recurring_yearly", "member_name")
