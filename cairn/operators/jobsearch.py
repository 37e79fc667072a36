"""Job search pipeline: interview feedback, status counts, upcoming interviews, recent applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import json as J
from cairn.functions.dates import instant_lit
from cairn.operators.changes import reject_unless, with_reason
from cairn.operators.ranking import rank_within


def interviews_table(loaded: DataFrame) -> DataFrame:
    return loaded.where("accepted").select(
        F.col("request_id").alias("id"), "user_id", "application_id", "interview_type", "scheduled_at",
        "duration_minutes", "interviewer_name", "interviewer_title", "notes", "status",
        F.col("seq").alias("scheduled_seq"),
        F.lit(None).cast("string").alias("feedback"), F.lit(None).cast("int").alias("rating"))


def parse_interview_notes(changes: DataFrame, interviews: DataFrame) -> DataFrame:
    """Logged feedback, rejected if it names no interview that its tenant had scheduled by then."""
    a = J.Args(F.col("args"))
    r = a.number("rating")
    df = with_reason(changes.select("request_id", "user_id", "seq", "received_at",
                                    a.nonempty("interview_id").alias("interview_id"),
                                    a.nonempty("feedback").alias("feedback"),
                                    F.when(r.between(1, 5), r.try_cast("int")).alias("rating")))
    df = reject_unless(df, F.col("interview_id").isNotNull(), "missing interview_id")
    df = reject_unless(df, F.col("feedback").isNotNull(), "missing feedback")
    known = interviews.select(F.col("id").alias("interview_id"), "user_id", "scheduled_seq")
    in_time = F.coalesce(F.col("scheduled_seq") < F.col("seq"), F.lit(False))
    return reject_unless(df.join(known, ["interview_id", "user_id"], "left"), in_time, "unknown interview").drop(
        "scheduled_seq")


def log_interview_notes(interviews: DataFrame, notes: DataFrame) -> DataFrame:
    """Interviews after feedback: the latest-arriving note completes it and sets or clears its rating."""
    last = notes.where(F.col("reason").isNull()).groupBy("interview_id").agg(
        F.max_by(F.struct("feedback", "rating"), "seq").alias("last"))
    j = interviews.join(last, interviews["id"] == last["interview_id"], "left").drop("interview_id")
    done = F.col("last").isNotNull()
    cols = [F.when(done, F.lit("completed")).otherwise(F.col("status")).alias("status"),
            F.when(done, F.col("last.feedback")).otherwise(F.col("feedback")).alias("feedback"),
            F.when(done, F.col("last.rating")).otherwise(F.col("rating")).alias("rating")]
    keep = [c for c in interviews.columns if c not in ("status", "feedback", "rating")]
    return j.select(*keep, *cols)


def applications_table(loaded: DataFrame) -> DataFrame:
    return loaded.where("accepted").select(
        F.col("request_id").alias("id"), "user_id", "job_posting_id", "status", "applied_date", "job_title",
        "company_name", F.col("received_at").alias("created_at"))


def application_status_counts(applications: DataFrame) -> DataFrame:
    """Counts by status per tenant, plus a total row (status NULL, rank NULL)."""
    counts = applications.groupBy("user_id", "status").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id").orderBy(F.col("n").desc(), F.col("status").asc())
    by_status = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    totals = counts.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("n")).select(
        "user_id", F.lit(None).cast("string").alias("status"), "n", F.lit(None).cast("int").alias("rank"))
    return by_status.select("user_id", "status", "n", "rank").unionByName(totals)


def _upcoming(interviews: DataFrame, as_of: str, days: int) -> DataFrame:
    start = instant_lit(as_of)
    end = start + F.make_dt_interval(F.lit(days))
    return interviews.where((F.col("status") == "scheduled") & F.col("scheduled_at").between(start, end))


def upcoming_interview_count(interviews: DataFrame, users: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    n = _upcoming(interviews, as_of, days).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return users.select(F.col("id").alias("user_id")).join(n, "user_id", "left").select(
        "user_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def get_upcoming_interviews(interviews: DataFrame, applications: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    up = _upcoming(interviews, as_of, days)
    apps = applications.select(F.col("id").alias("application_id"), "user_id", "job_title", "company_name")
    j = up.join(apps, ["application_id", "user_id"], "inner")
    j = rank_within(j, ["user_id"], "scheduled_at", [F.col("scheduled_at").asc(), F.col("id").asc()])
    return j.select("user_id", "rank", F.col("id").alias("interview_id"), "scheduled_at", "interview_type",
                    "duration_minutes", "job_title", "company_name")


def recent_applications(applications: DataFrame, k: int = 5) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("applied_date").desc(), F.col("id").asc())
    return (applications.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("user_id", "rank", F.col("id").alias("application_id"), "job_title", "company_name", "status",
                    "applied_date"))


def job_search_overview(applications: DataFrame, interviews: DataFrame, users: DataFrame, as_of: str,
                        days: int = 7) -> DataFrame:
    counts = applications.groupBy("user_id", "status").agg(F.count(F.lit(1)).alias("n")).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("status_counts"),
        F.sum("n").cast("bigint").alias("total_applications"))
    upcoming = upcoming_interview_count(interviews, users, as_of, days).withColumnRenamed("n", "upcoming_interviews")
    recent = recent_applications(applications).groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "application_id"))),
                    lambda s: s["application_id"]).alias("recent_application_ids"))
    j = upcoming.join(counts, "user_id", "left").join(recent, "user_id", "left")
    return j.select("user_id",
                    F.coalesce("status_counts", F.create_map().cast("map<string,bigint>")).alias("status_counts"),
                    F.coalesce("total_applications", F.lit(0)).cast("bigint").alias("total_applications"),
                    "upcoming_interviews",
                    F.coalesce("recent_application_ids", F.array().cast("array<string>"))
                     .alias("recent_application_ids"))
