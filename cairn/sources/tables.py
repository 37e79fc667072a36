"""Declared schemas of the store's tables and a reader that applies them.

Schemas are fixed, never inferred: a reader with an explicit schema prunes
columns at the Parquet scan and fails loudly on a type drift.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B, TS, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.BooleanType(), T.TimestampType(), T.DateType())
STRINGS = T.ArrayType(T.StringType())
VECTOR = T.ArrayType(T.FloatType())
ENTITIES = T.StructType([T.StructField("people", STRINGS), T.StructField("orgs", STRINGS),
                         T.StructField("dates", STRINGS)])


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "mcp_users": _schema(("id", S), ("name", S), ("oidc_subject", S), ("created_at", TS)),
    "entries": _schema(
        ("id", S), ("user_id", S), ("record_type", S), ("schema_version", S), ("source", S),
        ("confidence", D), ("failure_mode", S), ("content_text", S), ("payload", S), ("tags", STRINGS),
        ("entities", ENTITIES), ("embedding", VECTOR), ("created_at", TS), ("updated_at", TS),
        ("deleted_at", TS)),
    "thoughts": _schema(("id", S), ("user_id", S), ("content", S), ("embedding", VECTOR), ("metadata", S),
                        ("created_at", TS), ("updated_at", TS)),
    "api_requests": _schema(("request_id", S), ("seq", L), ("oidc_subject", S), ("tool", S),
                            ("arguments", S), ("sent_at", TS), ("received_at", TS)),
    "link_requests": _schema(("request_id", S), ("seq", L), ("oidc_subject", S), ("tool", S),
                             ("arguments", S), ("sent_at", TS), ("received_at", TS)),
    "job_contacts": _schema(("id", S), ("user_id", S), ("company_id", S), ("name", S), ("title", S), ("email", S),
                            ("phone", S), ("role_in_process", S), ("notes", S), ("professional_crm_contact_id", S),
                            ("created_at", TS)),
    "recipes": _schema(("id", S), ("user_id", S), ("name", S), ("cuisine", S), ("prep_time_minutes", I),
                       ("cook_time_minutes", I), ("servings", I), ("ingredients", S), ("instructions", S),
                       ("tags", STRINGS), ("notes", S), ("created_at", TS), ("updated_at", TS)),
    "meal_plans": _schema(("id", S), ("user_id", S), ("week_start", DT), ("day_of_week", S), ("meal_type", S),
                          ("recipe_id", S), ("custom_meal", S), ("servings", I), ("notes", S),
                          ("created_at", TS)),
    "family_members": _schema(("id", S), ("user_id", S), ("name", S), ("relationship", S),
                              ("date_of_birth", DT), ("notes", S), ("created_at", TS)),
    "activities": _schema(("id", S), ("user_id", S), ("family_member_id", S), ("title", S),
                          ("activity_type", S), ("location", S), ("start_date", DT), ("end_date", DT),
                          ("start_time", S), ("end_time", S), ("day_of_week", S), ("recurring", B),
                          ("notes", S), ("created_at", TS), ("updated_at", TS)),
    "important_dates": _schema(("id", S), ("user_id", S), ("family_member_id", S), ("title", S),
                               ("event_date", DT), ("recurring_yearly", B), ("reminder_days_before", I),
                               ("notes", S), ("created_at", TS)),
    "maintenance_tasks": _schema(("id", S), ("user_id", S), ("name", S), ("category", S), ("location", S),
                                 ("frequency_days", I), ("next_due", DT), ("last_completed", DT),
                                 ("notes", S), ("created_at", TS), ("updated_at", TS)),
    "professional_contacts": _schema(
        ("id", S), ("user_id", S), ("name", S), ("company", S), ("title", S), ("email", S), ("phone", S),
        ("linkedin_url", S), ("how_we_met", S), ("tags", STRINGS), ("notes", S), ("last_contacted", DT),
        ("follow_up_date", DT), ("created_at", TS), ("updated_at", TS)),
    "contact_interactions": _schema(("id", S), ("user_id", S), ("contact_id", S), ("interaction_type", S),
                                    ("summary", S), ("follow_up_needed", B), ("follow_up_notes", S),
                                    ("interaction_date", DT), ("created_at", TS)),
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the store under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to every table under one folder: ``Tables(spark, base).entries``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
