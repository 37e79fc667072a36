"""Integrity of the domain tables: constraint violations and the delete rules.

Keys, uniqueness, tenant ownership and foreign keys are checked with
aggregations and equi-joins only; nothing is collected.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    """A column that names a row of another table; an owned row goes with its parent, others lose the reference."""

    child: str
    column: str
    parent: str
    owned: bool = False


# References to a table come after the table's own.
REFERENCES = [
    Reference("meal_plans", "recipe_id", "recipes"),
    Reference("activities", "family_member_id", "family_members"),
    Reference("important_dates", "family_member_id", "family_members"),
    Reference("contact_interactions", "contact_id", "professional_contacts", owned=True),
    Reference("opportunities", "contact_id", "professional_contacts"),
    Reference("maintenance_logs", "task_id", "maintenance_tasks", owned=True),
    Reference("job_contacts", "company_id", "job_companies"),
    Reference("job_postings", "company_id", "job_companies", owned=True),
    Reference("job_applications", "job_posting_id", "job_postings", owned=True),
    Reference("job_interviews", "application_id", "job_applications", owned=True),
]


def references(tables: dict[str, DataFrame]) -> list[Reference]:
    """The references between the given tables."""
    return [r for r in REFERENCES if r.child in tables and r.parent in tables]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violation(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_id, rule for every broken key, uniqueness, user, foreign-key or tenant rule."""
    out = []
    for name, df in tables.items():
        dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("id")
        out.append(_violation(df.join(dup, "id", "left_semi"), name, "primary_key"))
    plans = tables["meal_plans"]
    slot = ["user_id", "week_start", "day_of_week", "meal_type"]
    shared = plans.groupBy(*slot).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    out.append(_violation(plans.join(shared, slot, "left_semi"), "meal_plans", "unique"))
    users = tables["mcp_users"].select(F.col("id").alias("user_id"))
    for name, df in tables.items():
        if name != "mcp_users":
            out.append(_violation(df.join(users, "user_id", "left_anti"), name, "user"))
    for child, col, parent, _ in references(tables):
        c = tables[child].where(F.col(col).isNotNull())
        p = tables[parent]
        any_id = p.select(F.col("id").alias(col)).distinct()
        same = p.select(F.col("id").alias(col), "user_id").distinct()
        out.append(_violation(c.join(any_id, col, "left_anti"), child, "foreign_key"))
        out.append(_violation(c.join(any_id, col, "left_semi").join(same, [col, "user_id"], "left_anti"), child,
                              "tenant"))
    return _union(out)


def _actions(df: DataFrame, table: str, cleared: str | None = None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                     F.lit("set_null" if cleared else "delete").alias("action"),
                     F.lit(cleared).cast("string").alias("column_name"))


def cascade_delete(tables: dict[str, DataFrame], users: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(actions, next snapshots) after removing unowned rows and applying the delete rules.

    Rows whose user is unknown are deleted, and so are rows owned by a missing parent, however long the chain.
    Other references to a missing parent are set to NULL. A parent is missing when no surviving row of its table
    has that id and the same user_id.
    """
    known = users.select(F.col("id").alias("user_id"))
    nxt = {n: df.join(known, "user_id", "left_semi") for n, df in tables.items()}
    actions = [_actions(df.join(known, "user_id", "left_anti"), n) for n, df in tables.items()]
    for child, col, parent, owned in references(tables):
        alive = nxt[parent].select(F.col("id").alias(col), "user_id", F.lit(True).alias("_alive")).distinct()
        c = nxt[child].join(alive, [col, "user_id"], "left")
        broken = F.col(col).isNotNull() & F.col("_alive").isNull()
        actions.append(_actions(c.where(broken), child, None if owned else col))
        if owned:
            c = c.where(~broken)
        else:
            c = c.withColumn(col, F.when(~broken, F.col(col)))
        nxt[child] = c.select(*tables[child].columns)
    return _union(actions).distinct(), nxt


def preview_delete(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """What deleting a row would do to others, for every row of any table that others refer to.

    Returns table_name, id, user_id, affected_table, action (delete or unlink) and n, the number of rows affected.
    Rows below a row are counted per parent, and only these counts are carried further up, so a parent of very many
    rows is no burden. Deleting a user deletes all of its rows.
    """
    key = ["id", "user_id"]
    below: dict[str, list[DataFrame]] = {}
    for child, col, parent, owned in reversed(references(tables)):
        owner = tables[child].where(F.col(col).isNotNull()).select(F.col(col).alias("parent"), *key)
        found = [owner.groupBy("parent", "user_id").agg(F.count(F.lit(1)).alias("n")).withColumns(
            {"affected_table": F.lit(child), "action": F.lit("delete" if owned else "unlink")})]
        if owned and child in below:
            found.append(_union(below[child]).join(owner.dropDuplicates(key), key).groupBy(
                "parent", "user_id", "affected_table", "action").agg(F.sum("n").alias("n")))
        below.setdefault(parent, []).extend(f.withColumnRenamed("parent", "id") for f in found)
    out = [_union(found).join(tables[parent].select(*key), key, "left_semi").withColumn("table_name", F.lit(parent))
           for parent, found in below.items()]
    owned_rows = _union([df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("affected_table", F.lit(name))
                         for name, df in tables.items()])
    out.append(owned_rows.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").withColumns(
        {"id": F.col("user_id"), "table_name": F.lit("mcp_users"), "action": F.lit("delete")}))
    return _union(out).select("table_name", *key, "affected_table", "action", "n")
