"""Replaying logged change calls: the next snapshot of a table.

Each change tool is applied as if one call ran at a time in arrival order
(``seq``). Because a change only touches its own target row, that equals a
per-row, per-field "last given value wins": ``max_by(value, seq)`` over the
accepted changes that give the field, then a left join onto the current
table. No ordering of the whole log is ever needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reject_unless(df: DataFrame, ok: Column, reason: str) -> DataFrame:
    return df.withColumn("reason", F.when(F.col("reason").isNull() & ~F.coalesce(ok, F.lit(False)), F.lit(reason))
                         .otherwise(F.col("reason")))


def with_reason(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", F.lit(None).cast("string"))


def owned_by_tenant(df: DataFrame, fk: str, table: DataFrame, reason: str) -> DataFrame:
    """Rejects changes whose ``fk`` is not a row of ``table`` owned by the same tenant.

    If ``table`` has ``added_seq``, the place in the log of the call that added a row (NULL for stored ones), a
    change may only name rows that were added before it.
    """
    added = F.col("added_seq") if "added_seq" in table.columns else F.lit(None).cast("bigint")
    keys = table.select(F.col("id").alias(fk), "user_id", F.coalesce(added, F.lit(-1)).alias("_added"))
    return reject_unless(df.join(keys, [fk, "user_id"], "left"), F.col("_added") < F.col("seq"), reason).drop("_added")


def last_given(changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Per ``key``: each field's value from the latest change that gives it, and the last change's time.

    ``changes`` holds ``key``, ``seq``, ``received_at`` and for every field a
    value column plus a boolean ``<field>__given``. Output columns: key,
    ``<field>__set`` (struct(value) or NULL when never given), last_seq, last_at.
    """
    aggs = [F.max_by(F.struct(F.col(f).alias("v")), F.when(F.col(f + "__given"), F.col("seq"))).alias(f + "__set")
            for f in fields]
    return changes.groupBy(key).agg(*aggs, F.max("seq").alias("last_seq"),
                                    F.max_by("received_at", "seq").alias("last_at"))


def apply_fields(current: DataFrame, patches: DataFrame, key: str, fields: Sequence[str],
                 stamp: str | None = None) -> DataFrame:
    """Current rows with patched fields replaced; ``stamp`` (e.g. updated_at) set to the last change time."""
    j = current.join(patches, current["id"] == patches[key], "left")
    cols = []
    for c in current.columns:
        if c in fields:
            cols.append(F.when(F.col(c + "__set").isNotNull(), F.col(c + "__set.v")).otherwise(current[c]).alias(c))
        elif c == stamp:
            cols.append(F.coalesce(F.col("last_at"), current[c]).alias(c))
        else:
            cols.append(current[c])
    return j.select(*cols)
