"""Consolidation: legacy thoughts and relational rows become typed entries.

Each source maps to one record type with a JSON payload (NULL fields left
out, as ``to_json`` does) and a generated one-line text. The migration is
rerunnable: ids already present in ``entries`` are skipped, and the new
entries version is published only when the counts reconcile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import json as J
from cairn.functions.dates import instant_lit
from cairn.operators.schemas import SCHEMA_VERSION

MIGRATED_AT = "2026-01-05 12:00:00"

ENTRY_COLUMNS = ["id", "user_id", "record_type", "schema_version", "source", "confidence", "content_text", "payload",
                 "tags", "created_at", "updated_at"]


def _common(record_type: str, source: Column | None = None) -> list[Column]:
    return [F.lit(record_type).alias("record_type"), F.lit(SCHEMA_VERSION).alias("schema_version"),
            (source if source is not None else F.lit("migrated")).alias("source"),
            F.lit(None).cast("double").alias("confidence")]


def _iso(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def _no_tags() -> Column:
    return F.array().cast("array<string>").alias("tags")


def migrate_thoughts(thoughts: DataFrame, as_of: str = MIGRATED_AT) -> DataFrame:
    v = F.coalesce(J.parse(F.col("metadata")), F.parse_json(F.lit("{}")))
    meta = F.when(J.is_object(v), v).otherwise(F.parse_json(F.lit("{}")))

    def raw(key: str) -> Column:
        return J.field(meta, key)

    src = raw("source")
    source = F.when(src.isNotNull() & (J.kind(src) != "VOID"),
                    F.when(J.is_string(src), J.as_string(src)).otherwise(F.to_json(src)))
    typ = raw("type")
    typ_text = F.when(J.is_string(typ), J.as_string(typ)).when(typ.isNotNull() & (J.kind(typ) != "VOID"),
                                                              F.to_json(typ))
    empty = F.parse_json(F.lit("[]"))

    def arr(key: str) -> Column:
        return F.coalesce(raw(key), empty)

    payload = F.to_json(F.struct(
        F.col("content").alias("content"),
        F.when(typ_text != "", typ_text).otherwise(F.lit("observation")).alias("thought_type"),
        arr("topics").alias("topics"), arr("people").alias("people"), arr("action_items").alias("action_items"),
        arr("dates_mentioned").alias("dates_mentioned")))

    def strings(key: str) -> Column:
        return F.coalesce(J.string_elements(raw(key)), F.array().cast("array<string>"))

    at = instant_lit(as_of)
    return thoughts.select(
        "id", "user_id", *_common("note.thought", F.coalesce(source, F.lit("migrated"))),
        F.col("content").alias("content_text"), payload.alias("payload"), strings("topics").alias("tags"),
        strings("people").alias("entities_people"), F.array().cast("array<string>").alias("entities_orgs"),
        strings("dates_mentioned").alias("entities_dates"),
        F.coalesce("created_at", at).alias("created_at"), F.coalesce("updated_at", at).alias("updated_at"))


def migrate_contacts(contacts: DataFrame) -> DataFrame:
    tags = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    payload = F.to_json(F.struct("name", "company", "title", "email", "phone", "linkedin_url", "how_we_met", "notes",
                                 tags.alias("tags")))
    text = F.concat(F.lit("contact: "), F.col("name"),
                    F.coalesce(F.concat(F.lit(" at "), F.col("company")), F.lit("")),
                    F.coalesce(F.concat(F.lit(" ("), F.col("title"), F.lit(")")), F.lit("")))
    return contacts.select("id", "user_id", *_common("crm.contact"), text.alias("content_text"),
                           payload.alias("payload"), tags.alias("tags"), "created_at", "updated_at")


def migrate_interactions(interactions: DataFrame, contacts: DataFrame, as_of: str = MIGRATED_AT) -> DataFrame:
    names = contacts.select(F.col("id").alias("contact_id"), F.col("name").alias("person_name"))
    j = interactions.join(names, "contact_id", "inner")
    payload = F.to_json(F.struct("person_name", "interaction_type", "summary",
                                 _iso(F.col("interaction_date")).alias("interaction_date"), "follow_up_needed",
                                 "follow_up_notes", F.col("contact_id").alias("resolved_contact_id")))
    text = F.concat(F.lit("interaction with "), F.col("person_name"), F.lit(": "), F.col("summary"))
    return j.select("id", "user_id", *_common("crm.interaction"), text.alias("content_text"),
                    payload.alias("payload"), _no_tags(), "created_at", instant_lit(as_of).alias("updated_at"))


def migrate_maintenance(tasks: DataFrame) -> DataFrame:
    payload = F.to_json(F.struct("name", "category", "location", "frequency_days",
                                 _iso(F.col("next_due")).alias("next_due"),
                                 _iso(F.col("last_completed")).alias("last_completed"), "notes"))
    text = F.concat(F.lit("maintenance: "), F.col("name"),
                    F.coalesce(F.concat(F.lit(" ("), F.col("category"), F.lit(")")), F.lit("")))
    return tasks.select("id", "user_id", *_common("maintenance.task"), text.alias("content_text"),
                        payload.alias("payload"), _no_tags(), "created_at", "updated_at")


def migrate_applications(applications: DataFrame, postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Applications with their posting and company (inner joins, same tenant)."""
    p = postings.select(F.col("id").alias("job_posting_id"), "user_id", "company_id",
                        F.col("title").alias("p_title"), F.col("url").alias("posting_url"), "salary_min",
                        "salary_max")
    c = companies.select(F.col("id").alias("company_id"), "user_id", F.col("name").alias("company_name"))
    a = applications.select("id", "user_id", "job_posting_id", "status", "applied_date", "resume_version",
                            "referral_contact", "notes", "created_at", "updated_at")
    j = a.join(p, ["job_posting_id", "user_id"], "inner").join(c, ["company_id", "user_id"], "inner")
    payload = F.to_json(F.struct("company_name", F.col("p_title").alias("title"), "posting_url", "salary_min",
                                 "salary_max", "status", _iso(F.col("applied_date")).alias("applied_date"),
                                 "resume_version", "referral_contact", "notes"))
    text = F.concat(F.lit("job application: "), F.col("p_title"), F.lit(" at "), F.col("company_name"),
                    F.lit(" — "), F.col("status"))
    return j.select("id", "user_id", *_common("jobhunt.application"), text.alias("content_text"),
                    payload.alias("payload"), _no_tags(), "created_at", "updated_at")


def as_entries(migrated: DataFrame, entries_schema_df: DataFrame) -> DataFrame:
    """Migrated rows in the full entries layout (embedding, deleted_at and failure_mode NULL)."""
    ent = F.struct(
        (F.col("entities_people") if "entities_people" in migrated.columns else F.lit(None).cast("array<string>"))
        .alias("people"),
        (F.col("entities_orgs") if "entities_orgs" in migrated.columns else F.lit(None).cast("array<string>"))
        .alias("orgs"),
        (F.col("entities_dates") if "entities_dates" in migrated.columns else F.lit(None).cast("array<string>"))
        .alias("dates"))
    full = migrated.select(*ENTRY_COLUMNS, ent.alias("entities"))
    cols = []
    for f in entries_schema_df.schema.fields:
        if f.name in full.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return full.select(*cols)


def migrate_all(entries: DataFrame, migrated_parts: list[DataFrame]) -> DataFrame:
    """The next entries table: existing rows unchanged plus migrated rows whose id is new."""
    parts = [as_entries(m, entries) for m in migrated_parts]
    new = parts[0]
    for p in parts[1:]:
        new = new.unionByName(p)
    new = new.dropDuplicates(["id"]).join(entries.select("id"), "id", "left_anti")
    return entries.unionByName(new)


def reconcile_migration(sources: dict[str, DataFrame], next_entries: DataFrame) -> DataFrame:
    """item, n: each source's rows, the expected total and the actual entries count."""
    counts = None
    for item, df in sources.items():
        c = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(item).alias("item"), "n")
        counts = c if counts is None else counts.unionByName(c)
    expected = counts.agg(F.sum("n").alias("n")).select(F.lit("expected").alias("item"), F.col("n").cast("bigint"))
    actual = next_entries.agg(F.count(F.lit(1)).alias("n")).select(F.lit("actual").alias("item"), "n")
    return counts.unionByName(expected).unionByName(actual).select("item", F.col("n").cast("bigint").alias("n"))


def reconciled(report: DataFrame) -> bool:
    """True when the actual count is not below the expected one (two numbers reach the driver)."""
    got = {r["item"]: r["n"] for r in report.where(F.col("item").isin("expected", "actual")).collect()}
    return got.get("actual", 0) >= got.get("expected", 0)


def publish_migration(entries: DataFrame, migrated_parts: list[DataFrame], sources: dict[str, DataFrame],
                      target_path: str) -> DataFrame:
    """Writes the next entries version to ``target_path`` only if the counts reconcile.

    The new version is materialised once, so the check and the published rows
    are the same data; source tables are never changed.
    """
    spark = entries.sparkSession
    staged = target_path.rstrip("/") + "_staged"
    migrate_all(entries, migrated_parts).write.mode("overwrite").parquet(staged)
    next_entries = spark.read.parquet(staged)
    report = reconcile_migration(sources, next_entries)
    if not reconciled(report):
        raise RuntimeError("migration does not reconcile: fewer entries than expected")
    next_entries.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)
