"""Jobs that consolidate the domain tables into entries and check their integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import integrity as IG
from cairn.operators import loads as LD
from cairn.operators import maintenance as MT
from cairn.operators import meals as ML
from cairn.operators import migrate as MG
from cairn.session import ensure_checkpoint_dir
from cairn.sources.requests import calls
from cairn.sources.tables import Tables

DOMAIN_TABLES = ["mcp_users", "recipes", "meal_plans", "family_members", "activities", "important_dates",
                 "maintenance_tasks", "professional_contacts", "contact_interactions"]
CASCADE_TABLES = ["recipes", "meal_plans", "family_members", "activities", "important_dates",
                  "professional_contacts", "contact_interactions"]
MIGRATE_COLUMNS = MG.ENTRY_COLUMNS


def job_tables(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(companies, postings, applications) as rows built from the accepted job-search calls."""
    ensure_checkpoint_dir(t.spark)
    req, users = t.api_requests, t.mcp_users
    prepared = LD.prepared_calls(req, users, LD.JOB_SEARCH_TOOLS[:3]).checkpoint(eager=True)
    companies = LD.load_companies(req, users, prepared).checkpoint(eager=True)
    postings = LD.load_postings(req, users, companies, prepared).checkpoint(eager=True)
    apps = LD.load_applications(req, users, postings, prepared)

    def rows(loaded: DataFrame) -> DataFrame:
        return (LD.accepted_rows(loaded).withColumn("created_at", F.col("received_at"))
                .withColumn("updated_at", F.col("received_at")))
    return rows(companies), rows(postings), rows(apps)


def migrate_thoughts(spark: SparkSession, base: str) -> DataFrame:
    return MG.migrate_thoughts(Tables(spark, base).thoughts)


def migrate_contacts(spark: SparkSession, base: str) -> DataFrame:
    return MG.migrate_contacts(Tables(spark, base).professional_contacts)


def migrate_interactions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return MG.migrate_interactions(t.contact_interactions, t.professional_contacts)


def migrate_maintenance(spark: SparkSession, base: str) -> DataFrame:
    return MG.migrate_maintenance(Tables(spark, base).maintenance_tasks)


def migrate_applications(spark: SparkSession, base: str) -> DataFrame:
    companies, postings, apps = job_tables(Tables(spark, base))
    return MG.migrate_applications(apps, postings, companies)


def _migrated_parts(t: Tables) -> list[DataFrame]:
    companies, postings, apps = job_tables(t)
    return [MG.migrate_thoughts(t.thoughts), MG.migrate_contacts(t.professional_contacts),
            MG.migrate_interactions(t.contact_interactions, t.professional_contacts),
            MG.migrate_maintenance(t.maintenance_tasks), MG.migrate_applications(apps, postings, companies)]


def _sources(t: Tables) -> dict[str, DataFrame]:
    _, _, apps = job_tables(t)
    return {"thoughts": t.thoughts, "professional_contacts": t.professional_contacts,
            "contact_interactions": t.contact_interactions, "maintenance_tasks": t.maintenance_tasks,
            "job_applications": apps}


def migrate_all(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return MG.migrate_all(t.entries, _migrated_parts(t)).select(
        "id", "user_id", "record_type", "source", "content_text", "payload", "created_at")


def reconcile_migration(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return MG.reconcile_migration(_sources(t), MG.migrate_all(t.entries, _migrated_parts(t)))


def publish_migration(spark: SparkSession, base: str, target_path: str) -> DataFrame:
    """Writes the migrated entries table to ``target_path`` if it reconciles."""
    t = Tables(spark, base)
    return MG.publish_migration(t.entries, _migrated_parts(t), _sources(t), target_path)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return IG.check_constraints({n: getattr(t, n) for n in DOMAIN_TABLES})


def cascade_delete(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    actions, _ = IG.cascade_delete({n: getattr(t, n) for n in CASCADE_TABLES}, t.mcp_users)
    return actions


def write_cascade(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Writes the next snapshot of every affected table under ``out_dir`` and returns the actions."""
    t = Tables(spark, base)
    actions, nxt = IG.cascade_delete({n: getattr(t, n) for n in CASCADE_TABLES}, t.mcp_users)
    for name, df in nxt.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    return actions


def _tables_with_loads(t: Tables) -> dict[str, DataFrame]:
    """The stored tables, and those that exist only as accepted calls."""
    req, users = t.api_requests, t.mcp_users
    companies, postings, applications = (rows.checkpoint() for rows in job_tables(t))
    stored = {n: getattr(t, n) for n in (*DOMAIN_TABLES[1:], "entries", "thoughts", "job_contacts")}
    completions = MT.parse_completions(calls(req, users, "log_maintenance"), t.maintenance_tasks)
    weeks = ML.requested_weeks(calls(req, users, "generate_shopping_list"))
    return stored | {
        "household_items": LD.accepted_rows(LD.load_simple(req, users, "add_household_item")),
        "household_vendors": LD.accepted_rows(LD.load_simple(req, users, "add_vendor")),
        "opportunities": LD.accepted_rows(LD.load_opportunities(req, users, t.professional_contacts)),
        "maintenance_logs": MT.maintenance_logs(completions),
        "shopping_lists": ML.replace_shopping_list(weeks, t.meal_plans, t.recipes),
        "job_companies": companies, "job_postings": postings, "job_applications": applications,
        "job_interviews": LD.accepted_rows(LD.load_interviews(req, users, applications)),
    }


def preview_delete(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of each table would go or lose a reference with any row that others refer to."""
    t = Tables(spark, base)
    return IG.preview_delete(_tables_with_loads(t), t.mcp_users)


# --- reference SQL (DuckDB) stating what some of these jobs return ------------------

def _check_constraints_sql() -> str:
    parts = []
    for name in DOMAIN_TABLES:
        parts.append(f"SELECT '{name}' AS table_name, id AS row_id, 'primary_key' AS rule FROM {name} "
                     f"WHERE id IN (SELECT id FROM {name} GROUP BY id HAVING count(*) > 1)")
        if name != "mcp_users":
            parts.append(f"SELECT '{name}', id, 'user' FROM {name} WHERE user_id NOT IN (SELECT id FROM mcp_users)")
    parts.append("SELECT 'meal_plans', p.id, 'unique' FROM meal_plans p WHERE (SELECT count(*) FROM meal_plans q "
                 "WHERE q.user_id = p.user_id AND q.week_start = p.week_start AND q.day_of_week = p.day_of_week "
                 "AND q.meal_type = p.meal_type) > 1")
    for child, col, parent, _ in IG.references(dict.fromkeys(DOMAIN_TABLES)):
        parts.append(f"SELECT '{child}', c.id, 'foreign_key' FROM {child} c WHERE c.{col} IS NOT NULL "
                     f"AND c.{col} NOT IN (SELECT id FROM {parent})")
        parts.append(f"SELECT '{child}', c.id, 'tenant' FROM {child} c WHERE c.{col} IN (SELECT id FROM {parent}) "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{col} AND p.user_id = c.user_id)")
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()
