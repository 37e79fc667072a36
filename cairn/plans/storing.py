"""Jobs that store what the logged calls add and change, each call once.

Every call that a job has dealt with is kept in the table `handled_calls`, a rejected one with its reason. A job
leaves those calls out, and it publishes them together with the rows they made (see `cairn.sources.store`). So a job
that stopped halfway or runs again adds nothing twice and loses nothing.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from cairn.operators import capture as C
from cairn.operators import capture_flow as CF
from cairn.operators import crm as CRM
from cairn.operators import jobsearch as JS
from cairn.operators import loads as LD
from cairn.operators import maintenance as MT
from cairn.operators import meals as ML
from cairn.operators.integrity import cascade_delete
from cairn.operators.models import RuleExtractor
from cairn.operators.repair import repair_payloads, retry_quarantined, with_promoted, with_repaired
from cairn.operators.topics import assign_topics, with_topics
from cairn.plans.core import learned_extractor
from cairn.session import ensure_checkpoint_dir
from cairn.sources.requests import calls
from cairn.sources.store import Store
from cairn.sources.tables import SCHEMAS, Tables

HANDLED = "handled_calls"
STORED = ["entries", "thoughts", "recipes", "meal_plans", "family_members", "activities", "important_dates",
          "maintenance_tasks", "professional_contacts", "contact_interactions"]

# The table that each loading tool adds to.
LOADED = {
    "add_household_item": "household_items", "add_vendor": "household_vendors", "add_family_member": "family_members",
    "add_activity": "activities", "add_important_date": "important_dates", "add_recipe": "recipes",
    "add_maintenance_task": "maintenance_tasks", "add_professional_contact": "professional_contacts",
    "create_opportunity": "opportunities", "add_company": "job_companies", "add_job_posting": "job_postings",
    "submit_application": "job_applications",
}
CHANGING = ["update_recipe", "create_meal_plan", "log_maintenance", "log_interaction", "link_thought_to_contact",
            "log_interview_notes", "generate_shopping_list"]


def open_store(spark: SparkSession, base: str, path: str) -> Store:
    """The store at `path`, which begins with the tables of `base`."""
    ensure_checkpoint_dir(spark)
    store = Store(spark, path)
    store.adopt(base, STORED)
    return store


def _unhandled(store: Store, rows: DataFrame) -> DataFrame:
    if HANDLED not in store:
        return rows
    return rows.join(store.read(HANDLED).select("request_id"), "request_id", "left_anti")


def _handled(rows: DataFrame) -> DataFrame:
    return rows.select("request_id", "user_id", "seq", "reason")


def _union(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts)


# --- captures -------------------------------------------------------------------------

def captured_entries(requests: DataFrame, users: DataFrame, extractor: RuleExtractor) -> tuple[DataFrame, DataFrame]:
    """(new entries, calls with the reason of rejected ones) of every capture and add_item call."""
    sent = calls(requests, users, ["capture", "add_item"], known_tenant=False, object_args=False)
    web, typed = F.col("tool") == "capture", F.col("tool") == "add_item"
    items = C.resolve_record_types(sent.where(typed & F.col("user_id").isNotNull() & F.col("args_ok")))
    texts = C.capture_texts(sent.where(web & F.col("user_id").isNotNull() & F.col("args_ok")))
    entries = CF.capture(texts.select("request_id", "user_id", "received_at", "text"), "web", extractor).unionByName(
        CF.capture_typed(items, "mcp", extractor))
    stored = entries.select(F.col("id").alias("request_id"), F.lit(True).alias("stored"))
    reason = (F.when(F.col("user_id").isNull(), "unknown subject").when(~F.col("args_ok"), "arguments are not a JSON object")
              .when(F.col("stored").isNull(), F.when(web, "no text").otherwise("unknown type or no content")))
    return entries, sent.join(stored, "request_id", "left").withColumn("reason", reason)


def next_entries(entries: DataFrame, new: DataFrame) -> DataFrame:
    """The entries with those new ones whose id isn't there yet."""
    unknown = new.join(entries.select("id"), "id", "left_anti")
    return entries.unionByName(unknown.select(*entries.columns))


def append_entries(spark: SparkSession, base: str) -> DataFrame:
    """The entries table after every logged capture and add_item call."""
    t = Tables(spark, base)
    new, _ = captured_entries(t.api_requests, t.mcp_users, learned_extractor(t))
    return next_entries(t.entries, new).drop("entities", "embedding")


def store_captures(spark: SparkSession, base: str, path: str) -> int:
    """Store an entry for every logged capture and add_item call that is new; returns the version."""
    store, t = open_store(spark, base, path), Tables(spark, base)
    requests = _unhandled(store, t.api_requests.where(F.col("tool").isin("capture", "add_item")))
    if requests.isEmpty():
        return store.version
    new, sent = captured_entries(requests, t.mcp_users, learned_extractor(t))
    unknown = new.join(store.read("entries").select("id"), "id", "left_anti")
    return store.commit({"entries": unknown.select(*SCHEMAS["entries"].fieldNames()), HANDLED: _handled(sent)})


def store_topics(spark: SparkSession, base: str, path: str) -> int:
    """Store topics for every thought that has none; returns the version."""
    store = open_store(spark, base, path)
    entries = store.read("entries")
    return store.commit(replaced={"entries": with_topics(entries, assign_topics(entries))})


def store_repairs(spark: SparkSession, base: str, path: str) -> int:
    """Mend stored payloads and promote quarantined notes that can be extracted by now; returns the version.

    The table `repaired_payloads` keeps each payload as it was before, with the names of the fields that it has lost.
    """
    store = open_store(spark, base, path)
    entries = store.read("entries")
    repaired = repair_payloads(entries).where("status = 'repaired'").checkpoint()
    retried = retry_quarantined(entries).where("promoted").checkpoint()
    if repaired.isEmpty() and retried.isEmpty():
        return store.version
    before = repaired.select("id", "user_id", "dropped").join(entries.select("id", "payload"), "id")
    return store.commit({"repaired_payloads": before}, {"entries": with_promoted(with_repaired(entries, repaired), retried)})


def store_deletions(spark: SparkSession, base: str, path: str) -> int:
    """Delete stored rows whose user or owner is gone and clear references to missing rows; returns the version."""
    store = open_store(spark, base, path)
    tables = {name: rows for name in store.folders if "id" in (rows := store.read(name)).columns}
    actions, left = cascade_delete(tables, Tables(spark, base).mcp_users)
    changed = [row.table_name for row in actions.select("table_name").distinct().collect()]
    return store.commit(replaced={name: left[name] for name in changed}) if changed else store.version


# --- loads ----------------------------------------------------------------------

def _loaded(store: Store, requests: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Every loading tool's calls, all those ever logged: a row may refer to any that was added earlier."""
    prepared = LD.prepared_calls(requests, users, LD.JOB_SEARCH_TOOLS).checkpoint()
    companies = LD.load_companies(requests, users, prepared).checkpoint()
    postings = LD.load_postings(requests, users, companies, prepared).checkpoint()
    found = {tool: LD.load_simple(requests, users, tool) for tool in (
        "add_household_item", "add_vendor", "add_family_member", "add_recipe", "add_maintenance_task",
        "add_professional_contact")}
    return found | {
        "add_activity": LD.load_activities(requests, users, store.read("family_members")),
        "add_important_date": LD.load_important_dates(requests, users, store.read("family_members")),
        "create_opportunity": LD.load_opportunities(requests, users, store.read("professional_contacts")),
        "add_company": companies, "add_job_posting": postings,
        "submit_application": LD.load_applications(requests, users, postings, prepared).checkpoint(),
    }


def store_loads(spark: SparkSession, base: str, path: str) -> int:
    """Store the rows of every new call that adds one to a table; returns the version."""
    store, t = open_store(spark, base, path), Tables(spark, base)
    loaded = _loaded(store, t.api_requests, t.mcp_users)
    new = {tool: _unhandled(store, rows).checkpoint() for tool, rows in loaded.items()}
    interviews = _unhandled(store, LD.load_interviews(t.api_requests, t.mcp_users, loaded["submit_application"])).checkpoint()
    if all(rows.isEmpty() for rows in (*new.values(), interviews)):
        return store.version
    appended = {LOADED[tool]: LD.table_rows(rows, LOADED[tool]) for tool, rows in new.items()}
    appended["job_interviews"] = JS.interviews_table(interviews)
    return store.commit(appended | {HANDLED: _union([_handled(rows) for rows in (*new.values(), interviews)])})


# --- changes --------------------------------------------------------------------

def store_changes(spark: SparkSession, base: str, path: str) -> int:
    """Apply every new call that changes stored rows, after `store_loads`; returns the version."""
    store, t = open_store(spark, base, path), Tables(spark, base)
    sent = _unhandled(store, calls(t.api_requests, t.mcp_users, CHANGING, known_tenant=False, object_args=False)).checkpoint()
    if sent.isEmpty():
        return store.version
    sound = F.col("user_id").isNotNull() & F.col("args_ok")
    reason = F.when(F.col("user_id").isNull(), "unknown subject").otherwise("arguments are not a JSON object")
    of = lambda tool: sent.where(sound & (F.col("tool") == tool))
    recipes, contacts, tasks = map(store.read, ("recipes", "professional_contacts", "maintenance_tasks"))

    patches = ML.parse_recipe_patches(of("update_recipe"), recipes).checkpoint()
    plan_changes = ML.parse_meal_plan_changes(of("create_meal_plan"), recipes).checkpoint()
    plans = ML.create_meal_plan(store.read("meal_plans"), plan_changes).select(*ML.PLAN_COLUMNS).checkpoint()
    completions = MT.parse_completions(of("log_maintenance"), tasks).checkpoint()
    talks = CRM.parse_interactions(of("log_interaction"), contacts).checkpoint()
    links = CRM.parse_links(of("link_thought_to_contact"), contacts, store.read("thoughts")).checkpoint()
    weeks = ML.requested_weeks(of("generate_shopping_list")).checkpoint()
    parsed = [patches, plan_changes, completions, talks, links, weeks]
    new_recipes = ML.update_recipe(recipes, patches)
    new_contacts = CRM.log_interaction(contacts, store.read("contact_interactions"), talks).drop("interaction_count")
    lists = store.read("shopping_lists") if "shopping_lists" in store else None
    replaced = {
        "recipes": new_recipes, "meal_plans": plans, "maintenance_tasks": MT.log_maintenance(tasks, completions),
        "professional_contacts": CRM.link_thought_to_contact(new_contacts, store.read("thoughts"), links),
        "shopping_lists": ML.replace_shopping_list(weeks, plans, new_recipes, lists),
    }
    if "job_interviews" in store:
        interviews = store.read("job_interviews")
        notes = JS.parse_interview_notes(of("log_interview_notes"), interviews).checkpoint()
        parsed.append(notes)
        replaced["job_interviews"] = JS.log_interview_notes(interviews, notes)
    appended = {
        "maintenance_logs": MT.maintenance_logs(completions),
        "contact_interactions": CRM.new_interactions(talks).select(*SCHEMAS["contact_interactions"].fieldNames()),
        HANDLED: _union([_handled(rows) for rows in (*parsed, sent.where(~sound).withColumn("reason", reason))]),
    }
    return store.commit(appended, replaced)


def store_calls(spark: SparkSession, base: str, path: str) -> int:
    """Store whatever the new calls of the log add or change; returns the version."""
    store_captures(spark, base, path)
    store_loads(spark, base, path)
    return store_changes(spark, base, path)
