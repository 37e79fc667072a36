"""Jobs over the six relational domains: loads, listings, changes and searches.

Fixed reporting dates are parameters with the defaults the store's daily
reports use; each job also accepts them as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col as F_col

from cairn.functions.dates import date_lit, utc_date
from cairn.operators import calendar as CAL
from cairn.operators import crm as CRM
from cairn.operators import household as HH
from cairn.operators import jobsearch as JS
from cairn.operators import loads as LD
from cairn.operators import maintenance as MT
from cairn.operators import meals as ML
from cairn.session import ensure_checkpoint_dir
from cairn.sources.requests import calls
from cairn.sources.tables import Tables

TODAY = "2026-01-05"
WEEK_START = "2026-01-05"
AS_OF = "2026-01-05 12:00:00"

LOAD_COLUMNS = {
    tool: ["request_id", "user_id", "accepted"] + [f.name for f in spec.fields] for tool, spec in LD.SPECS.items()
}
LOAD_COLUMNS["add_job_posting"].append("company_name")
LOAD_COLUMNS["submit_application"] += ["job_title", "company_name"]
LOAD_COLUMNS["schedule_interview"].append("status")


# --- bulk loads -----------------------------------------------------------------

def _load(spark: SparkSession, base: str, tool: str) -> DataFrame:
    t = Tables(spark, base)
    return LD.load_simple(t.api_requests, t.mcp_users, tool).select(*LOAD_COLUMNS[tool])


def add_household_item(spark, base):
    return _load(spark, base, "add_household_item")


def add_vendor(spark, base):
    return _load(spark, base, "add_vendor")


def add_family_member(spark, base):
    return _load(spark, base, "add_family_member")


def add_recipe(spark, base):
    return _load(spark, base, "add_recipe")


def add_maintenance_task(spark, base):
    return _load(spark, base, "add_maintenance_task")


def add_professional_contact(spark, base):
    return _load(spark, base, "add_professional_contact")


def add_company(spark, base):
    return _load(spark, base, "add_company")


def add_activity(spark, base):
    t = Tables(spark, base)
    return LD.load_activities(t.api_requests, t.mcp_users, t.family_members).select(*LOAD_COLUMNS["add_activity"])


def add_important_date(spark, base):
    t = Tables(spark, base)
    return LD.load_important_dates(t.api_requests, t.mcp_users, t.family_members).select(
        *LOAD_COLUMNS["add_important_date"])


def create_opportunity(spark, base):
    t = Tables(spark, base)
    return LD.load_opportunities(t.api_requests, t.mcp_users, t.professional_contacts).select(
        *LOAD_COLUMNS["create_opportunity"])


def add_job_posting(spark, base):
    t = Tables(spark, base)
    return LD.load_postings(t.api_requests, t.mcp_users).select(*LOAD_COLUMNS["add_job_posting"])


def submit_application(spark, base):
    t = Tables(spark, base)
    return LD.load_applications(t.api_requests, t.mcp_users).select(*LOAD_COLUMNS["submit_application"])


def schedule_interview(spark, base):
    t = Tables(spark, base)
    return LD.load_interviews(t.api_requests, t.mcp_users).select(*LOAD_COLUMNS["schedule_interview"])


# --- calendar -------------------------------------------------------------------

def get_week_schedule(spark, base, week_start: str = WEEK_START):
    t = Tables(spark, base)
    return CAL.get_week_schedule(t.activities, t.family_members, week_start)


def search_activities(spark, base):
    t = Tables(spark, base)
    return CAL.search_activities(calls(t.api_requests, t.mcp_users, "search_activities"), t.activities,
                                 t.family_members)


def get_upcoming_dates(spark, base, today: str = TODAY, days: int = 30):
    t = Tables(spark, base)
    return CAL.get_upcoming_dates(t.important_dates, t.family_members, today, days)


# --- meals ----------------------------------------------------------------------

def search_recipes(spark, base):
    t = Tables(spark, base)
    return ML.search_recipes(calls(t.api_requests, t.mcp_users, "search_recipes"), t.recipes)


def get_meal_plan(spark, base, week_start: str = WEEK_START):
    t = Tables(spark, base)
    return ML.get_meal_plan(t.meal_plans, t.recipes, week_start)


def generate_shopping_list(spark, base, week_start: str = WEEK_START):
    t = Tables(spark, base)
    return ML.generate_shopping_list(t.meal_plans, t.recipes, week_start)


def replace_shopping_list(spark, base):
    t = Tables(spark, base)
    weeks = ML.requested_weeks(calls(t.api_requests, t.mcp_users, "generate_shopping_list"))
    return ML.replace_shopping_list(weeks, t.meal_plans, t.recipes)


def update_recipe(spark, base):
    t = Tables(spark, base)
    patches = ML.parse_recipe_patches(calls(t.api_requests, t.mcp_users, "update_recipe"), t.recipes)
    return ML.update_recipe(t.recipes, patches)


def create_meal_plan(spark, base):
    t = Tables(spark, base)
    changes = ML.parse_meal_plan_changes(calls(t.api_requests, t.mcp_users, "create_meal_plan"), t.recipes)
    return ML.create_meal_plan(t.meal_plans, changes).select(*ML.PLAN_COLUMNS)


# --- maintenance ----------------------------------------------------------------

def get_upcoming_maintenance(spark, base, today: str = TODAY, days: int = 30):
    return MT.get_upcoming_maintenance(Tables(spark, base).maintenance_tasks, today, days)


def _completions(t: Tables) -> DataFrame:
    return MT.parse_completions(calls(t.api_requests, t.mcp_users, "log_maintenance"), t.maintenance_tasks)


def log_maintenance(spark, base):
    t = Tables(spark, base)
    return MT.log_maintenance(t.maintenance_tasks, _completions(t)).select(
        "id", "user_id", "name", "frequency_days", "last_completed", "next_due", "updated_at")


def search_maintenance_history(spark, base):
    t = Tables(spark, base)
    logs = MT.maintenance_logs(_completions(t))
    return MT.search_maintenance_history(calls(t.api_requests, t.mcp_users, "search_maintenance_history"), logs,
                                         t.maintenance_tasks)


# --- household ------------------------------------------------------------------

def search_household_items(spark, base):
    t = Tables(spark, base)
    items = LD.load_simple(t.api_requests, t.mcp_users, "add_household_item")
    return HH.search_household_items(calls(t.api_requests, t.mcp_users, "search_household_items"), items)


def list_vendors(spark, base):
    t = Tables(spark, base)
    vendors = LD.load_simple(t.api_requests, t.mcp_users, "add_vendor")
    return HH.list_vendors(calls(t.api_requests, t.mcp_users, "list_vendors"), vendors)


# --- contacts -------------------------------------------------------------------

def search_contacts(spark, base):
    t = Tables(spark, base)
    return CRM.search_contacts(calls(t.api_requests, t.mcp_users, "search_contacts"), t.professional_contacts)


def get_follow_ups_due(spark, base, today: str = TODAY, days: int = 7):
    t = Tables(spark, base)
    return CRM.get_follow_ups_due(t.professional_contacts, t.contact_interactions, today, days)


def log_interaction(spark, base):
    t = Tables(spark, base)
    parsed = CRM.parse_interactions(calls(t.api_requests, t.mcp_users, "log_interaction"), t.professional_contacts)
    return CRM.log_interaction(t.professional_contacts, t.contact_interactions, parsed).select(
        "id", "user_id", "name", "last_contacted", "updated_at", "interaction_count")


def link_thought_to_contact(spark, base):
    t = Tables(spark, base)
    links = CRM.parse_links(calls(t.api_requests, t.mcp_users, "link_thought_to_contact"), t.professional_contacts,
                            t.thoughts)
    return CRM.link_thought_to_contact(t.professional_contacts, t.thoughts, links).select(
        "id", "user_id", "notes", "updated_at")


def link_contact_to_professional_crm(spark, base):
    """The new contact of every accepted link call, and the job contact that it belongs to."""
    t = Tables(spark, base)
    links = CRM.parse_contact_links(calls(t.link_requests, t.mcp_users, "link_contact_to_professional_crm"), t.job_contacts)
    companies = LD.load_companies(t.api_requests, t.mcp_users).where("accepted").withColumnRenamed("request_id", "id")
    return CRM.linked_contacts(t.job_contacts, companies, links).drop("seq")


def get_contact_history(spark, base):
    t = Tables(spark, base)
    opps = LD.load_opportunities(t.api_requests, t.mcp_users, t.professional_contacts).where("accepted")
    return CRM.get_contact_history(t.professional_contacts, t.contact_interactions, opps)


# --- job search -----------------------------------------------------------------

def _job_tables(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(applications, interviews after feedback) built from the request log.

    Each table of the chain (companies → postings → applications → interviews)
    is checkpointed once, so later steps read it instead of replaying the chain.
    """
    ensure_checkpoint_dir(t.spark)
    req, users = t.api_requests, t.mcp_users
    prepared = LD.prepared_calls(req, users, LD.JOB_SEARCH_TOOLS).checkpoint(eager=True)
    companies = LD.load_companies(req, users, prepared)
    postings = LD.load_postings(req, users, companies, prepared).checkpoint(eager=True)
    apps_loaded = LD.load_applications(req, users, postings, prepared).checkpoint(eager=True)
    interviews = JS.interviews_table(LD.load_interviews(req, users, apps_loaded, prepared))
    notes = JS.parse_interview_notes(calls(t.api_requests, t.mcp_users, "log_interview_notes"), interviews)
    done = JS.log_interview_notes(interviews, notes).checkpoint(eager=True)
    return JS.applications_table(apps_loaded), done


def log_interview_notes(spark, base):
    t = Tables(spark, base)
    _, interviews = _job_tables(t)
    return interviews.select(F_col("id").alias("interview_id"), "user_id", "status", "feedback", "rating")


def application_status_counts(spark, base):
    apps, _ = _job_tables(Tables(spark, base))
    return JS.application_status_counts(apps)


def upcoming_interview_count(spark, base, as_of: str = AS_OF, days: int = 7):
    t = Tables(spark, base)
    _, interviews = _job_tables(t)
    return JS.upcoming_interview_count(interviews, t.mcp_users, as_of, days)


def get_upcoming_interviews(spark, base, as_of: str = AS_OF, days: int = 7):
    apps, interviews = _job_tables(Tables(spark, base))
    return JS.get_upcoming_interviews(interviews, apps, as_of, days)


def recent_applications(spark, base):
    apps, _ = _job_tables(Tables(spark, base))
    return JS.recent_applications(apps)


def job_search_overview(spark, base, as_of: str = AS_OF, days: int = 7):
    t = Tables(spark, base)
    apps, interviews = _job_tables(t)
    return JS.job_search_overview(apps, interviews, t.mcp_users, as_of, days)


def week_agenda(spark, base, week_start: str = WEEK_START):
    """Activities, dates, meals, tasks, follow-ups and interviews of a week (from a Monday) in one list per tenant."""
    t = Tables(spark, base)
    apps, interviews = _job_tables(t)
    first = date_lit(week_start)
    weekday = F.array_position(F.array(*map(F.lit, CAL.WEEKDAYS)), F.col("day_of_week")).cast("int")
    talks = interviews.where("status = 'scheduled'").join(
        apps.select(F.col("id").alias("application_id"), "user_id", F.col("job_title").alias("title")), ["application_id", "user_id"])
    seconds = F.pmod(F.floor(F.unix_micros("scheduled_at") / 1_000_000), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", *[F.floor(seconds / n) % m for n, m in ((3600, 24), (60, 60), (1, 60))])
    due = lambda df, day: df.select("user_id", F.col(day).alias("day"), "id", F.col("name").alias("title"))
    return CAL.agenda({
        "activity": CAL.get_week_schedule(t.activities, t.family_members, week_start).select(
            "user_id", F.col("occurs_on").alias("day"), F.col("start_time").alias("starts_at"), "id", "title"),
        "date": CAL.get_upcoming_dates(t.important_dates, t.family_members, week_start, 6).select(
            "user_id", F.col("target").alias("day"), "id", "title"),
        "meal": ML.get_meal_plan(t.meal_plans, t.recipes, week_start).where(weekday > 0).select(
            "user_id", F.date_add(first, weekday - 1).alias("day"), "id", F.col("meal").alias("title")),
        "maintenance": due(t.maintenance_tasks, "next_due"),
        "follow_up": due(t.professional_contacts, "follow_up_date"),
        "interview": talks.select("user_id", utc_date(F.col("scheduled_at")).alias("day"), clock.alias("starts_at"), "id", "title")
                          .where(F.col("day") >= first),
    }, week_start)


# --- reference SQL (DuckDB) stating what some of these jobs return ------------------

_DAYS = "['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']"
_MEALS = "['breakfast', 'lunch', 'dinner', 'snack']"

GET_UPCOMING_MAINTENANCE_SQL = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY next_due, id) AS rank, id, name, category,
       location, next_due, last_completed, frequency_days
FROM maintenance_tasks
WHERE next_due IS NOT NULL AND next_due <= DATE '2026-02-04'
"""

GET_WEEK_SCHEDULE_SQL = f"""
WITH a AS (SELECT *, list_position({_DAYS}, day_of_week) AS pos FROM activities),
o AS (
  SELECT *, CASE
      WHEN NOT recurring AND start_date BETWEEN DATE '2026-01-05' AND DATE '2026-01-11' THEN start_date
      WHEN recurring AND pos IS NOT NULL AND start_date <= DATE '2026-01-11'
           AND (end_date IS NULL OR end_date >= DATE '2026-01-05')
           THEN CAST(DATE '2026-01-05' + (pos - 1) AS DATE) END AS occurs_on
  FROM a)
SELECT o.user_id, o.occurs_on, o.id, o.title, o.start_time, o.end_time, o.location,
       coalesce(m.name, 'Family') AS member_name,
       row_number() OVER (PARTITION BY o.user_id ORDER BY o.occurs_on, o.day_of_week IS NULL,
                          o.start_time NULLS LAST, o.title, o.id) AS rank
FROM o LEFT JOIN family_members m ON m.id = o.family_member_id AND m.user_id = o.user_id
WHERE o.occurs_on IS NOT NULL
"""

GET_UPCOMING_DATES_SQL = """
WITH d AS (
  SELECT *, CASE WHEN recurring_yearly
                 THEN make_date(2026, month(event_date),
                                CASE WHEN month(event_date) = 2 AND day(event_date) = 29 THEN 28
                                     ELSE day(event_date) END)
                 ELSE event_date END AS target
  FROM important_dates)
SELECT d.user_id, row_number() OVER (PARTITION BY d.user_id ORDER BY d.target, d.title, d.id) AS rank,
       d.id, d.title, d.target, CAST(d.target - DATE '2026-01-05' AS INTEGER) AS days_until,
       d.recurring_yearly, m.name AS member_name
FROM d LEFT JOIN family_members m ON m.id = d.family_member_id AND m.user_id = d.user_id
WHERE d.target BETWEEN DATE '2026-01-05' AND DATE '2026-02-04'
"""

GET_MEAL_PLAN_SQL = f"""
SELECT p.user_id,
       row_number() OVER (PARTITION BY p.user_id ORDER BY coalesce(list_position({_DAYS}, p.day_of_week), 8),
                          coalesce(list_position({_MEALS}, p.meal_type), 5), p.id) AS rank,
       p.id, p.day_of_week, p.meal_type, coalesce(r.name, p.custom_meal, 'TBD') AS meal, p.servings, p.notes
FROM meal_plans p LEFT JOIN recipes r ON r.id = p.recipe_id AND r.user_id = p.user_id
WHERE p.week_start = DATE '2026-01-05'
"""

GET_FOLLOW_UPS_DUE_SQL = """
SELECT c.user_id,
       row_number() OVER (PARTITION BY c.user_id ORDER BY c.follow_up_date NULLS LAST,
                          c.last_contacted NULLS FIRST, c.id) AS rank,
       c.id, c.name, c.company, c.follow_up_date, c.last_contacted
FROM professional_contacts c
WHERE c.follow_up_date <= DATE '2026-01-12'
   OR EXISTS (SELECT 1 FROM contact_interactions i
              WHERE i.user_id = c.user_id AND i.contact_id = c.id AND i.follow_up_needed)
"""


def _request_args_sql(tool: str, keys: list[str]) -> str:
    picks = ",\n       ".join(
        f"CASE WHEN json_type(arguments, '$.{k}') = 'VARCHAR' THEN nullif(json_extract_string(arguments, '$.{k}'), '')"
        f" END AS f_{k}" for k in keys)
    return f"""
WITH r AS (
  SELECT DISTINCT a.request_id, u.id AS user_id, a.arguments
  FROM api_requests a JOIN mcp_users u ON u.oidc_subject = a.oidc_subject
  WHERE a.tool = '{tool}'
    AND CASE WHEN json_valid(a.arguments) THEN json_type(a.arguments) END = 'OBJECT'),
p AS (SELECT request_id, user_id,
       {picks}
      FROM r)"""


def _like(col: str, term: str) -> str:
    return f"coalesce({col} ILIKE '%' || {term} || '%' ESCAPE '\\', false)"


SEARCH_CONTACTS_SQL = _request_args_sql("search_contacts", ["query", "company", "tag"]) + f"""
SELECT p.request_id, row_number() OVER (PARTITION BY p.request_id ORDER BY c.name, c.id) AS rank,
       c.id, c.name, c.company, c.title, c.email
FROM p JOIN professional_contacts c ON c.user_id = p.user_id
WHERE (p.f_query IS NULL OR {_like('c.name', 'p.f_query')} OR {_like('c.company', 'p.f_query')}
       OR {_like('c.notes', 'p.f_query')})
  AND (p.f_company IS NULL OR {_like('c.company', 'p.f_company')})
  AND (p.f_tag IS NULL OR coalesce(list_contains(c.tags, p.f_tag), false))
"""

SEARCH_RECIPES_SQL = _request_args_sql("search_recipes", ["query", "cuisine", "tag", "ingredient"]) + f"""
SELECT p.request_id, row_number() OVER (PARTITION BY p.request_id ORDER BY c.name, c.id) AS rank,
       c.id, c.name, c.cuisine
FROM p JOIN recipes c ON c.user_id = p.user_id
WHERE (p.f_query IS NULL OR {_like('c.name', 'p.f_query')} OR {_like('c.notes', 'p.f_query')})
  AND (p.f_cuisine IS NULL OR {_like('c.cuisine', 'p.f_cuisine')})
  AND (p.f_tag IS NULL OR coalesce(list_contains(c.tags, p.f_tag), false))
  AND (p.f_ingredient IS NULL OR {_like('c.ingredients', 'p.f_ingredient')})
"""


def _nullable_text(key: str) -> str:
    return f"coalesce(json_type(e, '$.{key}'), 'NULL') IN ('VARCHAR', 'NULL')"


def _text_of(key: str) -> str:
    return f"CASE WHEN json_type(e, '$.{key}') = 'VARCHAR' THEN json_extract_string(e, '$.{key}') END"


GENERATE_SHOPPING_LIST_SQL = f"""
WITH r AS (
  SELECT id, user_id, name, ingredients FROM recipes
  WHERE CASE WHEN json_valid(ingredients) THEN json_type(ingredients) END = 'ARRAY'),
e AS (
  SELECT id, user_id, name, unnest(json_extract(ingredients, '$[*]')) AS e,
         generate_subscripts(json_extract(ingredients, '$[*]'), 1) - 1 AS position
  FROM r),
ok AS (
  SELECT id, user_id FROM e GROUP BY id, user_id
  HAVING bool_and(json_type(e) = 'OBJECT' AND {_nullable_text('name')} AND {_nullable_text('quantity')}
                  AND {_nullable_text('unit')}))
SELECT p.user_id, p.id AS plan_id, CAST(e.position AS INTEGER) AS position,
       coalesce({_text_of('name')}, '') AS item_name,
       nullif({_text_of('quantity')}, '') AS quantity,
       nullif({_text_of('unit')}, '') AS unit,
       e.name AS recipe_source
FROM meal_plans p
JOIN e ON e.id = p.recipe_id AND e.user_id = p.user_id
JOIN ok ON ok.id = e.id AND ok.user_id = e.user_id
WHERE p.week_start = DATE '2026-01-05'
"""

_WEEK_TEXT = ("CASE WHEN json_type(arguments, '$.week_start') = 'VARCHAR' "
              "THEN json_extract_string(arguments, '$.week_start') END")

REPLACE_SHOPPING_LIST_SQL = f"""
WITH r AS (
  SELECT DISTINCT a.request_id, u.id AS user_id, a.arguments
  FROM api_requests a JOIN mcp_users u ON u.oidc_subject = a.oidc_subject
  WHERE a.tool = 'generate_shopping_list'
    AND CASE WHEN json_valid(a.arguments) THEN json_type(a.arguments) END = 'OBJECT'),
p AS (SELECT request_id, user_id, {_WEEK_TEXT} AS s FROM r),
w AS (
  SELECT DISTINCT user_id,
         CAST(CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(s, '%Y-%m-%d')
                   WHEN regexp_full_match(s, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(s, '%m/%d/%Y')
              END AS DATE) AS week_start
  FROM p),
items AS (
  SELECT id, user_id, name, unnest(json_extract(ingredients, '$[*]')) AS e
  FROM recipes WHERE CASE WHEN json_valid(ingredients) THEN json_type(ingredients) END = 'ARRAY'),
ok AS (
  SELECT id, user_id FROM items GROUP BY id, user_id
  HAVING bool_and(json_type(e) = 'OBJECT' AND {_nullable_text('name')} AND {_nullable_text('quantity')}
                  AND {_nullable_text('unit')}))
SELECT pl.user_id, pl.week_start, coalesce({_text_of('name')}, '') AS item_name,
       nullif({_text_of('quantity')}, '') AS quantity, nullif({_text_of('unit')}, '') AS unit,
       items.name AS recipe_source, false AS purchased
FROM meal_plans pl
JOIN w ON w.user_id = pl.user_id AND w.week_start = pl.week_start
JOIN items ON items.id = pl.recipe_id AND items.user_id = pl.user_id
JOIN ok ON ok.id = items.id AND ok.user_id = items.user_id
"""
