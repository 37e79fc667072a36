"""Bulk loads: logged insert calls → accepted rows and rejected requests with a reason.

One loader serves every insert tool. A tool is described by its fields;
each field reads one argument with a strict JSON type and says how it is
cleaned and when it rejects the call. Shared rules: a value of the wrong
JSON type counts as absent, strings are not trimmed, an empty optional
string becomes NULL, an empty or absent required field rejects, and a
failed cast rejects. Parent checks (a family member, a company, a posting,
an application) are equi-joins against the parent table and the accepted
loads that arrived earlier.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions import json as J
from cairn.functions.dates import parse_clock, parse_date, parse_utc_timestamp, utc_date
from cairn.functions.text import split_tags
from cairn.sources.requests import calls
from cairn.sources.tables import SCHEMAS


@dataclass
class Field:
    """One argument of an insert call.

    kind: str, date, int, positive_int, bool, json, tags, clock, instant,
    rating_int, rating_decimal, money.
    """
    name: str
    kind: str = "str"
    required: bool = False
    default: object = None
    lower: bool = False


@dataclass
class LoadSpec:
    tool: str
    fields: list[Field] = dc_field(default_factory=list)


def _value_and_failure(a: J.Args, f: Field) -> tuple[Column, Column | None]:
    """(clean value, condition that rejects the call or None)."""
    k = f.kind
    if k == "str":
        s = a.nonempty(f.name)
        if f.lower:
            s = F.lower(s)
        val = F.coalesce(s, F.lit(f.default)) if f.default is not None else s
        return val, (s.isNull() if f.required else None)
    if k in ("date", "clock", "instant"):
        text = a.nonempty(f.name)
        parsed = {"date": parse_date, "clock": parse_clock, "instant": parse_utc_timestamp}[k](text)
        fail = (text.isNotNull() & parsed.isNull())
        if f.required:
            fail = text.isNull() | fail
        return parsed, fail
    if k == "int":
        n = a.number(f.name)
        return a.integer(f.name), n.isNotNull() & n.try_cast("int").isNull()
    if k == "positive_int":
        n = a.number(f.name)
        val = F.when(n > 0, n.try_cast("int"))
        return (F.coalesce(val, F.lit(f.default)) if f.default is not None else val), (n > 0) & val.isNull()
    if k == "bool":
        b = a.boolean(f.name)
        return (F.coalesce(b, F.lit(f.default)) if f.default is not None else b), None
    if k == "json":
        s = a.nonempty(f.name)
        text = F.coalesce(s, F.lit(f.default))
        return text, (text.isNotNull() & J.parse(text).isNull())
    if k == "tags":
        return split_tags(a.nonempty(f.name)), None
    if k == "rating_int":
        n = a.number(f.name)
        return F.when(n.between(1, 5), n.try_cast("int")), None
    if k == "rating_decimal":
        d = a.decimal(f.name)
        return F.when(d.between(1, 5), F.round(d, 1).try_cast("decimal(2,1)")), None
    if k == "money":
        val = F.round(a.decimal(f.name), 2).try_cast("decimal(12,2)")
        return val, (a.number(f.name).isNotNull() & val.isNull())
    raise ValueError(k)


def prepared_calls(requests: DataFrame, users: DataFrame, tools: list[str]) -> DataFrame:
    """Distinct calls of several insert tools, resolved once, for loaders that feed each other."""
    return calls(requests, users, tools, known_tenant=False, object_args=False)


def parse_calls(requests: DataFrame, users: DataFrame, spec: LoadSpec,
                prepared: DataFrame | None = None) -> DataFrame:
    """Every distinct call of the tool with its cleaned fields and the first rejection reason.

    ``prepared`` (from :func:`prepared_calls`) saves re-reading the log when
    several loaders run together.
    """
    if prepared is not None:
        c = prepared.where(F.col("tool") == spec.tool)
    else:
        c = calls(requests, users, spec.tool, known_tenant=False, object_args=False)
    a = J.Args(F.col("args"))
    values, reason = [], (F.when(F.col("user_id").isNull(), F.lit("unknown subject"))
                          .when(~F.col("args_ok"), F.lit("arguments are not a JSON object")))
    for f in spec.fields:
        val, fail = _value_and_failure(a, f)
        values.append(val.alias(f.name))
        if fail is not None:
            label = "missing " if f.required else "bad "
            reason = reason.when(F.coalesce(fail, F.lit(False)), F.lit(label + f.name))
    return c.select("request_id", "seq", "user_id", "received_at", "args", *values, reason.alias("reason"))


def reject_unless(df: DataFrame, ok: Column, reason: str) -> DataFrame:
    """Adds a rejection reason where ``ok`` fails and no earlier reason exists."""
    return df.withColumn("reason", F.when(F.col("reason").isNull() & ~F.coalesce(ok, F.lit(False)), F.lit(reason))
                         .otherwise(F.col("reason")))


def check_parent(df: DataFrame, fk: str, parents: DataFrame, reason: str, *, optional: bool = True,
                 earlier_only: bool = True) -> DataFrame:
    """Rejects calls whose ``fk`` names no parent of the same tenant.

    ``parents`` has user_id, id and seq (NULL seq = a stored row, always
    earlier). With ``earlier_only`` a parent loaded by a later call does not count.
    """
    p = parents.select(F.col("user_id").alias("_pu"), F.col("id").alias("_pid"), F.col("seq").alias("_pseq"))
    cond = (F.col(fk) == F.col("_pid")) & (F.col("user_id") == F.col("_pu"))
    if earlier_only:
        cond = cond & (F.col("_pseq").isNull() | (F.col("_pseq") < F.col("seq")))
    found = df.select("request_id", "user_id", fk, "seq").join(p, cond, "left_semi").select(
        "request_id", F.lit(True).alias("_found"))
    out = df.join(found, "request_id", "left")
    ok = F.col("_found").isNotNull() | (F.col(fk).isNull() if optional else F.lit(False))
    return reject_unless(out, ok, reason).drop("_found")


def finish(df: DataFrame, spec: LoadSpec, extra: list[str] | None = None) -> DataFrame:
    """request_id, user_id, accepted, the fields (NULL when rejected), extras, reason, seq, received_at."""
    accepted = F.col("reason").isNull()
    cols = [f.name for f in spec.fields] + list(extra or [])
    return df.select("request_id", "user_id", accepted.alias("accepted"),
                     *[F.when(accepted, F.col(c)).alias(c) for c in cols], "reason", "seq", "received_at")


def accepted_rows(loaded: DataFrame) -> DataFrame:
    """Accepted loads as rows of the target table: id = request_id, created at arrival."""
    return loaded.where("accepted").withColumn("id", F.col("request_id"))


def table_rows(loaded: DataFrame, table: str) -> DataFrame:
    """Accepted loads in the layout of their table, created and updated at arrival.

    Tables without a declared schema keep all fields of the load and its place in the log.
    """
    rows = accepted_rows(loaded).withColumns({"created_at": F.col("received_at"), "updated_at": F.col("received_at")})
    if table not in SCHEMAS:
        return rows.drop("request_id", "accepted", "reason", "received_at")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS[table]])


# --- the insert tools ---------------------------------------------------------

SPECS: dict[str, LoadSpec] = {
    "add_household_item": LoadSpec("add_household_item", [
        Field("name", required=True), Field("category"), Field("location"),
        Field("details", "json", default="{}"), Field("notes")]),
    "add_vendor": LoadSpec("add_vendor", [
        Field("name", required=True), Field("service_type"), Field("phone"), Field("email"), Field("website"),
        Field("notes"), Field("rating", "rating_int"), Field("last_used", "date")]),
    "add_family_member": LoadSpec("add_family_member", [
        Field("name", required=True), Field("relationship"), Field("date_of_birth", "date"), Field("notes")]),
    "add_activity": LoadSpec("add_activity", [
        Field("title", required=True), Field("start_date", "date", required=True), Field("family_member_id"),
        Field("activity_type"), Field("location"), Field("end_date", "date"), Field("start_time", "clock"),
        Field("end_time", "clock"), Field("day_of_week", lower=True), Field("recurring", "bool", default=False),
        Field("notes")]),
    "add_important_date": LoadSpec("add_important_date", [
        Field("title", required=True), Field("event_date", "date", required=True), Field("family_member_id"),
        Field("recurring_yearly", "bool", default=False),
        Field("reminder_days_before", "positive_int", default=7), Field("notes")]),
    "add_recipe": LoadSpec("add_recipe", [
        Field("name", required=True), Field("cuisine"), Field("prep_time_minutes", "int"),
        Field("cook_time_minutes", "int"), Field("servings", "int"), Field("ingredients", "json", default="[]"),
        Field("instructions", "json", default="[]"), Field("tags", "tags"), Field("notes")]),
    "add_maintenance_task": LoadSpec("add_maintenance_task", [
        Field("name", required=True), Field("category"), Field("location"),
        Field("frequency_days", "positive_int"), Field("next_due", "date"), Field("notes")]),
    "add_professional_contact": LoadSpec("add_professional_contact", [
        Field("name", required=True), Field("company"), Field("title"), Field("email"), Field("phone"),
        Field("linkedin_url"), Field("how_we_met"), Field("tags", "tags"), Field("notes")]),
    "create_opportunity": LoadSpec("create_opportunity", [
        Field("title", required=True), Field("contact_id"), Field("description"),
        Field("stage", default="identified"), Field("value", "money"), Field("expected_close_date", "date"),
        Field("notes")]),
    "add_company": LoadSpec("add_company", [
        Field("name", required=True), Field("industry"), Field("website"), Field("size"), Field("location"),
        Field("remote_policy"), Field("notes"), Field("glassdoor_rating", "rating_decimal")]),
    "add_job_posting": LoadSpec("add_job_posting", [
        Field("company_id", required=True), Field("title", required=True), Field("url"),
        Field("salary_min", "int"), Field("salary_max", "int"), Field("requirements"), Field("nice_to_haves"),
        Field("source"), Field("posted_date", "date"), Field("notes")]),
    "submit_application": LoadSpec("submit_application", [
        Field("job_posting_id", required=True), Field("status", default="applied"), Field("applied_date", "date"),
        Field("resume_version"), Field("cover_letter_notes"), Field("referral_contact"), Field("notes")]),
    "schedule_interview": LoadSpec("schedule_interview", [
        Field("application_id", required=True), Field("interview_type", required=True),
        Field("scheduled_at", "instant", required=True), Field("duration_minutes", "positive_int", default=60),
        Field("interviewer_name"), Field("interviewer_title"), Field("notes")]),
}


def load_simple(requests: DataFrame, users: DataFrame, tool: str) -> DataFrame:
    """Loaders with no parent check."""
    spec = SPECS[tool]
    return finish(parse_calls(requests, users, spec), spec)


def _stored_parents(table: DataFrame) -> DataFrame:
    return table.select("user_id", "id", F.lit(None).cast("bigint").alias("seq"))


def _loaded_parents(loaded: DataFrame) -> DataFrame:
    return loaded.where("accepted").select("user_id", F.col("request_id").alias("id"), "seq")


def load_activities(requests: DataFrame, users: DataFrame, members: DataFrame) -> DataFrame:
    spec = SPECS["add_activity"]
    df = parse_calls(requests, users, spec)
    df = df.withColumn("recurring", F.when(F.col("day_of_week").isNotNull(), F.lit(True)).otherwise(
        F.col("recurring")))
    parents = _stored_parents(members).unionByName(_loaded_parents(load_simple(requests, users,
                                                                               "add_family_member")))
    return finish(check_parent(df, "family_member_id", parents, "unknown family member"), spec)


def load_important_dates(requests: DataFrame, users: DataFrame, members: DataFrame) -> DataFrame:
    spec = SPECS["add_important_date"]
    df = parse_calls(requests, users, spec)
    parents = _stored_parents(members).unionByName(_loaded_parents(load_simple(requests, users,
                                                                               "add_family_member")))
    return finish(check_parent(df, "family_member_id", parents, "unknown family member"), spec)


def load_opportunities(requests: DataFrame, users: DataFrame, contacts: DataFrame,
                       loaded: DataFrame | None = None) -> DataFrame:
    """Opportunities with a stored contact, or one of the ``loaded`` ones that was added earlier."""
    spec = SPECS["create_opportunity"]
    df = parse_calls(requests, users, spec)
    parents = _stored_parents(contacts)
    if loaded is not None:
        parents = parents.unionByName(_loaded_parents(loaded))
    return finish(check_parent(df, "contact_id", parents, "unknown contact"), spec)


JOB_SEARCH_TOOLS = ["add_company", "add_job_posting", "submit_application", "schedule_interview"]


def load_companies(requests: DataFrame, users: DataFrame, prepared: DataFrame | None = None) -> DataFrame:
    spec = SPECS["add_company"]
    return finish(parse_calls(requests, users, spec, prepared), spec)


def load_postings(requests: DataFrame, users: DataFrame, companies: DataFrame | None = None,
                  prepared: DataFrame | None = None) -> DataFrame:
    spec = SPECS["add_job_posting"]
    companies = companies if companies is not None else load_companies(requests, users, prepared)
    df = parse_calls(requests, users, spec, prepared)
    df = check_parent(df, "company_id", _loaded_parents(companies), "unknown company", optional=False)
    names = companies.where("accepted").select(F.col("request_id").alias("company_id"),
                                               F.col("name").alias("company_name"))
    return finish(df.join(names, "company_id", "left"), spec, ["company_name"])


def load_applications(requests: DataFrame, users: DataFrame, postings: DataFrame | None = None,
                      prepared: DataFrame | None = None) -> DataFrame:
    spec = SPECS["submit_application"]
    postings = postings if postings is not None else load_postings(requests, users, prepared=prepared)
    df = parse_calls(requests, users, spec, prepared)
    df = df.withColumn("applied_date", F.coalesce("applied_date", utc_date(F.col("received_at"))))
    df = check_parent(df, "job_posting_id", _loaded_parents(postings), "unknown job posting", optional=False)
    info = postings.where("accepted").select(F.col("request_id").alias("job_posting_id"),
                                             F.col("title").alias("job_title"), "company_name")
    return finish(df.join(info, "job_posting_id", "left"), spec, ["job_title", "company_name"])


def load_interviews(requests: DataFrame, users: DataFrame, applications: DataFrame | None = None,
                    prepared: DataFrame | None = None) -> DataFrame:
    spec = SPECS["schedule_interview"]
    applications = applications if applications is not None else load_applications(requests, users,
                                                                                    prepared=prepared)
    df = parse_calls(requests, users, spec, prepared)
    df = check_parent(df, "application_id", _loaded_parents(applications), "unknown application", optional=False)
    return finish(df.withColumn("status", F.lit("scheduled")), spec, ["status"])
