"""The six payload schemas (all at version 1.0.0) and a column-level validator.

Each record type's payload is a closed JSON object. A field is one of:
``str`` (string), ``str+`` (non-empty string), ``enum`` (one of fixed
strings, case-sensitive), ``strs`` (array of strings), ``bool``,
``int>=N`` (a number without fraction, at least N) and ``ref`` (an object
with only the string fields entry_id and external_id). JSON null fits no
type; string formats (date, email, uri, uuid) are not asserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SCHEMA_VERSION = "1.0.0"

# Enumerations of the payload schemas, as stored.
THOUGHT_TYPES = ["observation", "task", "idea", "reference", "person_note"]
FAILURE_MODES = ["low_confidence", "validation_failure"]
INTERACTION_TYPES = ["meeting", "call", "coffee", "email", "conference", "linkedin", "other"]
APPLICATION_STATUSES = ["applied", "screening", "interviewing", "offer", "accepted", "rejected", "withdrawn"]

# record type → {field: (kind, required, enum values)}
PAYLOAD_FIELDS: dict[str, dict[str, tuple]] = {
    "note.thought": {
        "content": ("str+", True), "topics": ("strs", False), "people": ("strs", False),
        "action_items": ("strs", False), "dates_mentioned": ("strs", False),
        "thought_type": ("enum", False, THOUGHT_TYPES),
    },
    "note.unstructured": {
        "content": ("str+", True), "raw_input": ("str", False), "attempted_record_type": ("str", False),
        "failure_mode": ("enum", False, FAILURE_MODES), "rejection_reason": ("str", False),
    },
    "crm.contact": {
        "name": ("str+", True), "company": ("str", False), "title": ("str", False), "email": ("str", False),
        "phone": ("str", False), "linkedin_url": ("str", False), "how_we_met": ("str", False),
        "tags": ("strs", False), "notes": ("str", False),
    },
    "crm.interaction": {
        "person_name": ("str+", True), "interaction_type": ("enum", True, INTERACTION_TYPES),
        "summary": ("str+", True), "interaction_date": ("str", True), "follow_up_needed": ("bool", False),
        "follow_up_notes": ("str", False), "resolved_contact_id": ("str", False), "contact_ref": ("ref", False),
    },
    "maintenance.task": {
        "name": ("str+", True), "category": ("str", False), "location": ("str", False),
        "frequency_days": ("int>=1", False), "next_due": ("str", False), "last_completed": ("str", False),
        "notes": ("str", False),
    },
    "jobhunt.application": {
        "company_name": ("str+", True), "title": ("str+", True), "status": ("enum", True, APPLICATION_STATUSES),
        "applied_date": ("str", True), "posting_url": ("str", False), "resume_version": ("str", False),
        "referral_contact": ("str", False), "notes": ("str", False), "salary_min": ("int>=0", False),
        "salary_max": ("int>=0", False),
    },
}
RECORD_TYPES = list(PAYLOAD_FIELDS)


def _fields() -> dict[str, tuple]:
    """Every field name of any schema with the kinds it takes."""
    names: dict[str, set] = {}
    for fields in PAYLOAD_FIELDS.values():
        for name, spec in fields.items():
            names.setdefault(name, set()).add(spec[0])
    return {n: tuple(sorted(k)) for n, k in names.items()}


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _numeric_sql(k: str) -> str:
    return f"({k} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR startswith({k}, 'DECIMAL'))"


def _field_ok_sql(name: str, spec: tuple) -> str:
    k = f"_k_{name}"
    kind = spec[0]
    if kind == "str":
        return f"{k} = 'STRING'"
    if kind == "str+":
        return f"({k} = 'STRING' AND _s_{name} <> '')"
    if kind == "enum":
        return f"({k} = 'STRING' AND _s_{name} IN ({', '.join(_q(x) for x in spec[2])}))"
    if kind == "bool":
        return f"{k} = 'BOOLEAN'"
    if kind == "strs":
        return f"(startswith({k}, 'ARRAY') AND _a_{name})"
    if kind.startswith("int>="):
        return f"({_numeric_sql(k)} AND _d_{name} = floor(_d_{name}) AND _d_{name} >= {int(kind[5:])})"
    if kind == "ref":
        return f"_r_{name}"
    raise ValueError(kind)


def _type_ok_sql(fields: dict[str, tuple]) -> str:
    present = " + ".join(f"CASE WHEN _k_{n} IS NOT NULL THEN 1 ELSE 0 END" for n in fields)
    checks = [f"({present}) = _pkeys"]
    for name, spec in fields.items():
        ok = f"coalesce({_field_ok_sql(name, spec)}, false)"
        checks.append(ok if spec[1] else f"(_k_{name} IS NULL OR {ok})")
    return " AND ".join(checks)


def with_payload_check(df: DataFrame, record_type: str, payload: str, out: str = "payload_ok") -> DataFrame:
    """Adds boolean ``out``: the payload text is a JSON object meeting its record type's schema.

    The payload is parsed once and each field's JSON type is read once, in
    narrow projections, so every record type's rule is a small expression
    over shared columns. The rules are written as SQL text so the whole check
    is built in a few calls, whatever the number of fields.
    """
    kinds = _fields()
    staged = df.selectExpr("*", f"try_parse_json(`{payload}`) AS _pv",
                           f"size(json_object_keys(`{payload}`)) AS _pkeys")
    exprs = ["coalesce(startswith(schema_of_variant(_pv), 'OBJECT'), false) AS _pobj"]
    helper = ["_pv", "_pkeys", "_pobj"]
    for name, ks in kinds.items():
        path = _q(f"$['{name}']")
        raw = f"variant_get(_pv, {path}, 'variant')"
        owners = ", ".join(_q(rt) for rt, fields in PAYLOAD_FIELDS.items() if name in fields)
        exprs.append(f"CASE WHEN `{record_type}` IN ({owners}) THEN schema_of_variant({raw}) END AS _k_{name}")
        helper.append(f"_k_{name}")
        if {"str+", "enum"} & set(ks):
            exprs.append(f"try_variant_get(_pv, {path}, 'string') AS _s_{name}")
            helper.append(f"_s_{name}")
        if any(k.startswith("int>=") for k in ks):
            exprs.append(f"try_variant_get(_pv, {path}, 'double') AS _d_{name}")
            helper.append(f"_d_{name}")
        if "strs" in ks:
            exprs.append(f"forall(try_variant_get(_pv, {path}, 'array<variant>'), "
                         f"x -> coalesce(schema_of_variant(x) = 'STRING', false)) AS _a_{name}")
            helper.append(f"_a_{name}")
        if "ref" in ks:
            sub = f"variant_get(_pv, {path}, 'variant')"
            keys = f"json_object_keys(to_json({sub}))"
            exprs.append(
                f"CASE WHEN startswith(schema_of_variant({sub}), 'OBJECT') THEN "
                f"coalesce(size(array_except({keys}, array('entry_id', 'external_id'))) = 0, false) AND "
                f"coalesce(variant_get({sub}, '$.entry_id', 'variant') IS NULL OR "
                f"schema_of_variant(variant_get({sub}, '$.entry_id', 'variant')) = 'STRING', false) AND "
                f"coalesce(variant_get({sub}, '$.external_id', 'variant') IS NULL OR "
                f"schema_of_variant(variant_get({sub}, '$.external_id', 'variant')) = 'STRING', false) END "
                f"AS _r_{name}")
            helper.append(f"_r_{name}")
    staged = staged.selectExpr("*", *exprs)
    cases = " ".join(f"WHEN `{record_type}` = {_q(rt)} THEN {_type_ok_sql(fields)}"
                     for rt, fields in PAYLOAD_FIELDS.items())
    ok = f"coalesce(_pobj AND CASE {cases} ELSE false END, false) AS `{out}`"
    return staged.selectExpr("*", ok).drop(*helper)
