"""Plain-Python statements of some rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math

S, SP, EN, SA, BO = "s", "s+", "enum", "strs", "bool"
SCHEMAS = {
    "note.thought": {"content": (SP, True), "topics": (SA,), "people": (SA,), "action_items": (SA,),
                     "dates_mentioned": (SA,),
                     "thought_type": (EN, False, {"observation", "task", "idea", "reference", "person_note"})},
    "note.unstructured": {"content": (SP, True), "raw_input": (S,), "attempted_record_type": (S,),
                          "failure_mode": (EN, False, {"low_confidence", "validation_failure"}),
                          "rejection_reason": (S,)},
    "crm.contact": {k: (S,) for k in ["company", "title", "email", "phone", "linkedin_url", "how_we_met", "notes"]}
    | {"name": (SP, True), "tags": (SA,)},
    "crm.interaction": {"person_name": (SP, True),
                        "interaction_type": (EN, True, {"meeting", "call", "coffee", "email", "conference",
                                                        "linkedin", "other"}),
                        "summary": (SP, True), "interaction_date": (S, True), "follow_up_needed": (BO,),
                        "follow_up_notes": (S,), "resolved_contact_id": (S,), "contact_ref": ("ref",)},
    "maintenance.task": {"name": (SP, True), "category": (S,), "location": (S,), "frequency_days": ("int", False, 1),
                         "next_due": (S,), "last_completed": (S,), "notes": (S,)},
    "jobhunt.application": {"company_name": (SP, True), "title": (SP, True),
                            "status": (EN, True, {"applied", "screening", "interviewing", "offer", "accepted",
                                                  "rejected", "withdrawn"}),
                            "applied_date": (S, True), "posting_url": (S,), "resume_version": (S,),
                            "referral_contact": (S,), "notes": (S,), "salary_min": ("int", False, 0),
                            "salary_max": ("int", False, 0)},
}


def _fits(v, spec) -> bool:
    kind = spec[0]
    if kind == S:
        return isinstance(v, str)
    if kind == SP:
        return isinstance(v, str) and v != ""
    if kind == EN:
        return isinstance(v, str) and v in spec[2]
    if kind == BO:
        return isinstance(v, bool)
    if kind == SA:
        return isinstance(v, list) and all(isinstance(x, str) for x in v)
    if kind == "int":
        return (isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)
                and float(v).is_integer() and v >= spec[2])
    if kind == "ref":
        return isinstance(v, dict) and set(v) <= {"entry_id", "external_id"} and all(
            isinstance(x, str) for x in v.values())
    raise ValueError(kind)


def payload_valid(record_type: str, payload: str) -> bool:
    try:
        obj = json.loads(payload)
    except ValueError:
        return False
    schema = SCHEMAS.get(record_type)
    if schema is None or not isinstance(obj, dict) or not set(obj) <= set(schema):
        return False
    for key, spec in schema.items():
        required = len(spec) > 1 and spec[1]
        if key not in obj:
            if required:
                return False
            continue
        if not _fits(obj[key], spec):
            return False
    return True


def cosine(a, b) -> float | None:
    if a is None or b is None or len(a) == 0 or len(a) != len(b):
        return None
    na = math.sqrt(sum(float(x) * float(x) for x in a))
    nb = math.sqrt(sum(float(x) * float(x) for x in b))
    if na == 0 or nb == 0:
        return None
    return sum(float(x) * float(y) for x, y in zip(a, b)) / (na * nb)
