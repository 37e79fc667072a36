"""Text matching and cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as trimmed by the capture and typed-item paths.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def trim_space(col: Column) -> Column:
    """Trim Unicode white space (tabs, newlines, no-break spaces) from both ends."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def like_term(term: Column) -> Column:
    """A search term as a contains-pattern: ``%`` and ``_`` stay wildcards.

    A backslash escapes the next character, as in SQL LIKE; before an ordinary
    character it simply yields that character, and a trailing one is literal.
    """
    cleaned = F.regexp_replace(term, r"\\([^%_\\])", "$1")
    cleaned = F.regexp_replace(cleaned, r"(^|[^\\])((\\\\)*)\\$", "$1$2\\\\\\\\")
    return F.concat(F.lit("%"), cleaned, F.lit("%"))


def contains_ci(col: Column, term: Column) -> Column:
    """``col`` contains ``term`` case-insensitively; NULL ``col`` never matches."""
    return F.coalesce(F.ilike(col, like_term(term)), F.lit(False))


def split_tags(text: Column) -> Column:
    """Comma-separated tags, each trimmed, empty ones dropped; NULL when none remain."""
    parts = F.filter(F.transform(F.split(text, ","), lambda x: trim_space(x)), lambda x: x != "")
    return F.when(F.size(parts) > 0, parts)


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)
