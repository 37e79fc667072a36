"""Text rules that several operators share, as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), SPACE_RUN, " ")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is much faster and does the same where every character is a single byte.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
