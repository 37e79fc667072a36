"""Strictly typed access to JSON text held in string columns.

JSON is parsed once into a VARIANT; each field is then read only when its
JSON type is the expected one, so ``"7"`` never passes for a number and
``null`` never passes for a string. ``schema_of_variant`` names the type:
STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, ARRAY<...>,
VOID (JSON null); a missing key gives SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column | str) -> Column:
    """JSON text → VARIANT, NULL when the text is not JSON."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(text)


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(v: Column, key: str) -> Column:
    """The raw VARIANT of one object field (NULL when missing)."""
    return F.variant_get(v, _path(key), "variant")


def kind(v: Column) -> Column:
    """The JSON type name of a VARIANT."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def is_number(v: Column) -> Column:
    t = kind(v)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                      F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(kind(v) == "BOOLEAN", F.lit(False))


def as_string(v: Column) -> Column:
    """The string value, NULL for any other JSON type."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_boolean(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def as_double(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_decimal(v: Column, precision: int = 38, scale: int = 10) -> Column:
    """Exact decimal of a JSON number (decimal literals stay exact)."""
    exact = F.try_variant_get(v, "$", f"decimal({precision},{scale})")
    return F.when(is_number(v), F.coalesce(exact, F.try_variant_get(v, "$", "double").try_cast(f"decimal({precision},{scale})")))


def integer_part(v: Column) -> Column:
    """Integer part (towards zero) of a JSON number; NULL for other types or out of int range."""
    return as_double(v).try_cast("int")


def string_elements(v: Column) -> Column:
    """The string elements of a JSON array, in order; NULL when not an array."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(is_array(v), F.filter(F.transform(arr, lambda x: as_string(x)), lambda x: x.isNotNull()))


def object_keys(v: Column) -> Column:
    """Keys of a JSON object (NULL when not an object)."""
    return F.when(is_object(v), F.json_object_keys(F.to_json(v)))


class Args:
    """Typed readers over one VARIANT column holding an object of call arguments."""

    def __init__(self, v: Column):
        self.v = v

    def raw(self, key: str) -> Column:
        return F.variant_get(self.v, _path(key), "variant")

    def present(self, key: str) -> Column:
        return self.raw(key).isNotNull()

    def string(self, key: str) -> Column:
        return as_string(self.raw(key))

    def nonempty(self, key: str) -> Column:
        """The string value, NULL when absent, wrongly typed or empty."""
        s = self.string(key)
        return F.when(s != "", s)

    def number(self, key: str) -> Column:
        return as_double(self.raw(key))

    def decimal(self, key: str, precision: int = 38, scale: int = 10) -> Column:
        return as_decimal(self.raw(key), precision, scale)

    def integer(self, key: str) -> Column:
        return integer_part(self.raw(key))

    def boolean(self, key: str) -> Column:
        return as_boolean(self.raw(key))
