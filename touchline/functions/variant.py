"""Typed access to JSON documents through Spark's variant type.

A document is parsed once into a variant; fields are then read by JSON path
with ``try_variant_get``, which yields NULL for an absent field or parent. The
type of a single field is read with ``schema_of_variant`` on that field only,
never on the whole document, so checks stay cheap on multi-megabyte bodies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def parse_object(text: Column) -> Column:
    """The text as a variant when it is one JSON object, else NULL.

    Malformed text and repeated keys fail ``try_parse_json``; any other top
    level value (array, number, string, null) is not an object.
    """
    return F.when(text.rlike(r"^\s*\{"), F.try_parse_json(text))


def at(doc: Column, path: str) -> Column:
    """The sub-document at ``path`` as a variant (NULL when absent)."""
    return F.try_variant_get(doc, path, "variant")


def type_at(doc: Column, path: str) -> Column:
    """Type name of the value at ``path``: VOID for JSON null, NULL when absent."""
    return F.schema_of_variant(at(doc, path))


def is_missing(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is absent or JSON null."""
    value = at(doc, path)
    return value.isNull() | F.is_variant_null(value)


def array_at(doc: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when absent or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def integer_at(doc: Column, path: str, spark_type: str = "long") -> Column:
    """An integer field, fractions rounded half away from zero; NULL when out of the type's range."""
    return F.round(F.try_variant_get(doc, path, "decimal(38,17)"), 0).try_cast(spark_type)


def text_at(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


# A cast also takes parts of a date, or a date with anything behind it.
FULL_DATE = r"^\d{4}-\d{2}-\d{2}"


def date_at(doc: Column, path: str) -> Column:
    text = text_at(doc, path)
    return F.when(text.rlike(FULL_DATE + "$"), text.try_cast("date"))


def timestamp_at(doc: Column, path: str) -> Column:
    """Wall-clock date and time digits as written; a Z or offset suffix is ignored."""
    text = text_at(doc, path)
    return F.when(text.rlike(FULL_DATE + r"[T ]\d{2}:\d{2}"), text.try_cast("timestamp_ntz"))


def read_field(doc: Column, path: str, kind: str) -> Column:
    """Read a field as the Spark type its kind maps to."""
    if kind == "long":
        return integer_at(doc, path, "long")
    if kind == "int":
        return integer_at(doc, path, "int")
    if kind == "date":
        return date_at(doc, path)
    if kind == "timestamp":
        return timestamp_at(doc, path)
    return text_at(doc, path)


# Type names (as ``schema_of_variant`` reports them) a field of each kind may hold;
# VOID is JSON null and stands for an absent field too.
NUMERIC_TYPES_PATTERN = r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def wrong_type(doc: Column, path: str, kind: str) -> Column:
    """True when a present, non-null value cannot be stored as ``kind``.

    Each field's type is read once; fractional numbers are accepted for integer
    kinds (they are rounded on load) while they are in range, and dates and times must parse.
    """
    t = F.coalesce(type_at(doc, path), F.lit("VOID"))
    if kind in ("long", "int"):
        return ~t.rlike(NUMERIC_TYPES_PATTERN) | ((t != "VOID") & integer_at(doc, path, kind).isNull())
    if kind == "date":
        return F.when(t == "VOID", F.lit(False)).when(t == "STRING", date_at(doc, path).isNull()).otherwise(True)
    if kind == "timestamp":
        return (F.when(t == "VOID", F.lit(False)).when(t == "STRING", timestamp_at(doc, path).isNull())
                .otherwise(True))
    return ~t.isin("VOID", "STRING")


def too_long(doc: Column, path: str, limit: int | None) -> Column:
    if limit is None:
        return F.lit(False)
    return F.coalesce(F.length(text_at(doc, path)) > limit, F.lit(False))
