"""JSON text predicates and typed field access.

API bodies and landed files are kept as JSON text.  These helpers answer the
questions every loader asks (is this an object, an array, how long, which
value kind does a field have) with built-in expressions, so no document ever
leaves the JVM for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Spark parses texts up to this length into one VARIANT.
VARIANT_BYTES = 64 << 20


def is_object(col) -> Column:
    """True when the text is one complete JSON object, false otherwise (never null)."""
    return is_json(col) & F.coalesce(_c(col).rlike(r"^\s*\{"), F.lit(False))


def array_length(col) -> Column:
    """Element count of a complete JSON array; null for anything else."""
    return F.when(is_json(col), F.json_array_length(_c(col)))


def is_array(col) -> Column:
    return F.coalesce(array_length(col).isNotNull(), F.lit(False))


def is_json(col) -> Column:
    """True when the text is one complete JSON value of any kind, and nothing else.

    Spark's parsers stop after the first value, so the text is parsed inside an array and inside an object: whatever
    follows a value breaks at least one of them.  Texts too long for one VARIANT go through ``from_json``, which is as
    strict but for names that an object repeats.
    """
    text = _c(col)
    in_array, in_object = (F.concat(F.lit(a), text, F.lit(b)) for a, b in (("[", "]"), ('{"v":', "}")))
    short = F.try_parse_json(in_array).isNotNull() & ~text.rlike(r"^\s*$")
    long = F.size(F.from_json(in_array, "array<string>", {"allowSingleQuotes": "false"})) == 1
    ends = F.json_object_keys(in_object).isNotNull()  # reads to the end of the object without building it
    return F.coalesce(F.when(F.octet_length(text) <= VARIANT_BYTES, short).otherwise(long) & ends, F.lit(False))


def joined_arrays(texts: Column) -> Column:
    """One JSON array text holding the elements of several, exactly as they are written."""
    inner = F.transform(texts, lambda t: F.regexp_replace(t, r"^\s*\[\s*|\s*\]\s*$", ""))
    return F.concat(F.lit("["), F.array_join(F.filter(inner, lambda t: t != ""), ","), F.lit("]"))


def elements(col) -> Column:
    """The elements of a JSON array as JSON texts (strings unquoted)."""
    return F.from_json(_c(col), "array<string>")


def fields(col, ddl: str) -> Column:
    """Typed fields of a JSON object: integers only fill BIGINT, numbers fill DOUBLE.

    ``ddl`` lists the fields, e.g. ``"id bigint, athlete struct<id: bigint>"``.
    A value of the wrong JSON kind yields null for that field only.
    """
    return F.from_json(_c(col), ddl)


def value_kind(variant_col) -> Column:
    """JSON kind of a VARIANT value: array, boolean, null, number, object or string."""
    schema = F.call_function("schema_of_variant", variant_col)
    return (
        F.when(variant_col.isNull(), F.lit(None))
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "STRING", "string")
        .otherwise("number")
    )
