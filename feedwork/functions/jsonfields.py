"""Reading fields out of JSON payload text.

Two readers are used, both JVM-side:

* :func:`text_fields` reads each field as text. A JSON string gives its unquoted
  content and any other JSON value gives its JSON text, so ``12`` and ``"12"`` both
  read as ``12``; that is how feeds that send numbers as quoted text are accepted.
* :func:`typed_fields` reads each field with a declared type. A field whose JSON
  value is not of that type (a quoted number, a float for an integer) reads as null.

A payload that is not a JSON object (malformed, truncated, an array, empty, null)
gives null for every field.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_schema(fields: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def text_fields(payload: Column, fields: Iterable[str]) -> Column:
    """Struct of the named fields, each read as text."""
    return F.from_json(payload, text_schema(fields))


def typed_fields(payload: Column, schema: Mapping[str, T.DataType]) -> Column:
    """Struct of the named fields, each read with its declared type."""
    st = T.StructType([T.StructField(k, v) for k, v in schema.items()])
    return F.from_json(payload, st)


def number_text(text: Column) -> Column:
    """``text`` trimmed when it spells a finite decimal number, else null."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_RE), t)


def to_double(text: Column) -> Column:
    """Number text to DOUBLE; null for anything else (including NaN and Infinity)."""
    return number_text(text).try_cast("double")


def to_money(text: Column) -> Column:
    """Number text to DECIMAL(18,2); amounts are summed and compared exactly."""
    return number_text(text).try_cast("decimal(18,2)")


def to_long(text: Column) -> Column:
    """Integer text (an optional sign and digits) to BIGINT."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def to_int(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let ``try_parse_json`` read objects that name a key twice, as ``from_json`` does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_text_ok(payload: Column) -> Column:
    """False for payload text with content after its closing brace.

    Spark's JSON readers stop at the end of the first value and ignore what
    follows, so ``{"a":1}}`` would read as a good object. The text must end with
    ``}``; when it ends with ``}}`` (legitimate only after a nested object), the
    braces outside string literals must balance. The balance is only computed
    for those rare rows.
    """
    t = F.rtrim(payload)
    stripped = F.regexp_replace(payload, r'"(?:[^"\\]++|\\.)*+"', '""')
    opens = F.length(stripped) - F.length(F.replace(stripped, F.lit("{"), F.lit("")))
    closes = F.length(stripped) - F.length(F.replace(stripped, F.lit("}"), F.lit("")))
    return F.when(t.endswith("}}"), opens == closes).otherwise(t.endswith("}"))
