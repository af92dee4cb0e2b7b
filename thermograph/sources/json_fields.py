"""Typed field extraction from raw JSON request bodies.

Bodies are parsed once into a VARIANT.  Each field is then judged by its JSON
type before any cast, because a plain cast would turn ``true`` into 1.0,
truncate 85.5 to 85 or read the text ``85d`` as a number.

Bare ``NaN`` and ``Infinity`` tokens are legal numbers for the senders of
readings but not for the strict JSON parser.  Reading messages that fail to
parse are parsed a second time with those tokens quoted; every rule for
readings treats a non-finite number and the string ``"NaN"`` alike, so the
verdicts do not change.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Tokens the senders may write as bare numbers that strict JSON rejects, outside of quoted text:
# what follows them is plain characters and whole strings up to the end.
_NON_FINITE = (r'(?<=[:\[,\s])(-?Infinity|NaN)(?=\s*[,\]}])'
               r'(?=(?:[^"\\]++|\\.|"(?:[^"\\]++|\\.)*+")*+$)')
# A numeric string: optional sign, digits with an optional fraction, optional
# exponent, surrounding white space allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A string holding a signed decimal integer.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(body, bare_tokens: bool = False) -> Column:
    """The body as VARIANT, or null when it is null, empty or not valid JSON.

    The parser stops after the first complete value.  So the body is parsed as
    the first of two list items, which fails on any text behind it.  A key given
    twice counts with its last value.  ``bare_tokens`` also admits bare ``NaN``
    and ``Infinity``, read as text.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    b = _col(body)

    def alone(text: Column) -> Column:
        # Inside a one-item array the parsed pair is computed once, however often it is looked at.
        pair = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
        items = [lambda p, k=k: F.try_variant_get(p, f"$[{k}]", "variant") for k in range(3)]
        return F.transform(pair, lambda p: F.when(items[1](p).isNotNull() & items[2](p).isNull(), items[0](p)))[0]

    return F.coalesce(alone(b), alone(F.regexp_replace(b, _NON_FINITE, '"$1"'))) if bare_tokens else alone(b)


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT, ARRAY, STRING, BOOLEAN, VOID or a number type."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    """True for a JSON object with at least one key."""
    return F.coalesce((json_type(v) == F.lit("OBJECT"))
                      & (F.schema_of_variant(v) != F.lit("OBJECT<>")), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` (case-sensitive) as VARIANT; SQL null when absent."""
    path = "$." + key if key.isidentifier() else f"$['{key}']"
    return F.variant_get(v, path, "variant")


_NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT"]
_INT_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def is_number(f: Column) -> Column:
    return json_type(f).isin(*_NUMBER_TYPES)


def describe(f: Column) -> Column:
    """A value's JSON type with its text, double and exact decimal forms, computed once.

    Select this into a column first; ``finite_number`` and ``whole_number``
    then read the struct fields instead of re-inspecting the VARIANT.
    """
    return F.struct(json_type(f).alias("t"),
                    F.try_variant_get(f, "$", "string").alias("s"),
                    F.try_variant_get(f, "$", "double").alias("d"),
                    F.try_variant_get(f, "$", "decimal(38,10)").alias("x"),
                    F.try_variant_get(f, "$", "bigint").alias("i"))


def finite_number(desc: Column) -> Column:
    """A finite double from a JSON number or a numeric string (``describe`` output)."""
    t, text = desc["t"], desc["s"]
    value = (F.when(t.isin(*_NUMBER_TYPES), desc["d"])
             .when((t == F.lit("STRING")) & F.regexp_like(text, F.lit(NUMERIC_TEXT)),
                   F.trim(text).try_cast("double")))
    return F.when(~(F.isnan(value) | (F.abs(value) == F.lit(float("inf")))), value)


def _to_long(value: Column, double: Column) -> Column:
    """A whole number as BIGINT; one beyond its range becomes the nearest end of the range."""
    return F.coalesce(value.try_cast("bigint"), F.when(double >= 2.0 ** 63, F.lit(2 ** 63 - 1))
                      .when(double < -2.0 ** 63, F.lit(-2 ** 63)), double.try_cast("bigint"))


def whole_number(desc: Column) -> Column:
    """A BIGINT from an integer, a number with zero fraction or a signed-integer string."""
    t, text, exact, dbl = desc["t"], desc["s"], desc["x"], desc["d"]
    return (F.when(t.isin(*_INT_TYPES), desc["i"])
            .when((t == F.lit("DECIMAL")) & F.regexp_like(text, F.lit(r"^-?[0-9]+(\.0*)?$")),
                  _to_long(exact, dbl))
            .when(t.isin("DOUBLE", "FLOAT") & (dbl == F.floor(dbl)), _to_long(dbl, dbl))
            .when((t == F.lit("STRING")) & F.regexp_like(text, F.lit(INTEGER_TEXT)),
                  _to_long(F.trim(text), F.trim(text).try_cast("double"))))


def text_value(desc: Column) -> Column:
    """The value when it is a JSON string, else null (``describe`` output)."""
    return F.when(desc["t"] == F.lit("STRING"), desc["s"])
