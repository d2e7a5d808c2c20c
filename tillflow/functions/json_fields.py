"""JSON lines as typed fields, with the JSON kind of every field kept.

A line is parsed once into a VARIANT. ``try_parse_json`` stops after the first
complete value, so the line is wrapped as ``[line, marker]``: the wrapper only
parses, with the marker as its second and last element, when the line is
exactly one JSON value with nothing after it. The kind of each field comes
from ``schema_of_variant``, which tells a JSON string from a number; reading a
field with ``try_variant_get(..., 'string')`` alone would turn numbers into
text and hide wrong types.

Kinds are read from the variant type name: a string, an integer without
fraction or exponent that fits a bigint, such an integer beyond the bigint
range (kept as a whole decimal of 19 or more digits), any other number, or
JSON null; a missing key has no type at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second element of the wrapper array; a line cannot end the array early
# without also supplying this exact string.
END_MARKER = "\u0001tillflow-eol"
_END_MARKER_JSON = "\\u0001tillflow-eol"

# JSON white space before the opening brace of an object (LF is never in a line).
_OBJECT_START = r"^[ \t\r]*\{"


def wrapped_json(line: Column) -> Column:
    """The line parsed inside ``[line, marker]``; null when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"' + _END_MARKER_JSON + '"]')))


def is_one_object(line: Column, wrapped: Column) -> Column:
    """True when the line is exactly one JSON object."""
    return (
        line.rlike(_OBJECT_START)
        & wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )


def plain_object(text: tuple[str, ...], ints: tuple[str, ...], money: tuple[str, ...]) -> str:
    """Pattern of a line that is one flat object of these fields, each of its own kind and written without escapes.

    Its numbers are short enough for a bigint, and for a double that is exact to the last digit.
    """
    kinds = [(text, r'"[^"\\\x00-\x1F]*+"'), (ints, r"-?+(?:0|[1-9][0-9]{0,17}+)")]
    if money:
        kinds.append((money, r"-?+(?:0|[1-9][0-9]{0,8}+)(?:\.[0-9]{1,6}+)?+"))
    field = "|".join(f'"(?:{"|".join(names)})" ?+: ?+{value}' for names, value in kinds)
    return rf"^\{{(?:(?:{field})(?:, ?+(?=\")|(?=\}})))++\}}\z"


# Fields are addressed inside the wrapper array directly (``$[0].name``), so
# the object is never copied out of the wrapper.
ROOT = "$[0]"


def field(obj: Column, name: str) -> Column:
    return F.variant_get(obj, f"{ROOT}.{name}", "variant")


def type_name(obj: Column, name: str) -> Column:
    """The variant type of a field: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``VOID`` (JSON null), ``BOOLEAN``, ``OBJECT<...>``, ``ARRAY<...>``,
    or null when the key is missing."""
    return F.schema_of_variant(field(obj, name))


# Variant type names by JSON kind. A JSON integer beyond the bigint range is
# kept as a whole decimal of 19 to 38 digits.
INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
INT_OVERFLOW_TYPES = tuple(f"DECIMAL({p},0)" for p in range(19, 39))
ABSENT_TYPES = ("VOID",)


def is_int(t: Column) -> Column:
    return t.isin(*INT_TYPES)


def is_int_overflow(t: Column, line: Column, name: str) -> Column:
    """An integer beyond the bigint range.

    The kind alone doesn't tell: integers of 39 digits and more are kept as doubles, and a long number may be
    written with a fraction of zero. So for these rare kinds, the digits themselves are looked at.
    """
    rare = t.isin("DOUBLE", *INT_OVERFLOW_TYPES)
    return F.when(rare, F.get_json_object(line, f"$.{name}").rlike(r"^-?\d+$")).otherwise(False)


def is_absent(t: Column) -> Column:
    """Missing key or JSON null."""
    return t.isNull() | t.isin(*ABSENT_TYPES)


def is_number(t: Column) -> Column:
    return t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT", *INT_TYPES)


def is_text(t: Column) -> Column:
    return t == "STRING"


def text_value(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"{ROOT}.{name}", "string")


def long_value(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"{ROOT}.{name}", "bigint")


def double_value(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"{ROOT}.{name}", "double")
