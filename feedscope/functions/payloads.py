"""Strict JSON payload checks and typed post fields, all inside the JVM.

``try_parse_json`` enforces RFC 8259 for the first JSON value of a text (double
quotes only, no NaN, no duplicate keys, no raw control characters) but ignores
anything after that value. Two wrapped parses close that gap: ``[`` + text +
``]`` only succeeds when nothing or ``]``/``,`` follows the value, and
``{"k":`` + text + ``}`` only when nothing or ``}``/``,`` follows it. Both can
succeed only when the text is exactly one value with surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT = "object"
NON_OBJECT = "non_object"
MALFORMED = "malformed"
EMPTY = "empty"

JSON_SPACE = " \t\n\r"

# ISO-8601 date and time with a "Z" or +hh:mm / -hh:mm offset.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
# Epoch milliseconds written as digits; 15 digits cover every year up to 9999.
EPOCH_MILLIS_PATTERN = r"^\d{1,15}$"


def payload_text(value: Column) -> Column:
    """Binary payload as text; invalid UTF-8 stays as is for validation."""
    return value.cast("string")


def decoded_text(value: Column) -> Column:
    """Binary payload decoded as UTF-8 with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_wrapped(text: Column) -> tuple[Column, Column]:
    """``(parses as an array element, variant of {"k": text})``: the two parses behind ``classify``."""
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return as_array.isNotNull(), as_field


def class_of(text: Column, array_ok: Column, variant: Column) -> Column:
    """The payload class from the text and its two wrapped parses."""
    valid = F.is_valid_utf8(text) & array_ok & variant.isNotNull()
    first = F.substring(F.ltrim(text, F.lit(JSON_SPACE)), 1, 1)
    return (F.when(text.isNull(), F.lit(EMPTY))
            .when(~valid, F.lit(MALFORMED))
            .when(first == "{", F.lit(OBJECT))
            .otherwise(F.lit(NON_OBJECT)))


def classify(text: Column) -> tuple[Column, Column]:
    """Return ``(payload_class, variant)`` for a payload text column.

    The variant holds ``{"k": payload}`` so fields are read at ``$.k.<name>``.
    """
    array_ok, as_field = parse_wrapped(text)
    return class_of(text, array_ok, as_field), as_field


def field_text(variant: Column, name: str) -> Column:
    """A top-level field as text: strings as is, other values as compact JSON, JSON null as null."""
    return F.try_variant_get(variant, f"$.k.{name}", "string")


def id_number(id_text: Column) -> Column:
    """The id as a 64-bit integer when it is only ASCII digits and fits."""
    return F.when(id_text.rlike(r"^[0-9]+$"), id_text.try_cast("long"))


def parse_instant(text: Column) -> Column:
    """ISO-8601 instant with an offset, or epoch milliseconds as digits; otherwise null."""
    iso = F.when(text.rlike(INSTANT_PATTERN), F.try_to_timestamp(text))
    millis = F.when(text.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.try_cast("long")))
    return F.coalesce(iso, millis)
