"""Type-safe parsing of JSON payload fields.

Payload schemas declare scalar fields as variants. Each ``as_*`` function parses one such field and
returns null on a type mismatch, so an invalid field does not affect the rest of the record. Declaring
the types directly is unsafe: ``from_json`` parses the string "41,90" as the number 4190.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.numbers import MONEY

# Wide enough to validate and sum input values before they are rounded to the target column type.
UNROUNDED = DecimalType(37, 18)

DECIMAL_PATTERN = r"\A-?(\d+\.?\d*|\.\d+)\z"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_EXTENDED_TIME_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?"
_BASIC_TIME_PATTERN = r"\d{8}T\d{4}(?:\d\d(?:[.,]\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def is_missing(field: Column) -> Column:
    """Check whether the field is absent or JSON null."""
    return isnull(field) | is_variant_null(field)


def is_number(field: Column) -> Column:
    """Check whether the field is a JSON number."""
    variant_type = schema_of_variant(field)
    return variant_type.startswith("DECIMAL") | variant_type.isin("BIGINT", "DOUBLE")


def _is_integer(field: Column) -> Column:
    variant_type = schema_of_variant(field)
    return (variant_type == "BIGINT") | variant_type.endswith(",0)")


def _is_string(field: Column) -> Column:
    return schema_of_variant(field) == "STRING"


def as_text(field: Column) -> Column:
    """Parse a JSON string."""
    return when(_is_string(field), field.try_cast("string"))


def as_boolean(field: Column) -> Column:
    """Parse a JSON boolean."""
    return when(schema_of_variant(field) == "BOOLEAN", field.try_cast("boolean"))


def as_code(field: Column) -> Column:
    """Parse an ID or code as a string, since feeds may send the same value as 7 or "7"."""
    return when(_is_integer(field) | _is_string(field), field.try_cast("string"))


def as_amount(field: Column, result_type: DecimalType = MONEY) -> Column:
    """Parse a JSON number, rounding half-up to ``result_type``. Return null on overflow."""
    return when(is_number(field), field.try_cast(result_type))


def as_int(field: Column) -> Column:
    """Parse a JSON integer. Return null if it overflows an int."""
    return when(_is_integer(field), field.try_cast("int"))


def as_lenient_amount(field: Column, result_type: DecimalType = UNROUNDED) -> Column:
    """Like ``as_amount``, but also accept plain decimal strings such as "-12.5"."""
    return when(
        is_number(field) | as_text(field).rlike(DECIMAL_PATTERN),
        field.try_cast(result_type),
    )


def as_date(field: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    text = as_text(field)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def as_timestamp(field: Column) -> Column:
    """Parse a valid ISO 8601 timestamp in extended or basic format.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    text = field.try_cast("string")
    extended = regexp_replace(
        text, r"\A(\d{4})-?(\d\d)-?(\d\d).(\d\d):?(\d\d):?", "$1-$2-$3T$4:$5:"
    )
    # The cast only accepts an offset after the seconds, so add them if they are missing.
    with_seconds = regexp_replace(
        replace(extended, lit(","), lit(".")), r":(?!\d)", ":00"
    )
    with_offset = regexp_replace(with_seconds, r"T[\d:.]+\z", "$0Z")
    return when(
        text.rlike(
            rf"\A(?:{_EXTENDED_TIME_PATTERN}|{_BASIC_TIME_PATTERN}){_OFFSET_PATTERN}?\z"
        ),
        with_offset.try_cast("timestamp"),
    )


def oversized_amounts(payload: Column, fields: Sequence[str]) -> Column:
    """Return the values of ``fields``, at any depth, that overflow ``MONEY``, formatted as 'field: number'."""
    matches = regexp_extract_all(
        payload, lit(rf'"(?:{"|".join(fields)})"\s*:\s*-?\d[\d.eE+-]*'), 0
    )
    overflowing = F.filter(
        matches, lambda pair: substring_index(pair, ":", -1).try_cast(MONEY).isNull()
    )
    formatted = transform(
        overflowing, lambda pair: regexp_replace(pair, r'"(\w+)"\s*:\s*', "$1: ")
    )
    return when(payload.rlike(r":\s*-?(?:\d{10}|[\d.]++[eE])"), formatted).otherwise(
        array()
    )


def map_objects(entries: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(entry, index)`` to each object in an array and drop nulls. A null array yields an empty one."""
    mapped = transform(
        entries, lambda entry, index: when(entry.isNotNull(), func(entry, index))
    )
    return coalesce(F.filter(mapped, isnotnull), array())
