"""Strict parsers for raw string columns. Each returns null for malformed input.

Spark's casts are more lenient than the source formats (they accept `5d` as a number and
`2026-2` as a timestamp), so a regex validates the input and the cast only converts it.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?"
)
NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"

# Accepted boolean strings, matched ignoring ASCII case.
TRUE_VALUES = ("true", "1", "yes")
FALSE_VALUES = ("false", "0", "no")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_time(text: Column) -> Column:
    """Parse a valid date with an optional time of day as `timestamp_ntz`."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def read_number(text: Column) -> Column:
    """Parse a double with an optional sign, decimal point and exponent. Surrounding spaces are allowed."""
    return F.when(is_full_match(text, NUMBER_PATTERN), text.try_cast("double"))


def read_whole(text: Column) -> Column:
    """Parse a number and truncate it to a bigint, without a double's precision loss. Return null on overflow."""
    magnitude = F.abs(read_number(text))
    return (
        F.when(is_full_match(text, r"\d{1,18}"), text.try_cast("bigint"))
        .when(magnitude < 1, F.lit(0))
        .when(magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("bigint"))
    )


def read_flag(text: Column) -> Column:
    """Parse one of `TRUE_VALUES` or `FALSE_VALUES` as a boolean."""

    def is_one_of(values: tuple[str, ...]) -> Column:
        return is_full_match(text, f"(?i:{'|'.join(values)})")

    return F.when(is_one_of(TRUE_VALUES), True).when(is_one_of(FALSE_VALUES), False)


def map_from_dict(text: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up the string in a small, static mapping, returning null for missing keys."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), text
    )


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
