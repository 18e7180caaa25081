"""Strict parsing of strings into typed values. Invalid input returns null and never raises an error.

Spark's casts are lenient: they accept ``4.5d``, ``NaN``, padding and a lowercase ``t``. Each string
is therefore validated against the exact format before Spark converts it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

_INTEGER_REGEX = "[+-]?[0-9]+"
_NUMBER_REGEX = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# A datetime pattern token is a quoted literal, a run of the same letter, or any other single character.
_PATTERN_TOKEN_REGEX = re.compile(r"'(?:[^']|'')*'|([A-Za-z])\1*|.", re.DOTALL)
_ZONE_LETTERS = "OVXZxz"
_REGEX_BY_TOKEN = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "XXX": "(?:Z|[+-][0-9]{2}:[0-9]{2})",
    "[": "(?:",
    "]": ")?",
}


def is_full_match(text: Column, regex: str) -> Column:
    """Return whether the regex matches the entire string. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{regex})\z")


def parse_boolean(
    text: Column, true_markers: Sequence[str], false_markers: Sequence[str]
) -> Column:
    return F.when(text.isin(*true_markers), True).when(text.isin(*false_markers), False)


def parse_integer(text: Column, integer_type: DataType) -> Column:
    return F.when(is_full_match(text, _INTEGER_REGEX), text.try_cast(integer_type))


def parse_double(text: Column) -> Column:
    """Parse a finite double."""
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, _NUMBER_REGEX) & (F.abs(number) < float("inf")), number
    )


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal, rounding half up to the type's scale. Return null on overflow."""
    # Check the magnitude as a double first to avoid exact arithmetic on exponents like 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        is_full_match(text, _NUMBER_REGEX),
        F.when(
            magnitude < 10.0 ** -(decimal_type.scale + 1), F.lit(0).cast(decimal_type)
        ).when(magnitude < 1e39, text.try_cast(decimal_type)),
    )


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a valid calendar date using a ``java.time`` pattern."""
    tokens = _parts(pattern)
    return F.when(_matches_pattern(text, tokens), F.try_to_date(text, "".join(tokens)))


def parse_time(text: Column, pattern: str) -> Column:
    """Parse a time of day using a ``java.time`` pattern into an ``HH:mm:ss`` string plus any fractional seconds."""
    tokens = _parts(pattern)
    timestamp = F.try_to_timestamp(text, F.lit("".join(tokens)))
    return F.when(
        _matches_pattern(text, tokens),
        F.substring_index(timestamp.cast("string"), " ", -1),
    )


def parse_timestamp(text: Column, pattern: str, time_zone: str = "UTC") -> Column:
    """Parse a timestamp using a ``java.time`` pattern. ``time_zone`` applies if the pattern has no zone."""
    tokens = _parts(pattern)
    if any(token[0] in _ZONE_LETTERS for token in tokens):
        timestamp = F.try_to_timestamp(text, F.lit("".join(tokens)))
    else:
        timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(f"|{time_zone}")), F.lit("".join(tokens) + "|VV")
        )
    return F.when(_matches_pattern(text, tokens), timestamp)


def _parts(pattern: str) -> list[str]:
    """Tokenize a pattern, replacing the year letter ``u``, which Spark rejects, with its Spark equivalent ``y``."""
    tokens = [match.group() for match in _PATTERN_TOKEN_REGEX.finditer(pattern)]
    return ["y" * len(token) if token[0] == "u" else token for token in tokens]


def _matches_pattern(text: Column, tokens: Sequence[str]) -> Column:
    return is_full_match(text, "".join(map(_token_to_regex, tokens)))


def _token_to_regex(part: str) -> str:
    letter, width = part[0], len(part)
    if part in _REGEX_BY_TOKEN:
        return _REGEX_BY_TOKEN[part]
    if letter == "'":
        return re.escape(part[1:-1].replace("''", "'") or "'")
    if letter == "S" or (letter in "MdHhms" and width == 2):
        return f"[0-9]{{{width}}}"
    return ".+?" if letter.isascii() and letter.isalpha() else re.escape(part)
