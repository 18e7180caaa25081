"""Tag validation and per-value type inference for a single tagged JSON document."""

from __future__ import annotations

import enum
import json
import re
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal
from typing import Any, NamedTuple

from docferry.strict_json import strict_decoder

# Sentinel path segment for array elements. It cannot collide with a field name.
ARRAY_ELEMENT = None

Path = tuple[str | None, ...]

_INTEGER = re.compile(r"[+-]?[0-9]+")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?")
_OBJECT_ID = re.compile(r"[0-9a-fA-F]{24}")
_BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
_TIME = re.compile(
    r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d(\.\d{1,6}0*)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?))?",
    re.ASCII,
)
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


class ValueKind(enum.IntEnum):
    """Value types as bit flags, so the types seen in one field can be combined into a bitmask."""

    (
        INT,
        LONG,
        DECIMAL,
        DOUBLE,
        BOOLEAN,
        STRING,
        DATE,
        INSTANT,
        BINARY,
        OBJECT,
        ARRAY,
    ) = (2**bit for bit in range(11))


class TypeRequirements(NamedTuple):
    """Requirements for a column type to store values losslessly.

    To merge requirements, take the bitwise OR of ``kinds`` and the maximum of each other field.

    Attributes:
        kinds: Bitmask of the values' ``ValueKind`` flags.
        whole_digits: Maximum number of digits before the decimal point, for numeric values.
        written_places, places: Maximum scale, as written and without trailing zeros, respectively.
        beyond_double: 1 if any value cannot be represented exactly as a double.
    """

    kinds: int = 0
    whole_digits: int = 0
    written_places: int = 0
    places: int = 0
    beyond_double: int = 0


_PLAIN_TYPE_REQUIREMENTS = {
    type(None): TypeRequirements(),
    bool: TypeRequirements(ValueKind.BOOLEAN),
    str: TypeRequirements(ValueKind.STRING),
    dict: TypeRequirements(ValueKind.OBJECT),
    list: TypeRequirements(ValueKind.ARRAY),
}


class Scalar(str):
    """The source text of a number or tagged value, without its tag."""

    kind: ValueKind


class InvalidTagError(Exception):
    """Raised when a tag's content is not a valid value of its type."""


def tagged_decoder() -> json.JSONDecoder:
    """Return a strict decoder that parses tags and plain numbers as ``Scalar`` and may raise ``InvalidTagError``."""

    def parse_int(text: str) -> Scalar:
        return _make_scalar(
            text,
            (
                ValueKind.INT
                if _fits_signed_int(text, 32)
                else ValueKind.LONG if _fits_signed_int(text, 64) else ValueKind.DECIMAL
            ),
        )

    def parse_float(text: str) -> Scalar:
        return _make_scalar(text, ValueKind.DOUBLE)

    return strict_decoder(
        object_hook=_unwrap_tag, parse_int=parse_int, parse_float=parse_float
    )


def iter_type_requirements(
    document: dict[str, Any],
) -> Iterator[tuple[Path, TypeRequirements]]:
    """Yield the path and type requirements of every value in a decoded document, including nested values."""
    queue: list[tuple[Path, Any]] = [((), document)]
    for path, value in queue:
        if isinstance(value, dict):
            queue += (((*path, name), child) for name, child in value.items())
        elif isinstance(value, list):
            queue += (((*path, ARRAY_ELEMENT), child) for child in value)
        yield path, (
            _get_type_requirements(value)
            if isinstance(value, Scalar)
            else _PLAIN_TYPE_REQUIREMENTS[type(value)]
        )


def _get_type_requirements(value: Scalar) -> TypeRequirements:
    if value.kind > ValueKind.DECIMAL:
        return TypeRequirements(value.kind)
    number = Decimal(value)
    _, digits, exponent = number.as_tuple()
    trailing_zeros = len(digits) - len(bytes(digits).rstrip(b"\0"))
    integer_digits, scale = (
        (max(len(digits) + exponent, 0), max(-exponent - trailing_zeros, 0))
        if number
        else (0, 0)
    )
    return TypeRequirements(
        value.kind,
        integer_digits,
        max(-exponent, 0),
        scale,
        int(Decimal(float(value)) != number),
    )


def _make_scalar(text: str, kind: ValueKind) -> Scalar:
    value = Scalar(text)
    value.kind = kind
    return value


def _fits_signed_int(text: str, bits: int) -> bool:
    return (
        len(text) < 100
        and bool(_INTEGER.fullmatch(text))
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    )


def _unwrap_tag(fields: dict[str, Any]) -> Any:
    if len(fields) != 1:
        return fields
    ((tag, content),) = fields.items()
    text = content if type(content) is str else ""
    match tag:
        case "$oid":
            kind = _OBJECT_ID.fullmatch(text) and ValueKind.STRING
        case "$numberInt":
            kind = _fits_signed_int(text, 32) and ValueKind.INT
        case "$numberLong":
            kind = _fits_signed_int(text, 64) and ValueKind.LONG
        case "$numberDecimal":
            kind = _NUMBER.fullmatch(text) and ValueKind.DECIMAL
        case "$numberDouble":
            kind = (text in _NOT_FINITE or _NUMBER.fullmatch(text)) and ValueKind.DOUBLE
        case "$binary":
            text = content.get("base64") if isinstance(content, dict) else None
            kind = type(text) is str and _BASE64.fullmatch(text) and ValueKind.BINARY
        case "$date" if isinstance(content, Scalar):
            text = content
            kind = (
                content.kind <= ValueKind.LONG
                and _fits_signed_int(f"{content}000", 64)
                and ValueKind.INSTANT
            )
        case "$date":
            kind = _infer_temporal_kind(text)
        case _:
            return fields
    if not kind:
        raise InvalidTagError(tag)
    return _make_scalar(text, kind)


def _infer_temporal_kind(text: str) -> ValueKind | None:
    if not _TIME.fullmatch(text):
        return None
    try:
        datetime.fromisoformat(text)
    except ValueError:
        return None
    return ValueKind.INSTANT if "T" in text else ValueKind.DATE
