"""Strict JSON parsing according to RFC 8259."""

from __future__ import annotations

import json
from typing import Any


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("Not a JSON value", constant, 0)


def strict_decoder(**hooks: Any) -> json.JSONDecoder:
    """Return a decoder that rejects NaN and Infinity, which Python accepts by default."""
    return json.JSONDecoder(parse_constant=_reject_constant, **hooks)


class LineNumberedObject(dict):
    """A JSON object that records the source ``line`` on which it starts."""

    line: int


def line_tracking_decoder() -> json.JSONDecoder:
    """Return a strict decoder that parses objects as ``LineNumberedObject``, for user-facing error messages."""

    def parse_object(
        text_and_start: tuple[str, int], *args: Any
    ) -> tuple[LineNumberedObject, int]:
        text, start = text_and_start
        entries, end = json.decoder.JSONObject(text_and_start, *args)
        obj = LineNumberedObject(entries)
        obj.line = text.count("\n", 0, start) + 1
        return obj, end

    decoder = strict_decoder()
    decoder.parse_object = parse_object
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    return decoder


def decode_or_none(text: str | None, decoder: json.JSONDecoder | None = None) -> Any:
    """Parse JSON text, returning None if it is missing, too deeply nested or not exactly one JSON value."""
    try:
        return decode_any_size(text, decoder or strict_decoder())
    except RecursionError:
        return None


def decode_any_size(text: str | None, decoder: json.JSONDecoder) -> Any:
    """Parse like ``decode_or_none``, but propagate ``RecursionError``, since deeply nested JSON may still be valid.

    Python refuses to parse integers with thousands of digits. These become floats, as integers over 64 bits
    do in Spark.
    """
    if text is None:
        return None
    try:
        return decoder.decode(text)
    except json.JSONDecodeError:
        return None
    except ValueError:
        return decode_any_size(text, strict_decoder(parse_int=_parse_int_or_float))


def _parse_int_or_float(digits: str) -> int | float:
    return int(digits) if len(digits) <= 20 else float(digits)
