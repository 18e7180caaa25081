"""Redaction of stage credentials from error messages."""

from __future__ import annotations

import re
from collections.abc import Mapping

_SECRET_WORDS = "password|passwd|pwd|secret|token|credential|(?:access|account|api|private)[._-]?key"
_SECRET_OPTION = re.compile(_SECRET_WORDS, re.IGNORECASE)
_SECRET_IN_URI = re.compile(
    rf"://[^/@\s:]*:([^/\s]+)@|(?:{_SECRET_WORDS})=([^&;\s]+)", re.IGNORECASE
)


def redact_secrets(message: str, options: Mapping[str, str]) -> str:
    """Redact from ``message`` any secrets found in ``options``, including those embedded in URIs."""
    secrets = {value for key, value in options.items() if _SECRET_OPTION.search(key)}
    secrets |= {
        part
        for value in options.values()
        for match in _SECRET_IN_URI.findall(value)
        for part in match
    }
    for secret in sorted(filter(None, secrets), key=len, reverse=True):
        message = message.replace(secret, "***")
    return message
