"""URL parsing and decoding expressions."""

from __future__ import annotations

import re

from seatledger.functions.sql import literal
from seatledger.functions.text import extract_or_null, matches

_ORIGIN_PATTERN = r"^https?://[^/?#]++"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def url_path(url: str) -> str:
    """Extract the raw path of an HTTP(S) URL without query or fragment; null for a bare domain or other input."""
    return extract_or_null(url, _ORIGIN_PATTERN + r"([^?#]*)")


def landing_path(url: str) -> str:
    """Like ``url_path``, but return '/' for a bare domain."""
    return f"IF({matches(url, _ORIGIN_PATTERN)}, coalesce({url_path(url)}, '/'), NULL)"


def extract_query_param(url: str, name: str) -> str:
    """Extract the first non-empty value of a query parameter without decoding it."""
    return extract_or_null(url, rf"[?&]{re.escape(name)}=([^&#]+)")


def decode_form_value(value: str) -> str:
    """URL-decode a form value once. Unescaped percent signs are preserved; invalid UTF-8 returns null."""
    escaped = f"regexp_replace({value}, '%(?![0-9A-Fa-f]{{2}})', '%25')"
    # The decoder emits U+FFFD for invalid bytes, so mask any already in the input to avoid false positives.
    masked = f"regexp_replace({escaped}, {literal('(?i)%EF%BF%BD|' + _REPLACEMENT_CHAR)}, '?')"
    return f"IF(contains(url_decode({masked}), {literal(_REPLACEMENT_CHAR)}), NULL, url_decode({escaped}))"
