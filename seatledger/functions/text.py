"""String cleaning and parsing into typed values. Unparseable values become null."""

from __future__ import annotations

from seatledger.functions.sql import literal

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,2})?\s*\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?\z"
)


def matches(text: str, pattern: str) -> str:
    return f"({text} RLIKE {literal(pattern)})"


def extract_or_null(text: str, pattern: str) -> str:
    """Extract the first capture group, returning null instead of Spark's empty string if nothing is captured."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def strip(text: str) -> str:
    """Remove all leading and trailing whitespace; ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def as_text(text: str) -> str:
    return text


def as_lower(text: str) -> str:
    return f"lower({text})"


def as_integer(text: str) -> str:
    return f"try_cast({text} AS BIGINT)"


def as_dollars(cents: str) -> str:
    return f"({as_integer(cents)} / 100)"


def as_number(text: str) -> str:
    return _cast_if_matches(text, _NUMBER_PATTERN, "DOUBLE")


def as_boolean(text: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_date(text: str) -> str:
    return _cast_if_matches(text, _ISO_DATE_PATTERN, "DATE")


def as_instant(text: str) -> str:
    """Parse an ISO-8601 timestamp, truncating fractional seconds to microseconds."""
    return _cast_if_matches(text, _ISO_TIMESTAMP_PATTERN, "TIMESTAMP")


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    # A plain cast is too lenient: it parses 'NaN' as a number, '2026' as a date and '9:30' as a time today.
    return f"IF({matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"
