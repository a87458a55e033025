"""Split CSV text into numbered records and cells on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.functions.text import strip
from seatledger.operators.relational import aggregate
from seatledger.runtime import materialize

# Quoting starts only at the start of a cell. Inside quotes, commas and line breaks are literal and "" escapes a quote.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_QUOTED_CELL_PATTERN = rf'^"({_QUOTED_TEXT_PATTERN})"?'

# Prepend an opening quote to parse a chunk that starts inside a quoted cell.
_QUOTE_PREFIXED_CHUNK = """concat('"', chunk)"""


def split_records(text: str) -> str:
    """Return a SQL expression that splits CSV text into an array of records, skipping empty lines."""
    return f"regexp_extract_all({text}, {literal(_RECORD_PATTERN)}, 0)"


def split_cells(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), {literal(f',({_CELL_PATTERN})')}, 1)"


def unquote_cell(cell: str) -> str:
    """Return a SQL expression that unquotes a cell and strips surrounding whitespace."""
    unquoted = f"""replace(regexp_replace({cell}, {literal(_QUOTED_CELL_PATTERN)}, '$1'), '""', '"')"""
    return strip(f"""IF(startswith({cell}, '"'), {unquoted}, {cell})""")


def split_records_chunked(
    files: DataFrame, key: Sequence[str], text: str, chunk_chars: int
) -> DataFrame:
    """Split files like ``split_records``, but across tasks. Returns the key, zero-based ``record_no`` and ``record``.

    Each chunk ends at the first line break after ``chunk_chars`` characters. That break either ends a record or is
    inside quotes, depending on the preceding text. Each chunk is therefore parsed under both assumptions, and a
    prefix scan over the results determines its actual quote state and first record number. Records that span
    several chunks are reassembled from their fragments. Duplicate file rows are deduplicated.
    """
    chunk_pattern = literal(rf"(?s).{{1,{chunk_chars}}}+[^\r\n]*+[\r\n]?")
    chunks = files.selectExpr(
        *key,
        f"posexplode(regexp_extract_all({text}, {chunk_pattern}, 0)) AS (chunk_no, chunk)",
    )
    parsed = _with_parse_state(
        _with_parse_state(chunks.distinct(), "chunk", "from_outside"),
        _QUOTE_PREFIXED_CHUNK,
        "from_inside",
    )
    parsed = materialize(parsed, "csv_chunks")

    with_state = parsed.select(*key, "chunk_no", "chunk").join(
        _propagate_chunk_state(parsed, key), [*key, "chunk_no"]
    )
    records_expr = split_records(f"IF(inside, {_QUOTE_PREFIXED_CHUNK}, chunk)")
    fragments = with_state.selectExpr(
        "* EXCEPT (chunk)", f"posexplode({records_expr}) AS (number, piece)"
    ).selectExpr(
        *key,
        "begun_before + number - int(inside) AS record_no",
        "struct(chunk_no, IF(inside AND number = 0, substr(piece, 2), piece) AS text) AS piece",
    )
    return aggregate(
        fragments,
        [*key, "record_no"],
        "array_join(sort_array(collect_list(piece)).text, '') AS record",
    )


def _with_parse_state(chunks: DataFrame, text: str, name: str) -> DataFrame:
    """Add a struct with the number of ``records`` and whether the text ``ends_inside`` quotes, using a sentinel line."""
    records_with_sentinel = split_records(rf"concat({text}, '\nend')")
    ends_in_quotes = "element_at(probed, -1) != 'end'"
    state_expr = f"struct({ends_in_quotes} AS ends_inside, size(probed) - IF({ends_in_quotes}, 0, 1) AS records) AS {name}"
    return chunks.selectExpr("*", f"{records_with_sentinel} AS probed").selectExpr(
        "* EXCEPT (probed)", state_expr
    )


def _propagate_chunk_state(chunks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute whether each chunk starts ``inside`` quotes and its record offset, ``begun_before``, without its text.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. The state at any chunk is
    therefore the value from the last reset, inverted once for each toggle since then.
    """
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY chunk_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_reset = "from_outside.ends_inside = from_inside.ends_inside"
    last_reset = f"last(IF({is_reset}, int(from_inside.ends_inside) - flips, NULL), true) {window}"
    records_started = "IF(inside, from_inside.records - 1, from_outside.records)"
    return (
        chunks.selectExpr(
            "* EXCEPT (chunk)",
            f"count_if(from_outside.ends_inside AND NOT {is_reset}) {window} AS flips",
        )
        .selectExpr("*", f"(coalesce({last_reset}, 0) + flips) % 2 = 1 AS inside")
        .selectExpr(
            *key,
            "chunk_no",
            "inside",
            f"coalesce(sum({records_started}) {window}, 0) AS begun_before",
        )
    )
