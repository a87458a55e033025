"""Longest-prefix matching against wildcard patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.operators.ranking import first_per_key
from seatledger.operators.relational import aggregate, join_skewed

_ANCHOR_LENGTHS = "array(0, 1, 2, 4, 8, 12, 16, 20, 24, 32)"
_MAX_FILTER_TOKEN_LENGTH = 32
_NON_WILDCARD_PUNCTUATION = r"[\p{Punct}&&[^%_]]"


def with_longest_prefix(
    df: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str, label_col: str
) -> DataFrame:
    """Add the longest pattern matching the start of ``text_col``, and its label. Ties are broken by lowest label.

    As in SQL ``LIKE``, ``%`` matches any sequence of characters and ``_`` any single one. Each distinct text is
    tested only against patterns whose literal prefix it shares and whose longest subsequent literal it contains.
    This allows an equi-join, even for patterns that share a prefix or start with a wildcard.
    """
    candidates = find_candidate_pairs(
        df.select(text_col).distinct(),
        text_col,
        patterns.select(pattern_col, label_col),
        pattern_col,
    )
    escaped = f"regexp_replace({pattern_col}, {literal(_NON_WILDCARD_PUNCTUATION)}, r'\\\\$0')"
    matches = candidates.filter(
        f"{text_col} RLIKE concat('(?s)^', replace(replace({escaped}, '_', '.'), '%', '.*'))"
    )
    return join_skewed(
        df,
        first_per_key(
            matches,
            [text_col],
            f"length({pattern_col}) DESC, {label_col}, {pattern_col}",
        ),
        text_col,
    )


def find_candidate_pairs(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join texts to patterns on two blocking keys: a literal prefix (``_anchor``) and a substring (``_clue``)."""
    segments = f"split({pattern_col}, '[%_]')"
    tail_segments = f"transform(slice({segments}, 2, length({pattern_col})), run -> (length(run) AS size, run AS run))"
    keyed_patterns = patterns.dropna(subset=[pattern_col]).selectExpr(
        "*",
        f"left({pattern_col}, array_max(filter({_ANCHOR_LENGTHS}, n -> n <= length({segments}[0])))) AS _anchor",
        f"coalesce(right(array_max({tail_segments}).run, {_MAX_FILTER_TOKEN_LENGTH}), '') AS _clue",
    )
    token_lengths = aggregate(
        keyed_patterns, ["_anchor"], "collect_set(length(_clue)) AS _sizes"
    )
    anchors = f"explode(array_distinct(transform({_ANCHOR_LENGTHS}, n -> left({text_col}, n)))) AS _anchor"
    ngrams = f"transform(sequence(1, IF(n = 0, 1, length({text_col}) + 1)), start -> substring({text_col}, start, n))"
    keyed_texts = join_skewed(
        texts.selectExpr(text_col, anchors), token_lengths, "_anchor", "inner"
    ).selectExpr(
        text_col,
        "_anchor",
        f"explode(array_distinct(flatten(transform(_sizes, n -> {ngrams})))) AS _clue",
    )
    return keyed_texts.join(keyed_patterns, ["_anchor", "_clue"]).drop(
        "_anchor", "_clue"
    )
