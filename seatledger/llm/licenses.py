"""Detect the licences declared in documents using only built-in Spark functions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr

from seatledger.functions.sql import is_in, literal
from seatledger.llm.license_templates import LicenseTemplate, load_default_templates
from seatledger.operators.relational import create_local_table

# Regex replacements applied to lower-cased text, in order: strip dated copyright statements, which differ in every
# copy of a licence; replace non-alphanumeric characters with a space; canonicalise equivalent wordings; and replace
# the start of a negated notice so that it does not match.
_NORMALISATION_RULES = (
    (
        r"(?m)^[^\p{L}\p{N}\n©]{0,8}(?:copyright|c\)|©)[ (c)©]{0,8}\d{4}.*?(?=all rights reserved|\. |$)",
        "",
    ),
    (r"[^\p{L}\p{N}]+", " "),
    (r"\blicenc(?=e[ds]?\b)", "licens"),
    (r"\b(?:released|distributed|published|available)(?= under\b)", "licensed"),
    (
        r"(?:\bnot|\bnever|\bno longer|n t) (?:be |been )?licensed under \S+ \S+",
        "unlicensed",
    ),
)
# Words that normalisation can introduce, so they may be absent from the raw text of a match.
_REWRITTEN_WORDS = {"license", "licensed", "licenses", "unlicensed"}
_ANCHORS_PER_TEMPLATE = 8
# A passage is encoded as template index * stride + end position. An end position of 0 means the whole text.
_TEMPLATE_STRIDE = 1 << 32


class _PreparedTemplate(NamedTuple):
    """A template's distinct bigrams, its ``length`` in bigrams, and the position of each of its anchors."""

    license: str
    bigrams: list[str]
    length: int
    anchors: dict[str, int]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Match each normalised text against licence templates using the Dice coefficient of their word bigram sets.

    A licence may be a whole file, a header or part of a sentence. Each template is split into eight segments with one
    anchor bigram each. Wherever an anchor occurs, the template is compared with the aligned span of the same length
    and with the whole text. Dice can reach ``t`` only if the smaller set is at least ``t / (2 - t)`` times the size of
    the larger, so candidates are pruned by size before computing intersections. A keyword prefilter skips texts that
    cannot match. No shuffle is required.

    Related licences differ by a word or two, so several may reach the threshold at the same position. Matches are
    ranked by a score of matched minus missing template bigrams, in which shared bigrams cancel out. If two licences
    tie, as happens for a version with no template, neither is reported.

    Adds or replaces these columns: ``licenses``, each detected licence with the ``dice`` of its best match, ordered by
    descending score and then by name; and ``license`` and ``dice`` from the first entry, or nulls. Null, empty and
    one-word texts never match, and long texts are not truncated. Rows are processed independently, so duplicates are
    preserved and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepared_templates = _prepare_templates(
        documents.sparkSession,
        load_default_templates() if templates is None else templates,
    )
    if not prepared_templates:
        raise ValueError("there is no template of two words or more")
    text_expr = f"CAST(`{text_column}` AS STRING)"
    min_size_ratio = threshold / (2 - threshold) - 1e-9

    matches_expr = _let(
        "pairs",
        _extract_bigrams(text_expr),
        _find_matching_passages(prepared_templates, threshold, min_size_ratio),
    )
    licenses = expr(
        f"if({_may_match(text_expr, prepared_templates, min_size_ratio)}, {_let('hits', matches_expr, _select_best_matches())}, array())"
    )
    # Use a generator so the optimizer does not inline the expression into the columns below or downstream filters.
    scanned_df = documents.drop("licenses", "license", "dice").select(
        "*", explode(array(licenses)).alias("licenses")
    )
    return scanned_df.selectExpr(
        "*", "get(licenses, 0).license AS license", "get(licenses, 0).dice AS dice"
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[_PreparedTemplate]:
    """Extract template bigrams with the same SQL expressions used for documents, and select their anchors."""
    bigrams_df = create_local_table(
        spark, templates, "license string, text string"
    ).selectExpr("license", _extract_bigrams("text"))
    return [
        _PreparedTemplate(
            name, sorted(set(bigrams)), len(bigrams), _select_anchors(bigrams)
        )
        for name, bigrams in bigrams_df.collect()
        if bigrams
    ]


def _select_anchors(bigrams: list[str]) -> dict[str, int]:
    """From each segment, select the bigram that is rarest in the template, breaking ties by longest, then earliest."""
    counts = Counter(bigrams)
    segments = defaultdict(list)
    for position, bigram in enumerate(bigrams):
        segments[position * _ANCHORS_PER_TEMPLATE // len(bigrams)].append(
            (counts[bigram], -len(bigram), position)
        )
    return {bigrams[position]: position for *_, position in map(min, segments.values())}


def _find_matching_passages(
    templates: Sequence[_PreparedTemplate], threshold: float, min_size_ratio: float
) -> str:
    """Build SQL for the passages that reach the threshold. Expects the text's ordered bigrams bound to ``pairs``."""
    template_structs = ", ".join(
        f"named_struct('license', {literal(template.license)}, 'length', {template.length}, 'bigrams', {_array_literal(template.bigrams)})"
        for template in templates
    )
    end = f"int(passage % {_TEMPLATE_STRIDE})"
    span = f"named_struct('first', greatest({end} - t.length, 0), 'last', least(nullif({end}, 0), size(pairs)))"
    match_struct = """named_struct('rank', size(t.bigrams) - 2 * shared, 'license', t.license,
        'minus_dice', -2D * shared / (size(own) + size(t.bigrams)), 'first', s.first, 'last', s.last)"""
    scored_match = _let("shared", "size(array_intersect(own, t.bigrams))", match_struct)
    sizes = "size(own), size(t.bigrams)"
    ratio_filtered = f"IF(least({sizes}) >= {literal(min_size_ratio)} * greatest({sizes}), {scored_match}, NULL)"
    span_bigrams = f"IF({end} = 0, whole, array_distinct(slice(pairs, s.first + 1, s.last - s.first)))"
    span_match = _let("s", span, _let("own", span_bigrams, ratio_filtered))
    length_filtered = f"IF(size(whole) >= {literal(min_size_ratio)} * size(t.bigrams), {span_match}, NULL)"
    candidate_match = _let(
        "t",
        f"array({template_structs})[int(passage DIV {_TEMPLATE_STRIDE})]",
        length_filtered,
    )
    scored_candidates = _let(
        "whole",
        "array_distinct(pairs)",
        f"transform({_find_candidate_passages(templates)}, passage -> {candidate_match})",
    )
    return f"filter({scored_candidates}, hit -> -hit.minus_dice >= {literal(float(threshold))})"


def _find_candidate_passages(templates: Sequence[_PreparedTemplate]) -> str:
    """Build SQL that generates encoded candidate passages from the anchors found in ``pairs``."""
    end_offsets = defaultdict(list)
    for template_idx, template in enumerate(templates):
        for anchor, position in template.anchors.items():
            end_offsets[anchor].append(
                f"{template_idx * _TEMPLATE_STRIDE + template.length - position}L"
            )
    map_entries = ", ".join(
        f"{literal(anchor)}, array({', '.join(offsets)})"
        for anchor, offsets in end_offsets.items()
    )
    anchor_positions = f"array_compact(transform(pairs, (pair, i) -> IF({is_in('pair', end_offsets)}, i, NULL)))"
    aligned_passages = f"flatten(transform({anchor_positions}, i -> transform(map({map_entries})[pairs[i]], ahead -> ahead + i)))"
    return _let(
        "near",
        aligned_passages,
        f"array_union(near, transform(near, code -> code - code % {_TEMPLATE_STRIDE}))",
    )


def _select_best_matches() -> str:
    """Build SQL that keeps each licence's best match in ``hits``, unless another licence ties or beats it at its midpoint."""
    best_per_license = "transform(array_distinct(ranked.license), name -> ranked[int(array_position(ranked.license, name)) - 1])"
    conflict_condition = """other.license != best.license AND other.rank <= best.rank
        AND (best.first + best.last) / 2 BETWEEN other.first AND other.last"""
    unambiguous_matches = f"filter({_let('ranked', 'sort_array(hits)', best_per_license)}, best -> NOT exists(hits, other -> {conflict_condition}))"
    return f"transform({unambiguous_matches}, hit -> named_struct('license', hit.license, 'dice', -hit.minus_dice))"


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _array_literal(bigrams: Iterable[str]) -> str:
    """Build a SQL array from one literal that the optimizer splits, as thousands of literals are slow to analyse."""
    return f"split({literal(','.join(bigrams))}, ',')"


def _extract_bigrams(text_expr: str) -> str:
    normalised = f"lower({text_expr})"
    for pattern, replacement in _NORMALISATION_RULES:
        normalised = (
            f"regexp_replace({normalised}, {literal(pattern)}, {literal(replacement)})"
        )
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    return _let("words", f"split(trim({normalised}), ' ')", bigrams_expr)


def _may_match(
    text_expr: str, templates: Sequence[_PreparedTemplate], min_size_ratio: float
) -> str:
    """Build a cheap SQL keyword prefilter with no false negatives.

    A match needs an anchor and at least ``min_size_ratio`` of the template's bigrams. Keywords are chosen greedily from
    anchors, long words first, until no anchors or too few bigrams are left uncovered, so every match contains a keyword.
    """
    keywords: set[str] = set()

    def get_uncovered(bigrams: Iterable[str]) -> list[list[str]]:
        return [pair for pair in map(str.split, bigrams) if keywords.isdisjoint(pair)]

    for template in sorted(templates, key=lambda t: t.length):
        while (anchors := get_uncovered(template.anchors)) and len(
            get_uncovered(template.bigrams)
        ) >= min_size_ratio * len(template.bigrams):
            candidates = {
                word for pair in anchors for word in pair if word.isascii()
            } - _REWRITTEN_WORDS
            if not candidates:
                return f"{text_expr} IS NOT NULL"
            keywords.add(
                max(
                    candidates,
                    key=lambda word: (
                        len(word) > 3 or not word.isalpha(),
                        len(word),
                        word,
                    ),
                )
            )
    return f"exists(split(lower({text_expr}), '[^a-z0-9]+'), word -> {is_in('word', sorted(keywords))})"
