"""Word- and document-level language identification, with support for code-switched text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from seatledger.functions.sql import literal
from seatledger.llm import crf
from seatledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    build_record_lists,
    row_sums,
    mark_run_starts,
)
from seatledger.llm.tasks import SLICE_BYTES, with_text_columns, wrap_rows
from seatledger.llm.words import TokenizedTexts, split_on_whitespace
from seatledger.operators.ranking import top_n_per_key
from seatledger.operators.relational import create_local_table

UNDETERMINED = "und"

_FEATURE_BITS = 18
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
# Minimum occurrences in a language's training sample for a word to be included in its lexicon.
_MIN_LEXICON_COUNT = 3
# Maximum words per monolingual run, and words per training sequence spliced from those runs.
_LONGEST_RUN, _SEQUENCE_WORDS = 30, 48
# Matches partial words at either end of an excerpt, or just the edge characters in scripts without spaces.
_TRUNCATED_WORD_PATTERN = r"(?s)^(\S{0,30}\s|.)|(\s\S{0,30}|.)\z"
_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, length: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A word-level conditional random field for language identification.

    ``weights`` has a row per language and a column per training feature, plus a final zero column for unseen features.
    ``columns`` maps each feature hash to its column, and ``familiar`` marks the informative features seen in training.
    """

    languages: list[str]
    lexicons: list[pa.StringArray]
    weights: np.ndarray
    transitions: np.ndarray
    columns: np.ndarray
    familiar: np.ndarray

    def label(self, texts: pa.StringArray) -> dict:
        words, positions = _extract_alphabetic_words(texts)
        if not (self.languages and words.ids.size):
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": [0.0] * len(texts),
                "spans": [[]] * len(texts),
            }
        features, informative = _extract_features(words.vocabulary, self.lexicons)
        scores = features._replace(columns=self.columns[features.columns]).scores(
            self.weights
        )
        marginals = (
            crf.SequenceBatch(words.bounds)
            .posterior(scores[words.ids], self.transitions)
            .marginals
        )
        text_labels = row_sums(marginals, words.bounds).argmax(axis=1)
        seen_counts = np.bincount(
            informative.rows, self.familiar[informative.columns], informative.n_rows
        )
        feature_coverage = seen_counts / np.maximum(
            np.bincount(informative.rows, minlength=informative.n_rows), 1
        )
        label_names = pa.array([*self.languages, UNDETERMINED])

        word_labels = marginals.argmax(axis=1)
        text_idx = offsets_to_row_indices(words.bounds)
        run_starts = np.flatnonzero(mark_run_starts(text_idx, word_labels))
        starts = positions[run_starts]
        ends = positions[np.append(run_starts[1:], len(word_labels)) - 1] + 1
        spans = build_record_lists(
            len(texts),
            text_idx[run_starts],
            lang=label_names.take(word_labels[run_starts]),
            start=starts,
            length=ends - starts,
        )
        word_confidence = (
            marginals[np.arange(len(text_idx)), text_labels[text_idx]]
            * feature_coverage[words.ids]
        )
        return {
            "lang_pred": label_names.take(
                np.where(words.counts > 0, text_labels, len(self.languages))
            ),
            "score": (
                row_sums(word_confidence, words.bounds) / np.maximum(words.counts, 1)
            ).round(9),
            "spans": spans,
        }


def train_language_model(
    labelled: DataFrame,
    sample_documents: int = 1600,
    excerpt_chars: int = 500,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a language identification model on labelled monolingual documents.

    Uses a stratified sample of at most ``sample_documents``, split equally across languages, and an excerpt of at
    most ``excerpt_chars`` from each document. Both are selected by a hash of the id, so the model is deterministic
    regardless of partitioning. Excerpts are split into runs of words and randomly reordered to produce the
    synthetic code-switched text from which transitions are learned.

    Rows with no label or no letters are ignored, and excerpts are deduplicated. If there is no usable data, the
    model has no languages. Any number of labels is supported; if there are more than ``sample_documents``, one
    document is sampled for each of the most frequent labels.
    """
    hashed_df = labelled.select(
        col(label_column).cast("string").alias("lang"),
        xxhash64(id_column).alias("draw"),
        col(text_column).cast("string").alias("text"),
    ).filter("lang IS NOT NULL")
    lang_stats = hashed_df.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw"))
    lang_stats = lang_stats.orderBy(desc("n"), "lang").limit(sample_documents).collect()
    quota = max(sample_documents // max(len(lang_stats), 1), 1)
    # Pre-sample about twice the quota (at least one row) map-side, so only sampled rows are shuffled.
    sample_rates = [
        (lang, 2 * quota / count, min_id_hash)
        for lang, count, min_id_hash in lang_stats
    ]
    rates_df = create_local_table(
        hashed_df.sparkSession,
        sample_rates,
        "lang string, rate double, first_draw long",
    )
    is_sampled = f"draw = first_draw OR draw / {2.0**64} + 0.5 <= rate"
    sampled_df = hashed_df.join(broadcast(rates_df), "lang").filter(
        f"text IS NOT NULL AND ({is_sampled})"
    )
    start_expr = f"1 + pmod(draw, greatest(length(text) - {excerpt_chars - 1}, 1))"
    excerpt_expr = (
        f"substring(concat(' ', text, ' '), {start_expr}, {excerpt_chars + 2})"
    )
    passages_df = sampled_df.selectExpr(
        "lang",
        "draw",
        f"regexp_replace({excerpt_expr}, {literal(_TRUNCATED_WORD_PATTERN)}, '') AS passage",
    )
    training_rows = (
        top_n_per_key(passages_df, ["lang"], "draw, passage", quota)
        .select("lang", "passage")
        .collect()
    )
    return _fit_model(sorted(set(map(tuple, training_rows))))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Predict the language of every word in each full text with forward-backward, then aggregate per text.

    Adds or replaces these columns: ``lang_pred``, the language with the largest expected fraction of words, with
    ties broken alphabetically; ``score``, that fraction; and ``spans``, the monolingual runs, as positions in the
    whitespace-tokenized text. Each word's contribution to the score is weighted by the fraction of its trigrams and
    affixes seen in training, so unseen scripts and random letters are assigned a known language but get a low
    score.

    Texts that are null, empty or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Rows are processed independently, so duplicates are preserved and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    # Memory per slice scales with words * languages, so use smaller slices for more languages.
    slice_bytes = SLICE_BYTES * 4 // max(len(model.languages), 4)
    return with_text_columns(
        documents,
        text_column,
        _SCHEMA,
        lambda texts: broadcast_model.value.label(texts),
        slice_bytes,
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all in the model) with a score of at least ``min_score``.

    Rows are returned unchanged. If the model has no languages, no filter is applied.
    """
    if not model.languages:
        return documents
    predictions_df = identify_languages(wrap_rows(documents, text_column), model)
    is_target_language = col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions_df.filter(
        is_target_language & (col("score") >= min_score)
    ).select("row.*")


def _fit_model(passages: list[tuple[str, str]]) -> LanguageModel:
    words, _ = _extract_alphabetic_words(
        pa.array([passage for _, passage in passages], pa.string())
    )
    languages, labels = np.unique(
        np.repeat([lang for lang, _ in passages], words.counts), return_inverse=True
    )
    columns = np.full(1 << _FEATURE_BITS, -1, np.int32)
    seen_mask = np.zeros(1 << _FEATURE_BITS, bool)
    if not languages.size:
        return LanguageModel(
            [], [], np.zeros((0, 1)), np.zeros((0, 0)), columns, seen_mask
        )
    word_counts = (
        np.bincount(words.ids[labels == label], minlength=len(words.vocabulary))
        for label in range(len(languages))
    )
    lexicons = [
        words.vocabulary.filter(counts >= _MIN_LEXICON_COUNT) for counts in word_counts
    ]

    rng = np.random.default_rng(0)
    run_offsets = np.unique(
        np.minimum(
            lengths_to_offsets(rng.integers(1, _LONGEST_RUN + 1, len(labels))),
            len(labels),
        )
    )
    run_order = rng.permutation(len(run_offsets) - 1)
    permuted_idx = concat_ranges(
        run_offsets[run_order], np.diff(run_offsets)[run_order]
    )
    sequence_offsets = np.append(
        np.arange(0, len(labels), _SEQUENCE_WORDS), len(labels)
    )

    features, informative = _extract_features(words.vocabulary, lexicons)
    feature_ids, fitted_weights, transitions = crf.fit(
        features,
        words.ids[permuted_idx],
        labels[permuted_idx],
        sequence_offsets,
        len(languages),
    )
    columns[feature_ids], seen_mask[informative.columns] = (
        np.arange(len(feature_ids)),
        True,
    )
    weights = np.pad(fitted_weights.astype(np.float32), ((0, 0), (0, 1)))
    return LanguageModel(
        languages.tolist(), lexicons, weights, transitions, columns, seen_mask
    )


def _extract_alphabetic_words(
    texts: pa.StringArray,
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the words that contain a letter, normalised to lower-case letters, and their positions in each text."""
    words = split_on_whitespace(texts)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^\PL+|[^\pL\pM]+", ""
    ).dictionary_encode()
    token_ids = normalised.indices.to_numpy()[words.ids]
    is_empty = token_ids == pc.index(normalised.dictionary, "").as_py()
    positions = concat_ranges(np.zeros_like(words.counts), words.counts)
    return (
        TokenizedTexts(normalised.dictionary, token_ids, words.bounds).without(
            is_empty
        ),
        positions[~is_empty],
    )


def _extract_features(
    vocabulary: pa.StringArray, lexicons: list[pa.StringArray]
) -> tuple[crf.SparseFeatures, crf.SparseFeatures]:
    """Extract hashed features for each word: character n-grams, prefixes, suffixes and lexicon membership.

    The second matrix holds only the informative features: trigrams, three-letter affixes, and affixes that span a whole
    shorter word. Other short n-grams and affixes occur in any text written in a known alphabet.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer(
        "".join(vocabulary.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_idx = offsets_to_row_indices(offsets)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    features, informative = [], []

    def hash_features(
        feature_type: int, rows: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        columns = (
            values * np.uint64(4) + np.uint64(feature_type)
        ) * GOLDEN_GAMMA >> 64 - _FEATURE_BITS
        return np.stack([rows, columns.view(np.int64)])

    # Rolling hash: after n iterations, each entry is the hash of the n-gram ending at that character.
    ngram_hashes = np.zeros_like(code_points)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = np.roll(ngram_hashes, 1) * GOLDEN_GAMMA + code_points
        eligible_idx = np.flatnonzero(lengths >= n)
        prefixes = ngram_hashes[offsets[eligible_idx] + n - 1]
        suffixes = ngram_hashes[offsets[eligible_idx + 1] - 1]
        affixes = [
            hash_features(1, eligible_idx, prefixes),
            hash_features(2, eligible_idx, suffixes),
        ]
        ngrams = (
            [
                hash_features(
                    0, word_idx[positions >= n - 1], ngram_hashes[positions >= n - 1]
                )
            ]
            if n <= _LONGEST_NGRAM
            else []
        )
        features += affixes + ngrams
        if n == _LONGEST_NGRAM:
            informative += affixes + ngrams
        elif n < _LONGEST_NGRAM:
            informative += [affix[:, lengths[eligible_idx] == n] for affix in affixes]
    for lexicon_idx, lexicon in enumerate(lexicons):
        member_idx = np.flatnonzero(
            pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
        )
        features.append(
            hash_features(
                3, member_idx, np.full(len(member_idx), lexicon_idx, np.uint64)
            )
        )
    return crf.SparseFeatures(
        *np.hstack(features), len(vocabulary)
    ), crf.SparseFeatures(*np.hstack(informative), len(vocabulary))
