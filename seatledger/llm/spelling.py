"""Group spelling variants under their most frequent form to detect typos and normalize a vocabulary.

Each word's single-character edits are probed against Bloom filters of the vocabulary, one per word length. Only the
few positives among a word's hundreds of edits are shuffled, and a join with the vocabulary removes false positives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from seatledger.llm.bloom import BloomLayout, BloomSection, build_bloom_section
from seatledger.llm.edits import CodePointWords
from seatledger.llm.tasks import slice_by_bytes, with_text_columns
from seatledger.operators.relational import (
    aggregate,
    join_skewed,
    create_local_table,
    union_by_name,
)
from seatledger.runtime import materialize

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

# Words with at least this many code points share the last filter.
_MAX_SHARD = 64
_PROBED_BYTES = 1 << 18
_CANDIDATE_EDIT_SCHEMA = "id long, position long, letter string, fingerprint long"


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter sizing. Affects how many false positives are shuffled, but not the results.

    Filters larger than ``broadcast_bytes`` are built, broadcast and probed one section of that size at a time.
    """

    bits_per_word: int = 24
    broadcast_bytes: int = 32 << 20


def explode_words(
    documents: DataFrame, text_column: str = "text", word_pattern: str = LATIN_LETTERS
) -> DataFrame:
    """Return one row per ``word_pattern`` match: the other columns, and the match as ``word`` with A-Z lowercased.

    Null and empty texts produce no rows, and duplicates are preserved. An existing ``word`` column is replaced.
    """
    matches = explode(regexp_extract_all(text_column, lit(word_pattern), 0))
    other_columns = [
        col(f"`{name.replace('`', '``')}`")
        for name in documents.drop(text_column, "word").columns
    ]
    is_ascii = octet_length("word") == length("word")
    ascii_lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower("word")).otherwise(ascii_lowercased)
    return documents.select(*other_columns, matches.alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the count ``n`` of each non-null ``word`` that meets ``min_length`` (code points) and ``min_count``."""
    eligible_words = occurrences.filter(f"length(word) >= {min_length}")
    return aggregate(eligible_words, ["word"], "count(*) AS n").filter(
        f"n >= {min_count}"
    )


def group_variants(
    counts: DataFrame,
    dominance: float = 2,
    filters: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Group spelling variants, given rows of ``word`` and its count ``n``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbors if their
    Levenshtein distance in code points is 1; ``n_near`` counts a word's neighbors. ``form`` is the most frequent
    neighbor (ties go to the first in code point order), provided it is at least ``dominance`` times as frequent as
    the word itself; otherwise ``form`` and ``form_n`` are null. Following ``form`` transitively leads to the
    ``root``, which identifies the group.

    Counts of duplicate words are summed. Null and empty words, and words without a positive count, are dropped.
    Words are compared in full regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variant, or forms could lead in a circle"
        )
    vocabulary = _build_vocabulary(counts)
    pairs = _find_single_edit_pairs(vocabulary, filters)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbor_stats = aggregate(
        symmetric_pairs,
        ["word"],
        "count(*) AS n_near",
        "min(struct(-other_n AS rank, other)) AS best",
    )
    is_variant = f"-best.rank >= {dominance} * n"
    word_forms = vocabulary.join(neighbor_stats, "word", "left").selectExpr(
        "word",
        f"IF({is_variant}, best.other, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_variant}, -best.rank, NULL) AS form_n",
    )
    word_forms = materialize(word_forms, "forms")
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _build_vocabulary(counts: DataFrame) -> DataFrame:
    """Materialize the distinct words with an ``id``, a ``fingerprint`` and a length-based ``shard``."""
    words = aggregate(
        counts.filter("word != ''"), ["word"], "CAST(sum(n) AS BIGINT) AS n"
    ).filter("n > 0")
    words = with_text_columns(
        words,
        "word",
        "fingerprint long",
        lambda texts: {
            "fingerprint": CodePointWords(texts).fingerprints.view(np.int64)
        },
    )
    shard_expr = f"least(length(word), {_MAX_SHARD}) AS shard"
    with_ids = words.selectExpr("*", shard_expr, "monotonically_increasing_id() AS id")
    return materialize(with_ids.sortWithinPartitions("shard"), "vocabulary")


def _find_single_edit_pairs(
    vocabulary: DataFrame, filters: BloomFilterConfig
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``."""
    spark = vocabulary.sparkSession
    # The driver collects only one row per word length and one per distinct code point.
    shard_sizes = aggregate(vocabulary, ["shard"], "count(*)").collect()
    letters = vocabulary.selectExpr(
        "explode(array_distinct(regexp_extract_all(word, '(?s).', 0)))"
    ).distinct()
    alphabet = "".join(letter for (letter,) in letters.collect())

    layout = BloomLayout.sized_for(dict(shard_sizes), filters.bits_per_word)
    candidates = [create_local_table(spark, [], _CANDIDATE_EDIT_SCHEMA)]
    for blocks in layout.sections(filters.broadcast_bytes):
        section = spark.sparkContext.broadcast(
            build_bloom_section(vocabulary, layout, blocks)
        )
        min_shard, max_shard = layout.shards_in(blocks)
        probe_words = vocabulary.filter(
            f"shard BETWEEN {min_shard} AND {max_shard + 1}"
        )
        candidates.append(
            materialize(
                _find_candidate_edits(probe_words, alphabet, section), "positive_edits"
            )
        )
        section.destroy()

    # Shuffle edits as fingerprints, and build the edited string only after a fingerprint matches a word.
    targets = vocabulary.selectExpr("fingerprint", "word AS other", "n AS other_n")
    matched = (
        union_by_name(*candidates)
        .join(targets, "fingerprint")
        .join(vocabulary.select("id", "word", "n"), "id")
    )
    return matched.filter("overlay(word, letter, int(position) + 1, 1) = other").select(
        "word", "n", "other", "other_n"
    )


def _find_candidate_edits(
    words: DataFrame, alphabet: str, section: Broadcast[BloomSection]
) -> DataFrame:
    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["word"], _PROBED_BYTES):
                ids = batch["id"][row_slice].to_numpy()
                for edits in CodePointWords(
                    batch["word"][row_slice].cast(pa.string())
                ).edits(alphabet):
                    hits = section.value.positives(
                        np.minimum(edits.length, _MAX_SHARD), edits.fingerprint
                    )
                    candidates = {
                        "id": ids[edits.owner[hits]],
                        "position": edits.position[hits],
                        "letter": pa.repeat(edits.letter, len(hits)),
                        "fingerprint": edits.fingerprint[hits].view(np.int64),
                    }
                    yield pa.record_batch(candidates)

    return words.select("id", "word").mapInArrow(probe_batches, _CANDIDATE_EDIT_SCHEMA)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the distance each iteration."""
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = materialize(
            join_skewed(links, links.toDF("root", "beyond"), "root"), "roots"
        )
        links = next_hops.selectExpr("word", "coalesce(beyond, root) AS root")
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            return links
