"""Tests for CRF forward-backward against brute force, and language identification on held-out and synthetic text."""

from __future__ import annotations

import random
import string
import zlib
from dataclasses import replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from seatledger.llm import crf, language
from seatledger.llm.crf import SequenceBatch
from seatledger.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from seatledger.llm.queries import document_languages
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    SYLLABLES,
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.rows import collect_by_key


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, None, "north"),
        (100, "12 34", "digits"),
        (101, generate_text(1, 60, "south"), None),
        rows[0],
    ]
    return create_local_table(
        spark, rows, "doc_id long, text string, lang string"
    ).selectExpr("*", "1 AS draw", "2 AS place")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 0, 3, 4, 9, 9, 12])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    log_partition = 0
    for start, end in pairwise(bounds):
        paths = list(product(range(3), repeat=end - start))
        emission_scores = [
            sum(scores[index] for index in enumerate(path, start)) for path in paths
        ]
        weights = np.exp(
            np.add(
                emission_scores,
                [sum(transitions[pair] for pair in pairwise(path)) for path in paths],
            )
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[range(start, end), path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
    for actual, expected in zip(
        SequenceBatch(bounds).posterior(scores, transitions),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences(monkeypatch):
    def check_gradient(loss_and_gradient, curvature, _):
        point = np.random.default_rng(2).normal(size=len(curvature))
        loss, gradient = loss_and_gradient(point)
        numerical_gradient = [
            (loss_and_gradient(point + 1e-7 * step)[0] - loss) / 1e-7
            for step in np.eye(len(point))
        ]
        assert gradient == pytest.approx(numerical_gradient, abs=1e-4)
        return point

    monkeypatch.setattr(crf, "_minimise", check_gradient)
    features = crf.SparseFeatures(
        np.array([0, 0, 1, 2, 2, 2]), np.array([5, 9, 9, 2, 5, 5]), 3
    )
    crf.fit(
        features,
        np.array([0, 1, 2, 2, 0, 1]),
        np.array([0, 0, 1, 2, 2, 1]),
        np.array([0, 4, 6]),
        3,
    )


def test_hashed_feature_overlap_matches_shared_ngrams_affixes_and_lexicons():
    words = ["banana", "nan", "bandana", "a", "жана"]
    lexicon = ["nan", "a"]

    def reference_features(word: str) -> list[tuple]:
        ngrams = [
            ("gram", word[start : start + n])
            for n in (1, 2, 3)
            for start in range(len(word) - n + 1)
        ]
        affixes = [
            affix
            for n in range(1, min(len(word), 4) + 1)
            for affix in (("first", word[:n]), ("last", word[-n:]))
        ]
        return ngrams + affixes + [("listed",)] * (word in lexicon)

    features, _ = language._extract_features(pa.array(words), [pa.array(lexicon)])
    feature_hashes = [features.columns[features.rows == i] for i in range(len(words))]
    for (left, left_hashes), (right, right_hashes) in product(
        zip(words, feature_hashes), repeat=2
    ):
        assert np.equal.outer(left_hashes, right_hashes).sum() == sum(
            a == b
            for a, b in product(reference_features(left), reference_features(right))
        )


def test_model_favours_same_language_transitions(model):
    assert model.languages == ["east", "north", "south"]
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    text = f"1. {generate_text(200, 10, 'south')} -- {generate_text(201, 25, 'north').upper()}! {generate_text(202, 5, 'east')}"
    [row] = identify_languages(make_documents(spark, [text]), model).collect()
    assert [tuple(span) for span in row.spans] == [
        ("south", 1, 10),
        ("north", 12, 25),
        ("east", 37, 5),
    ]
    assert (row.lang_pred, row.score) == ("north", pytest.approx(25 / 40, abs=0.02))


def test_filter_scores_long_texts_in_full_and_drops_mixed_language_texts(spark, model):
    mixed_text = " ".join(generate_text(203, 30, lang) for lang in SYLLABLES)
    docs_df = make_documents(
        spark,
        [
            f"{generate_text(204, 9000)} {generate_text(205, 11_000, 'south')}",
            mixed_text,
            generate_text(206),
            "42",
        ],
    )
    assert {row.doc_id for row in filter_by_language(docs_df, model).collect()} == {
        0,
        2,
    }
    assert {
        row.doc_id for row in filter_by_language(docs_df, model, ["south"]).collect()
    } == {0}


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    [row] = identify_languages(
        make_documents(spark, [generate_text(1)]), uniform_model
    ).collect()
    assert (row.lang_pred, row.score) == ("east", pytest.approx(1 / 3))


def test_learns_hundreds_of_languages_and_small_sample_selects_most_frequent(spark):
    def make_text(lang_id: int, seed: int) -> str:
        rng = random.Random(seed)
        letters = [chr(0x4E00 + 2 * lang_id + offset) for offset in range(2)]
        return " ".join("".join(rng.choices(letters, k=2)) for _ in range(12))

    rows = [
        (2 * lang_id + seed, make_text(lang_id, seed), f"l{lang_id}")
        for lang_id in range(250)
        for seed in range(2)
    ]
    train_df = create_local_table(
        spark,
        [*rows, (-1, make_text(99, 9), "l99")],
        "doc_id long, text string, lang string",
    )
    test_df = make_documents(spark, [make_text(lang_id, 5) for lang_id in range(250)])
    predicted = collect_by_key(
        identify_languages(test_df, train_language_model(train_df)),
        "doc_id",
        "lang_pred",
    )
    assert predicted == {lang_id: f"l{lang_id}" for lang_id in range(250)}
    assert train_language_model(train_df, sample_documents=2).languages == ["l0", "l99"]


def test_unseen_scripts_and_random_letters_get_known_labels_but_are_filtered_out(
    spark, small_data
):
    model = train_language_model(spark.read.parquet(f"{small_data}/documents.parquet"))
    rng = random.Random(3)
    han, cyrillic, greek = (
        list(map(chr, range(*bounds)))
        for bounds in ((0x4E00, 0x5000), (0x430, 0x450), (0x3B1, 0x3CA))
    )
    texts = [
        " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(80))
        for letters in (han, cyrillic, greek, string.ascii_lowercase) * 10
    ]
    rows = identify_languages(make_documents(spark, texts), model).collect()
    assert all(row.lang_pred in model.languages and row.score < 0.5 for row in rows)
    assert filter_by_language(make_documents(spark, texts), model).count() == 0


def test_partitioning_does_not_change_the_model(labelled):
    first, second = (
        train_language_model(labelled.repartition(num_partitions), sample_documents=12)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(first.weights, second.weights)


def test_handles_edge_case_rows_and_empty_input(spark, labelled, model):
    docs_df = make_edge_case_documents(spark, "score", "spans")
    result = identify_languages(docs_df, model).toArrow()
    assert_input_preserved(result)
    assert result["lang_pred"].to_pylist() == ["und"] * 3 + ["north"] * 6
    assert result["score"].to_pylist() == pytest.approx([0] * 3 + [1] * 6, abs=0.01)
    assert identify_languages(docs_df.filter("doc_id < 0"), model).count() == 0

    empty_model = train_language_model(labelled.filter("lang IS NULL"))
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert filter_by_language(docs_df, empty_model).count() == 9
    assert train_language_model(labelled.filter("lang = 'east'")).languages == ["east"]


def test_accuracy_on_held_out_split(spark, small_data):
    predicted = collect_by_key(
        document_languages(spark, small_data).filter("held_out"), "doc_id", "lang_pred"
    )
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(small_data, "documents")
    }
    assert len(predicted) > 200
    assert predicted.keys() == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predicted.items()]) >= 0.98
    )
