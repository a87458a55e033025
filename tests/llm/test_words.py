"""Tests for word tokenization against regex references, and for slicing text arrays by byte size."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm.tasks import slice_by_bytes
from seatledger.llm.words import (
    TokenizedTexts,
    split_normalised_words,
    split_on_whitespace,
)
from tests.llm.corpus import tokenize_words

TEXTS = st.lists(
    st.text("aB9 \t\n\x0b\x0c\r\x00\x1c._É\N{NO-BREAK SPACE}🙂", max_size=20),
    min_size=2,
    max_size=6,
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    return [
        tokenized.vocabulary.take(ids).to_pylist()
        for ids in tokenized.by_text(tokenized.ids)
    ]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_tokenizers_match_regex_reference_on_sliced_array(texts):
    sliced_texts = pa.array(texts)[1:]
    assert decode_words(split_on_whitespace(sliced_texts)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]
    ]
    assert decode_words(split_normalised_words(sliced_texts)) == [
        tokenize_words(text) for text in texts[1:]
    ]


def test_slice_by_bytes_covers_each_text_once_without_splitting():
    texts = pa.array(["aaa", None, "b" * 50, "", "cc", "dd", "eeeee", "f"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 5)
    ]
    assert [text for batch in batches for text in batch] == texts.to_pylist()
    assert all(sum(len(text or "") for text in batch[:-1]) < 5 for batch in batches)
    assert not list(slice_by_bytes(texts[:0]))
