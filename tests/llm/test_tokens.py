"""Test that per-word encoding matches the tokenizer library's whole-text encoding."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm.tokens import Encoder
from tests.llm.corpus import reference_token_ids, generate_text, get_tokenizer_path

WHITESPACE_CHARS = [" ", "\n", "\t", "\x1c", "\N{NO-BREAK SPACE}", "\N{LINE SEPARATOR}"]
COMPOSING_CHARS = [
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{HANGUL CHOSEONG KIYEOK}",
    "\N{HANGUL JUNGSEONG A}",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*WHITESPACE_CHARS, *COMPOSING_CHARS, "Σ", "İ", "'s", "'", "12", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.characters(codec="utf-8"), max_size=12).map("".join),
    min_size=1,
)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def forgetful() -> Encoder:
    return Encoder(Path(get_tokenizer_path()).read_text("utf-8"), remembered_bytes=2000)


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_reference_under_cache_eviction(forgetful, texts):
    assert forgetful.by_word
    assert encode_texts(forgetful, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_falls_back_to_whole_text_encoding():
    encoder = Encoder(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8"))
    texts = ["", "two  spaces\n", generate_text(1)]
    assert not encoder.by_word
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, "byte_bpe_50k.json") for text in texts
    ]
