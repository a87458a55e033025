"""Dictionary-encode texts as sequences of word ids, so that each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatledger.llm.arrays import lengths_to_offsets, row_sums

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``, indices into ``vocabulary``."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum over the words of each text, given one number or boolean flag per vocabulary entry."""
        return row_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.ids], self.bounds
        )

    def by_text(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        return (word_values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def of_texts(self, text_mask: np.ndarray) -> TokenizedTexts:
        return TokenizedTexts(
            self.vocabulary,
            self.ids[np.repeat(text_mask, self.counts)],
            lengths_to_offsets(self.counts[text_mask]),
        )

    def without(self, drop_mask: np.ndarray) -> TokenizedTexts:
        """Return the same texts with the words flagged in ``drop_mask`` removed."""
        num_dropped_before = np.flatnonzero(drop_mask).searchsorted(self.bounds)
        return TokenizedTexts(
            self.vocabulary, self.ids[~drop_mask], self.bounds - num_dropped_before
        )


def split_on_whitespace(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space, and tab through carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )
    return words.without(words.ids == pc.index(words.vocabulary, "").as_py())


def split_normalised_words(texts: pa.StringArray) -> TokenizedTexts:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    content, offsets = utf8_bytes(texts)
    normalised = pa.py_buffer(content.tobytes().translate(_NORMALISATION_TABLE))
    return split_on_whitespace(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalised)
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the per-text offsets."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
