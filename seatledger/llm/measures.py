"""Text statistics used by the quality rules. Words are split on ASCII whitespace, and lines on line feeds."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatledger.llm.words import TokenizedTexts, split_on_whitespace, utf8_bytes

# Characters that are common in markup, tables and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"
# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "dimwit",
    "disgusting",
    "dumbass",
    "idiot",
    "idiots",
    "imbecile",
    "jerk",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


class TextMeasures:
    """A batch of texts with lazily computed, cached measures."""

    def __init__(
        self, texts: pa.StringArray, words: TokenizedTexts, cache: dict[str, np.ndarray]
    ):
        self.texts = texts
        self.words = words
        self._known = cache

    @classmethod
    def of(cls, texts: pa.StringArray, precompute: Sequence[str] = ()) -> TextMeasures:
        measures = cls(texts, split_on_whitespace(texts), {})
        measures._known.update({name: MEASURES[name](measures) for name in precompute})
        return measures

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def subset(self, mask: np.ndarray) -> TextMeasures:
        cache = {name: values[mask] for name, values in self._known.items()}
        return TextMeasures(self.texts.filter(mask), self.words.of_texts(mask), cache)

    @cached_property
    def lines(self) -> list[list[bytes]]:
        """The non-blank lines of each text."""
        return [
            list(filter(bytes.strip, text.split(b"\n")))
            for text in self.texts.cast(pa.binary()).to_pylist()
        ]


def _to_count_array(counts) -> np.ndarray:
    return np.fromiter(counts, np.int64)


def _count_symbols(texts: TextMeasures) -> np.ndarray:
    content, offsets = utf8_bytes(texts.texts)
    return np.diff(np.flatnonzero(_IS_SYMBOL[content]).searchsorted(offsets))


def _count_ellipsis_lines(lines: list[bytes]) -> int:
    return sum(line.rstrip().endswith((b"...", "…".encode())) for line in lines)


def _count_insults(texts: TextMeasures) -> np.ndarray:
    normalized_words = pc.ascii_trim(
        pc.ascii_lower(texts.words.vocabulary), string.punctuation
    )
    return texts.words.total(pc.is_in(normalized_words, pa.array(INSULTS)))


def _count_repeated_words(texts: TextMeasures) -> np.ndarray:
    words = texts.words
    return _to_count_array(
        _count_words_in_repeated_trigrams(ids, len(words.vocabulary))
        for ids in words.by_text(words.ids)
    )


def _count_words_in_repeated_trigrams(word_ids: np.ndarray, vocab_size: int) -> int:
    """Count the words covered by a trigram that occurs more than once in the text."""
    bigrams = word_ids[:-2].astype(np.int64) * vocab_size + word_ids[1:-1]
    if vocab_size**3 >= 1 << 63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + word_ids[2:]
    order = trigrams.argsort()
    trigrams = trigrams[order]
    duplicate_indices = np.flatnonzero(trigrams[1:] == trigrams[:-1])
    starts = order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    covered = np.zeros(len(word_ids), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return np.count_nonzero(covered)


MEASURES: dict[str, Callable[[TextMeasures], np.ndarray]] = {
    "n_words": lambda texts: texts.words.counts,
    "word_chars": lambda texts: texts.words.total(
        pc.utf8_length(texts.words.vocabulary)
    ),
    "n_letter_words": lambda texts: texts.words.total(
        pc.match_substring_regex(texts.words.vocabulary, r"\pL")
    ),
    "n_capital_words": lambda texts: texts.words.total(
        pc.utf8_is_upper(texts.words.vocabulary)
    ),
    "n_repeat_words": _count_repeated_words,
    "n_insults": _count_insults,
    "n_symbols": _count_symbols,
    "n_lines": lambda texts: _to_count_array(map(len, texts.lines)),
    "n_dup_lines": lambda texts: _to_count_array(
        len(lines) - len(set(lines)) for lines in texts.lines
    ),
    "n_ellipsis_lines": lambda texts: _to_count_array(
        map(_count_ellipsis_lines, texts.lines)
    ),
}
