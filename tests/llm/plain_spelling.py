"""Pure Python reference implementation of spelling variant grouping that enumerates every single-character edit."""

from __future__ import annotations

import re
from collections.abc import Mapping


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def filter_frequent_words(counts: Mapping[str, int]) -> dict[str, int]:
    return {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}


def group_spelling_variants(counts: Mapping[str, int]) -> dict[str, tuple]:
    """Map each word to (preferred form, root, count, number of words at edit distance 1, preferred form's count)."""
    letters = ["", *set("".join(counts))]

    def find_neighbours(word: str) -> set[str]:
        splits = (
            (word[:i], word[i + width :])
            for i in range(len(word) + 1)
            for width in (0, 1)
        )
        edits = {left + letter + right for left, right in splits for letter in letters}
        return {edit for edit in edits if edit in counts and edit != word}

    neighbours = {word: find_neighbours(word) for word in counts}
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return {
        word: (
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    }
