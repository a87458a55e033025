"""Pure Python reference implementation of the license scan, without size bounds or text pruning."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from itertools import pairwise

from seatledger.llm.license_templates import LicenseTemplate
from seatledger.llm.licenses import _select_anchors


@cache
def bigrams(text: str) -> list[str]:
    copyright_pattern = r"(?m)^[^\w\n©]{0,8}(?:copyright|c\)|©)[ (c)©]{0,8}\d{4}.*?(?=all rights reserved|\. |$)"
    words = re.findall(r"[^\W_]+", re.sub(copyright_pattern, "", text.lower()))
    words = [re.sub("^licence(?=[ds]?$)", "license", word) for word in words]
    normalized = re.sub(
        r"\b(released|distributed|published|available) under\b",
        "licensed under",
        " ".join(words),
    )
    normalized = re.sub(
        r"(\bnot|\bnever|\bno longer|n t) (be |been )?licensed under \S+ \S+",
        "unlicensed",
        normalized,
    )
    return list(map(" ".join, pairwise(normalized.split())))


def detect_licenses(
    text: str, templates: Sequence[LicenseTemplate], threshold: float
) -> list[tuple[str, float]]:
    text_bigrams, hits = bigrams(text), []
    for license, template_text in templates:
        template_bigrams = bigrams(template_text)
        anchors = _select_anchors(template_bigrams)
        offsets = {
            position - anchors[bigram]
            for position, bigram in enumerate(text_bigrams)
            if bigram in anchors
        }
        spans = [
            (max(offset, 0), min(offset + len(template_bigrams), len(text_bigrams)))
            for offset in offsets
        ]
        for start, end in [*spans, (0, len(text_bigrams))] if offsets else []:
            span_set = set(text_bigrams[start:end])
            template_set = set(template_bigrams)
            if (
                dice := 2
                * len(span_set & template_set)
                / (len(span_set) + len(template_set))
            ) >= threshold:
                hits.append(
                    (
                        len(template_set - span_set) - len(span_set & template_set),
                        license,
                        -dice,
                        start,
                        end,
                    )
                )
    best_by_license = {hit[1]: hit for hit in sorted(hits, reverse=True)}
    return [
        (license, -neg_dice)
        for rank, license, neg_dice, start, end in sorted(best_by_license.values())
        if not any(
            hit[1] != license
            and hit[0] <= rank
            and hit[3] <= (start + end) / 2 <= hit[4]
            for hit in hits
        )
    ]
