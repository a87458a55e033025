"""Tests for the license scan on synthetic documents."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from seatledger.llm.license_templates import (
    GNU_HEADER,
    LicenseTemplate,
    load_default_templates,
)
from seatledger.llm.licenses import scan_licenses
from seatledger.llm.queries import document_licenses
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.llm.plain_licenses import detect_licenses
from tests.rows import collect_by_key

FULL_TEXTS = {
    template.license: template.text
    for template in sorted(load_default_templates(), key=lambda t: len(t.text))
}


def test_every_template_matches_itself(spark):
    templates = load_default_templates()
    actual = collect_by_key(
        scan_licenses(make_documents(spark, (template.text for template in templates))),
        "doc_id",
        "license dice",
    )
    assert actual == {
        doc_id: (template.license, 1.0) for doc_id, template in enumerate(templates)
    }


def test_detects_reworded_rewrapped_and_embedded_licenses(spark):
    expected = {
        f"{generate_text(1, 300)}\n\nCopyright (c) 2020 A. Nobody\n\n{FULL_TEXTS['MIT']}\n\n{generate_text(2, 300)}": [
            "MIT"
        ],
        "# "
        + FULL_TEXTS["BSD-3-Clause"].upper().replace(" ", "\n# "): ["BSD-3-Clause"],
        FULL_TEXTS["ISC"].replace("THE AUTHOR", "EXAMPLE WORKS"): ["ISC"],
        f"{generate_text(3, 50_000)}\nDistributed under the MIT licence\n© 2021 Nobody. All rights reserved.": [
            "MIT",
            "LicenseRef-AllRightsReserved",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "She studied at MIT and lost her license to drive.": [],
        FULL_TEXTS["MIT"][:300]: [],
    }
    actual = collect_by_key(
        scan_licenses(make_documents(spark, expected)), "text", "licenses"
    )
    assert {
        text: [hit["license"] for hit in hits] for text, hits in actual.items()
    } == expected


def test_handles_similar_licenses_notices_spdx_tags_and_negations(spark):
    def make_gnu_header(variant: str) -> str:
        return GNU_HEADER.format(
            name=f"GNU {variant} General Public License", version=3, work="tool"
        )

    cc_notice = "This work is licensed under a Creative Commons Attribution-NonCommercial{} 4.0 International License."
    expected = {
        make_gnu_header(""): ["GPL-3.0"],
        make_gnu_header("Affero"): ["AGPL-3.0"],
        make_gnu_header("Lesser"): ["LGPL-3.0"],
        **{
            f"{generate_text(1)}\n{FULL_TEXTS[name]}": [name]
            for name in ("LGPL-2.1", "LGPL-3.0", "GPL-2.0", "CC0-1.0")
        },
        "Licensed under the GNU Lesser General Public License, Version 2.1.": [
            "LGPL-2.1"
        ],
        "Licensed under the GNU General Public License, Version 1.": [],
        cc_notice.format(""): ["CC-BY-NC-4.0"],
        cc_notice.format("-ShareAlike"): ["CC-BY-NC-SA-4.0"],
        cc_notice.format("-NoDerivatives"): ["CC-BY-NC-ND-4.0"],
        "Not licensed under the MIT License.": [],
        "It isn't released under the GNU General Public License, version 3.": [],
        "This project is licensed under the MIT License.": ["MIT"],
        f"{generate_text(1)}, which is licensed under the Apache 2.0 license, {generate_text(2)}": [
            "Apache-2.0"
        ],
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}": ["GPL-3.0"],
        f"{make_gnu_header('Lesser')}\n{generate_text(3)}\n{make_gnu_header('')}": [
            "LGPL-3.0",
            "GPL-3.0",
        ],
    }
    actual = collect_by_key(
        scan_licenses(make_documents(spark, expected)), "doc_id", "licenses"
    )
    assert [
        [hit["license"] for hit in actual[doc_id]] for doc_id in range(len(expected))
    ] == list(expected.values())


def test_normalization_and_passage_detection_match_python_reference(spark):
    rng = random.Random(3)
    templates = [
        template for template in load_default_templates() if len(template.text) < 900
    ]
    fillers = [
        generate_text(1, 6),
        "Not",
        "\n# Copyright (c) 2020 A Nobody\n",
        "\n\n",
        "--",
    ]

    def perturb_text(text: str) -> str:
        sampled = " ".join(word for word in text.split() if rng.random() < 0.95)
        return rng.choice(
            [
                sampled,
                sampled.upper(),
                sampled.replace("Licensed", "Released").replace("License", "Licence"),
            ]
        )

    texts = [
        " ".join(
            f"{rng.choice(fillers)} {perturb_text(rng.choice(templates).text)}"
            for _ in range(rng.randint(1, 3))
        )
        for _ in range(300)
    ]
    actual = collect_by_key(
        scan_licenses(make_documents(spark, texts), templates), "doc_id", "licenses"
    )
    for doc_id, text in enumerate(texts):
        assert [tuple(hit.values()) for hit in actual[doc_id]] == detect_licenses(
            text, templates, 0.8
        ), text


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_brute_force_matches(spark, threshold):
    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"L{size}", generate_text(size, size))
        for size in (3, 6, 7, 12, 30)
    ]
    texts = []
    for seed in range(300):
        sampled_words = [
            word for word in rng.choice(templates).text.split() if rng.random() < 0.9
        ]
        texts.append(
            " ".join(
                sampled_words + generate_text(100 + seed, rng.randint(0, 5)).split()
            )
        )

    def compute_dice(text: str, template: LicenseTemplate) -> float:
        text_bigrams = set(pairwise(text.split()))
        template_bigrams = set(pairwise(template.text.split()))
        return (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )

    actual = collect_by_key(
        scan_licenses(make_documents(spark, texts), templates, threshold),
        "doc_id",
        "licenses",
    )
    for doc_id, text in enumerate(texts):
        hits = [tuple(hit.values()) for hit in actual[doc_id]]
        assert hits == detect_licenses(text, templates, threshold)
        assert {
            template.license
            for template in templates
            if compute_dice(text, template) >= threshold
        } <= dict(hits).keys()
    assert 0 < sum(not hits for hits in actual.values()) < 250


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "license", "dice", "hits", "passage")
    result = scan_licenses(docs_df).toArrow()
    assert_input_preserved(result)
    assert (
        result["licenses"].to_pylist() == [[]] * 9 and result["license"].null_count == 9
    )
    assert scan_licenses(docs_df.filter("doc_id < 0")).count() == 0


def test_detects_sample_notices_without_python_udfs_or_shuffle(spark, small_data):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-AllRightsReserved",
    }
    result_df = document_licenses(spark, small_data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    actual = {
        doc_id: license
        for doc_id, license in collect_by_key(result_df, "doc_id", "license").items()
        if license
    }
    rows = read_parquet_rows(small_data, "documents")
    assert actual == {
        row["doc_id"]: name
        for row in rows
        for phrase, name in notices.items()
        if phrase in row["text"]
    }
