"""Tests for URL filtering by site rule and term blocklist. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from seatledger.llm.queries import SITE_RULES, url_verdicts
from seatledger.llm.url_filter import SiteRule, TermBlocklist, classify_urls
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import (
    assert_input_preserved,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.rows import collect_by_key


def run_url_filter(spark, urls, columns, rules=(), vocabulary=TermBlocklist()) -> dict:
    return collect_by_key(
        classify_urls(
            create_local_table(spark, zip(urls), "url string"), rules, vocabulary
        ),
        "url",
        columns,
    )


def test_parses_host_and_path(spark):
    expected = {
        None: ("", ""),
        "example.com/en/": ("", ""),
        "HTTP://WWW.ÉX.Org/Path/A?x=/y#z": ("www.Éx.org", "/Path/A"),
        "https://a.org?next=http://b.org/c": ("a.org", ""),
        "ftp://user@a.org:21/x\ny#/z": ("user@a.org:21", "/x\ny"),
    }
    assert run_url_filter(spark, expected, "host path") == expected


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://a.example.com/en/1": ("example.com/en/", "block"),
        "http://m.www.example.com/en/porn": ("www.example.com/en/", "allow"),
        "http://badexample.com/en/1": ("com/", "allow"),
        "http://example.com/EN/1": ("com/", "allow"),
        "http://example.com": (None, "allow"),
        "http://net/fr/": ("net/fr/", "block"),
        "http://a.net/de/porn": (None, "block"),
    }
    assert run_url_filter(spark, expected, "rule verdict", SITE_RULES) == expected


def test_block_rule_takes_precedence_on_length_tie(spark):
    rules = [SiteRule("allow", "a.org", "/"), SiteRule("block", "org", "/xy")]
    assert run_url_filter(spark, ["http://a.org/xy"], "verdict", rules) == {
        "http://a.org/xy": "block"
    }


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.org/Viagra24": ("block", 1, 0),
        "http://a.org/%70orn": ("block", 1, 0),
        "http://spam--farm.org": ("block", 1, 1),
        "http://essex.org/specialist/alphabet": ("allow", 0, 0),
        "http://a.org/casino/casino/casino": ("allow", 0, 3),
        "http://cheap-pills.org": ("block", 0, 2),
        "http://a.org/free?win": ("allow", 0, 2),
    }
    assert run_url_filter(spark, expected, "verdict strict_hits soft_hits") == expected


def test_word_boundary_rules_apply_per_term(spark):
    blocked = [
        f"http://{name}.org/"
        for name in ("freeporn", "onlinecasino", "buyviagra", "xxx")
    ]
    allowed = [
        "http://a.org/wiki/Super_Bowl_XXX",
        "http://a.org/people/pornchai",
        "http://specialist.org/",
    ]
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    assert run_url_filter(spark, expected, "verdict") == expected


def test_hosts_paths_and_rules_match_python_reference(spark):
    rng, url_parts = random.Random(3), [
        "://",
        "www.",
        "Example.",
        "com",
        "net",
        "/",
        "en/",
        "/es/",
        "?",
        "#",
        ".",
        "É",
    ]
    urls = {
        rng.choice(["a://", "://example.com", ""])
        + "".join(rng.choices(url_parts, k=4))
        for _ in range(5000)
    }

    def compute_expected(url: str) -> tuple:
        host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path = host.replace("E", "e"), slash + path
        matching_rules = (
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        )
        return (
            host,
            path,
            max(
                (rule.host + rule.path for rule in matching_rules),
                key=len,
                default=None,
            ),
        )

    result = run_url_filter(spark, urls, "host path rule", SITE_RULES)
    assert (
        result == {url: compute_expected(url) for url in urls}
        and len({rule for *_, rule in result.values()}) > 3
    )


def test_overlapping_term_counts_match_regex_reference(spark):
    rng = random.Random(1)
    soft_weights = {"a": 0.4, "ab": 0.6, "b a": 0.6}
    urls = {"".join(rng.choices("ab-1", k=12)) for _ in range(400)}

    def count_hits(url: str, term: str) -> int:
        return len(re.findall(f"(?<![ab])(?={term.replace(' ', '-+')}(?![ab]))", url))

    def compute_expected(url: str) -> tuple:
        blocked = (
            count_hits(url, "aba")
            or sum(
                weight for term, weight in soft_weights.items() if count_hits(url, term)
            )
            >= 1
        )
        return (
            "block" if blocked else "allow",
            count_hits(url, "aba"),
            sum(count_hits(url, term) for term in soft_weights),
        )

    result = run_url_filter(
        spark,
        urls,
        "verdict strict_hits soft_hits",
        vocabulary=TermBlocklist(["aba"], soft_weights),
    )
    assert result == {url: compute_expected(url) for url in urls}


def test_rejects_soft_term_weight_at_soft_limit():
    with pytest.raises(ValueError, match="soft_limit"):
        TermBlocklist(soft={"bet": 1.0})


def test_handles_edge_case_rows_and_empty_input(spark):
    pages_df = make_edge_case_documents(spark, "verdict", "HOST")
    result = classify_urls(pages_df, SITE_RULES, url_column="text").toArrow()
    assert_input_preserved(result)
    assert set(result["verdict"].to_pylist()) == {"allow"}
    assert classify_urls(pages_df.filter("doc_id < 0"), url_column="text").count() == 0


def test_classifies_every_sample_page(spark, small_data):
    verdicts = collect_by_key(
        url_verdicts(spark, small_data), "page_id", "rule verdict"
    )
    pages = read_parquet_rows(small_data, "pages")
    assert len(verdicts) == len(pages)
    for page in (page for page in pages if verdicts[page["page_id"]][0] is None):
        if re.search("spam-farm|cheap-pills|casino-win|free-bets", page["url"]):
            assert verdicts[page["page_id"]][1] == "block"
        elif "-" not in page["url"]:
            assert verdicts[page["page_id"]][1] == "allow"
