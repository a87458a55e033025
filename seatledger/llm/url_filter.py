"""Classify pages by URL alone, before anything is fetched or parsed."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from seatledger.functions.sql import literal
from seatledger.llm.tasks import with_text_columns, wrap_rows
from seatledger.operators.relational import create_local_table

# Terms that rarely occur outside adult, gambling, drug and link-spam sites.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "sex cam",
    "adult video",
    "online casino",
    "free spins",
    "viagra",
    "cialis",
    "no prescription",
    "warez",
    "keygen",
    "link farm",
    "spam farm",
)
# Terms that also have benign uses. The rarer those uses, the higher the weight.
SOFT_TERMS = {
    "adult": 0.6,
    "sex": 0.6,
    "sexy": 0.6,
    "nude": 0.7,
    "escort": 0.7,
    "dating": 0.4,
    "webcam": 0.4,
    "casino": 0.7,
    "poker": 0.6,
    "slots": 0.6,
    "jackpot": 0.6,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "pills": 0.7,
    "pharmacy": 0.5,
    "steroids": 0.6,
    "payday": 0.6,
    "loans": 0.4,
    "replica": 0.6,
    "torrent": 0.6,
    "crack": 0.5,
    "spam": 0.7,
    "ads": 0.6,
    "track": 0.4,
    "tracker": 0.4,
    "cheap": 0.4,
    "free": 0.3,
    "win": 0.3,
    "bonus": 0.4,
    "hot": 0.4,
}
# Hostnames concatenate words. These terms occur in no benign word, so they match in a host without word boundaries.
SUBSTRING_TERMS = (
    "porn",
    "hentai",
    "camgirls",
    "adult video",
    "online casino",
    "free spins",
    "viagra",
    "no prescription",
    "warez",
    "link farm",
    "spam farm",
)
# Terms that are benign outside a hostname, such as a Roman numeral.
HOST_ONLY_TERMS = ("xxx",)

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
_PUNCTUATION = re.compile(r"[\W_]+")
_HIT_COLUMN_TYPES = {
    "strict_hits": "long",
    "soft_hits": "long",
    "soft_weight": "double",
    "terms": "array<string>",
}


class SiteRule(NamedTuple):
    """Allows or blocks a lowercase host and its subdomains when the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL that contains any strict term, or distinct soft terms with a total weight of ``soft_limit`` or more."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_limit: float = 1.0
    run_together: Collection[str] = SUBSTRING_TERMS
    host_only: Collection[str] = HOST_ONLY_TERMS

    def __post_init__(self):
        if not all(0 < weight < self.soft_limit for weight in self.soft.values()):
            raise ValueError(
                "a soft term must weigh more than 0 and less than soft_limit"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
    url_column: str = "url",
) -> DataFrame:
    """Add a ``verdict`` (allow or block) to every row, along with the matches that explain it.

    The longest matching site rule takes precedence and is reported in ``rule``; ties resolve to block. If no rule
    matches, the ``vocabulary`` blocklist applies. One Aho-Corasick pass finds all its terms in the decoded,
    lowercased URL. A match counts only if it has no adjacent letter, so ``essex`` and ``specialist`` are not
    flagged, and the words of a term may be separated by any punctuation. ``run_together`` terms also match as
    substrings of the host, and ``host_only`` terms match only in the host. Only this pass runs in Python.

    Also adds ``host``, ``path``, the counts ``strict_hits`` and ``soft_hits``, the distinct matched ``terms`` and
    the total ``soft_weight`` of the soft ones; input columns with these names are overwritten. A null URL, or one
    without ``://``, has an empty host and path. Null and empty URLs are allowed, and URLs are never truncated.
    Rows are classified independently, so duplicates are preserved and empty input produces empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    host_expr, path_expr = (
        f"coalesce(regexp_extract(text, {_HOST_AND_PATH}, {group}), '')"
        for group in (1, 2)
    )
    df = wrap_rows(
        pages.drop("host", "path", "rule", "verdict", *_HIT_COLUMN_TYPES), url_column
    ).selectExpr(
        "row",
        f"translate({host_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host",
        f"{path_expr} AS path",
        "concat(host, '/', overlay(text, '', instr(text, '://') + 3, length(host))) AS host_first",
    )
    df = with_text_columns(
        df,
        "host_first",
        ", ".join(map(" ".join, _HIT_COLUMN_TYPES.items())),
        _TermCounter(vocabulary),
    )
    term_verdict_expr = f"IF(strict_hits > 0 OR soft_weight >= {literal(float(vocabulary.soft_limit))}, 'block', 'allow')"
    return _with_best_rule(df, rules).selectExpr(
        "row.*",
        "host",
        "path",
        "best.rule",
        f"coalesce(best.verdict, {term_verdict_expr}) AS verdict",
        *_HIT_COLUMN_TYPES,
    )


def _with_best_rule(df: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    """Add the longest matching rule as ``best``. Rules with N host labels are joined on the host's last N labels."""
    rules_by_label_count = defaultdict(lambda: defaultdict(list))
    for verdict, host, path in rules:
        rules_by_label_count[host.count(".") + 1][host].append(
            (len(host + path), verdict, host + path, path)
        )
    rule_type = "struct<length: int, verdict: string, rule: string, prefix: string>"
    df = df.selectExpr("*", f"CAST(NULL AS {rule_type}) AS best")
    for label_count, rules_by_host in rules_by_label_count.items():
        rule_lookup = create_local_table(
            df.sparkSession,
            rules_by_host.items(),
            f"domain string, listed array<{rule_type}>",
        )
        joined = df.selectExpr(
            "*", f"substring_index(host, '.', -{label_count}) AS domain"
        ).join(rule_lookup, "domain", "left")
        best_match_expr = "array_max(filter(listed, r -> startswith(path, r.prefix)))"
        df = joined.selectExpr(
            "* EXCEPT (domain, listed, best)",
            f"greatest(best, {best_match_expr}) AS best",
        )
    return df


class _TermCounter:
    """Counts blocklist terms in URLs that have been rewritten as ``<host>/<rest>``."""

    def __init__(self, vocabulary: TermBlocklist):
        self.strict = set(map(_normalise_text, vocabulary.strict))
        self.host_only = set(map(_normalise_text, vocabulary.host_only))
        self.run_together = set(map(_normalise_text, vocabulary.run_together))
        self.soft = {
            _normalise_text(term): weight for term, weight in vocabulary.soft.items()
        }
        self.automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            for variant in (
                (term, term.replace(" ", "")) if term in self.run_together else (term,)
            ):
                self.automaton.add_word(variant, (term, len(variant)))
        self.automaton.make_automaton()

    def __call__(self, urls: pa.Array) -> dict[str, list]:
        hits_per_url = list(map(self._hits, urls.to_pylist()))
        strict_counts = [
            sum(count for term, count in hits.items() if term in self.strict)
            for hits in hits_per_url
        ]
        return {
            "strict_hits": strict_counts,
            "soft_hits": [
                hits.total() - count for hits, count in zip(hits_per_url, strict_counts)
            ],
            "soft_weight": [
                round(sum((self.soft.get(term, 0.0) for term in hits), 0.0), 9)
                for hits in hits_per_url
            ],
            "terms": list(map(sorted, hits_per_url)),
        }

    def _hits(self, url: str) -> Counter[str]:
        host, _, rest = (_normalise_text(unquote(part)) for part in url.partition("/"))
        text, hits = f" {host} {rest} ", Counter()
        for end_index, (term, length) in (
            self.automaton.iter(text) if len(self.automaton) else ()
        ):
            is_whole_word = not (
                text[end_index - length].isalpha() or text[end_index + 1].isalpha()
            )
            if end_index <= len(host):
                hits[term] += is_whole_word or term in self.run_together
            else:
                hits[term] += is_whole_word and term not in self.host_only
        return +hits


def _normalise_text(text: str) -> str:
    return _PUNCTUATION.sub(" ", text.lower()).strip()
