"""Tests for the SQL expression builders on valid and malformed input."""

from __future__ import annotations

import hashlib
import math
import random
from urllib.parse import unquote_plus

import pytest

from seatledger.functions import amounts, calendar, pseudonyms, sql, text, urls
from seatledger.operators.relational import aggregate, create_local_table
from seatledger.settings import DEFAULTS
from tests.rows import parse_utc, day, collect_by_key


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``v`` maps each key of ``cases`` to its value."""

    def assert_expression(
        expression: str, cases: dict, data_type: str = "string"
    ) -> None:
        input_df = create_local_table(
            spark, [(value,) for value in cases], f"v {data_type}"
        )
        # Spark interprets expressions over literal rows and uses codegen after a shuffle; both must agree.
        for df in (input_df, input_df.repartition(2)):
            assert (
                collect_by_key(
                    df.selectExpr("v", f"{expression} AS result"), "v", "result"
                )
                == cases
            )

    return assert_expression


def test_literal_escapes_special_characters(check):
    special_chars = 'it\'s a \\ "test" \\n\n%_'
    check(f"v = {sql.literal(special_chars)}", {special_chars: True, "it": False})


def test_timestamps_are_truncated_to_microseconds(check):
    cases = {
        "2026-06-01T04:07:12.8066667Z": parse_utc("2026-06-01T04:07:12.806666"),
        "2026-06-01T04:07:12+02:00": parse_utc("2026-06-01T02:07:12"),
    }
    check(
        text.as_instant("v"),
        cases
        | dict.fromkeys(["n/a", "2026", "12:30", "2026-02-30T00:00:00Z", "", None]),
    )


def test_dates_and_numbers_are_parsed_strictly(check):
    check(
        text.as_date("v"),
        {"2024-02-29": day("2024-02-29")}
        | dict.fromkeys(["2026-02-29", "2026", "2026-1-1"]),
    )
    check(
        text.as_number("v"),
        {" -1.5 ": -1.5, "1e2": 100.0}
        | dict.fromkeys(["", "NaN", "Infinity", "1d", "n/a"]),
    )
    check(text.as_dollars("v"), {"6550": 65.5, "-1": -0.01, "6.5": None, "x": None})


def test_strip_removes_unicode_whitespace(check):
    check(text.strip("v"), {"\t\u00a0a b\u3000\r\n": "a b", " \n": "", None: None})


def test_rounding_is_half_away_from_zero(check, spark):
    cases = {
        0.0000005: 0.000001,
        -0.0000025: -0.000003,
        1.0000004999: 1.0,
        123456789.125: 123456789.125,
        None: None,
    }
    check(amounts.round_amount("v"), cases, "double")
    check(amounts.round_amount("v", 2), {1.005: 1.01, -2.675: -2.68}, "double")
    assert (
        math.copysign(
            1, spark.sql(f"SELECT {amounts.round_amount('-1E-9')}").first()[0]
        )
        == 1
    )


def test_totals_do_not_depend_on_partitioning(spark):
    df = spark.range(20_000).selectExpr("id % 977 / 100 AS amount")
    totals = {
        aggregate(df.repartition(num_partitions), [], amounts.total("amount")).first()[
            0
        ]
        for num_partitions in (1, 3, 11)
    }
    assert totals == {sum(n % 977 for n in range(20_000)) / 100}


def test_business_date_handles_dst_transitions(check):
    cases = {
        parse_utc("2026-03-08T04:59:59"): day("2026-03-07"),
        parse_utc("2026-03-09T04:00:00"): day("2026-03-09"),
        parse_utc("2026-11-02T04:59:59"): day("2026-11-01"),
    }
    check(calendar.business_date("v", DEFAULTS), cases, "timestamp")


def test_local_times_use_offset_before_dst_transition(check):
    cases = {
        "2026-03-08 02:30:00": parse_utc("2026-03-08T07:30:00"),
        "2026-11-01 01:30:00": parse_utc("2026-11-01T05:30:00"),
        "2026-01-15 24:00:00": parse_utc("2026-01-15T05:00:00"),
        "2026-01-15 9pm": parse_utc("2026-01-15T05:00:00"),
    }
    check(
        calendar.local_to_timestamp(
            "to_date(left(v, 10))", "substr(v, 12)", "'America/New_York'"
        ),
        cases,
    )


def test_landing_paths(check):
    cases = {
        "https://a.example/A%20b/?x=/y#z": "/A%20b/",
        "http://a.example": "/",
        "https://a.example?next=/x": "/",
    }
    check(
        urls.landing_path("v"),
        cases | dict.fromkeys(["HTTPS://a.example/x", "https:///x", "/x", "", None]),
    )


def test_extract_query_param_returns_first_non_empty_value(check):
    check(
        urls.extract_query_param("v", "q"),
        {"/?q=&q=a+b&q=c": "a+b", "/?faq=1": None, "/?x=1&q=a#b": "a"},
    )


def test_form_decoding_matches_standard_library(check):
    def decode_with_stdlib(value: str) -> str | None:
        try:
            return unquote_plus(value, errors="strict")
        except UnicodeDecodeError:
            return None

    rng = random.Random(3)
    tokens = "a + % %2 %2B %25 41 %c3 %A9 %C3%A9 é 🎨 %EF%BF%BD %ED%A0%80 %zz".split()
    values = {
        "".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(1500)
    } | {"100%", "\ufffd"}
    check(
        urls.decode_form_value("v"),
        {value: decode_with_stdlib(value) for value in values},
    )


def test_pseudonyms(check):
    # The email address is synthetic.
    digest = hashlib.sha256("zoë@mail.example".encode()).hexdigest()
    check(
        pseudonyms.email_hash("' '", "v"),
        {"\tZOË@Mail.Example\n": digest, "  ": None, None: None},
    )
    surrogate = "woo-cust-" + hashlib.sha256(b"woo-customer:7").hexdigest()[:32]
    check(pseudonyms.account_surrogate("v"), {7: surrogate, None: None}, "bigint")
