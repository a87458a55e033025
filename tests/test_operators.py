"""Tests comparing the generic operators with brute-force results on random and edge-case inputs."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import desc

from seatledger.operators.allocation import with_weights
from seatledger.operators.forest import with_root_ancestor
from seatledger.operators.json_objects import with_parsed_json
from seatledger.operators.medians import trailing_medians
from seatledger.operators.prefixes import with_longest_prefix
from seatledger.operators.ranking import build_crosswalk, mode_per_key, top_n_rows
from seatledger.operators.relational import (
    join_skewed,
    merge_metrics_by_key,
    create_local_table,
)
from seatledger.operators.running import allocate_fifo, with_running_totals
from tests.rows import collect_by_key


def test_running_totals_accumulate_across_slices_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([*"aaaaaabc", None]), sort_key, rng.randint(-2, 9))
        for sort_key in rng.sample(range(10_000), 600)
    ]
    df = create_local_table(spark, rows, "team string, turn int, n int").repartition(5)
    totals_df = with_running_totals(
        df, ["team"], [desc("turn")], {"rank": "1", "ahead": "n"}, slice_rows=7
    )
    expected = {}
    for group_key, sort_key, _ in rows:
        preceding_values = [
            n
            for row_group, row_sort_key, n in rows
            if row_group == group_key and row_sort_key > sort_key
        ]
        expected[group_key, sort_key] = (len(preceding_values), sum(preceding_values))
    assert collect_by_key(totals_df, "team turn", "rank ahead") == expected


def test_allocate_fifo_matches_unit_by_unit_pairing(spark):
    rng = random.Random(2)

    def make_rows(prefix: str, group_keys: str) -> list[tuple]:
        quantities = (-1, 0, 1, 1, 2, 3, 40)
        return [
            (
                rng.choice(group_keys),
                f"{prefix}{n}",
                rng.randint(0, 5),
                rng.choice(quantities),
            )
            for n in range(200)
        ]

    def expand_units(rows: list[tuple], group_key: str) -> list[str]:
        queue = sorted(
            (sort_key, item, quantity)
            for row_group, item, sort_key, quantity in rows
            if row_group == group_key
        )
        return [item for _, item, quantity in queue for _ in range(quantity)]

    supply_rows = make_rows("g", "aaabc")
    demand_rows = make_rows("t", "aaabd")
    schema = "team string, item string, turn bigint, units bigint"
    allocations_df = allocate_fifo(
        create_local_table(spark, supply_rows, schema),
        create_local_table(spark, demand_rows, schema),
        "team",
        2,
    )
    expected = Counter(
        pair
        for group_key in "abcd"
        for pair in zip(
            expand_units(supply_rows, group_key), expand_units(demand_rows, group_key)
        )
    )
    assert collect_by_key(allocations_df, "giver taker", "units") == expected


def test_allocate_fifo_does_not_enumerate_large_quantities(spark):
    schema = "team string, item string, turn bigint, units bigint"
    supply_df = create_local_table(
        spark, [("a", "g1", 0, 10**15), ("a", "g2", 0, 5)], schema
    )
    demand_df = create_local_table(
        spark, [("a", "t1", 1, 2), ("a", "t2", 2, 10**15)], schema
    )
    assert collect_by_key(
        allocate_fifo(supply_df, demand_df, "team"), "giver taker", "units"
    ) == {
        ("g1", "t1"): 2,
        ("g1", "t2"): 10**15 - 2,
        ("g2", "t2"): 2,
    }


@pytest.mark.parametrize("size", [0, 1, 17, 900])
def test_trailing_medians_are_exact(spark, size):
    rng = random.Random(size)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(120)]
    observations = [
        (
            rng.choice("aaaab"),
            rng.choice(days),
            rng.choice([None, 0.0, 1.0, rng.uniform(-9, 9), rng.random()]),
        )
        for _ in range(size)
    ]
    query_points = [(series, day) for series in "abcc" for day in days]
    medians_df = trailing_medians(
        create_local_table(
            spark, observations, "series string, day date, value double"
        ),
        create_local_table(spark, query_points, "series string, day date"),
        ["series"],
        days=30,
    )
    expected = {}
    for series, day in query_points:
        window = [
            v
            for row_series, row_date, v in observations
            if row_series == series
            and v is not None
            and 1 <= (day - row_date).days <= 30
        ]
        if window:
            expected[series, day] = (len(window), statistics.median(window))
    assert collect_by_key(medians_df, "series day", "size median") == expected


def test_weights_fall_back_to_equal_shares(spark):
    lines = [
        ("a", 1, 30.0),
        ("a", 2, 10.0),
        ("zero", 3, 0.1),
        ("zero", 4, 0.2),
        ("zero", 5, -0.3),
        ("orphan", 6, 1.0),
    ]
    groups_df = create_local_table(spark, [("a",), ("zero",), ("empty",)], "k string")
    weighted_df = with_weights(
        create_local_table(spark, lines, "k string, line int, price double"),
        groups_df,
        ["k"],
        "price",
    )
    assert collect_by_key(weighted_df, "line", "weight") == pytest.approx(
        {1: 0.75, 2: 0.25, 3: 1 / 3, 4: 1 / 3, 5: 1 / 3}
    )


def test_ancestor_traversal_stops_at_root_or_max_depth(spark):
    edges_df = create_local_table(
        spark, [(1, 0), (2, 1), (3, 2), (4, 3), (8, 9), (9, 8)], "node int, parent int"
    )
    assert collect_by_key(
        with_root_ancestor(edges_df, "node", "parent", 3), "node", "ancestor depth"
    ) == {
        1: (0, 1),
        2: (0, 2),
        3: (0, 3),
        4: (1, 3),
        8: (9, 3),
        9: (8, 3),
    }


def test_longest_prefix_with_wildcards_and_special_characters(spark):
    long_name = "Search | Local | A very long name of a metro"
    patterns = [
        ("NY", "b"),
        ("NY", "a"),
        ("NYC", "c"),
        ("Promo_X", "d"),
        ("%Gift", "e"),
        ("a.b\\(", "f"),
        (None, "g"),
    ]
    patterns += [("🎨_é", "h"), (long_name, "i")]
    expected = {
        "NYlon": ("NY", "a"),
        "NYC Gift": ("%Gift", "e"),
        "NYC": ("NYC", "c"),
        "nyc": (None, None),
        "Promo\nX": ("Promo_X", "d"),
        "PromoX": (None, None),
        "a.b\\(!": ("a.b\\(", "f"),
        "axb\\(": (None, None),
        "🎨🎨été": ("🎨_é", "h"),
        long_name + "!": (long_name, "i"),
        long_name[:-1]: (None, None),
        "": (None, None),
        None: (None, None),
    }
    names_df = create_local_table(spark, [(name,) for name in expected], "name string")
    matched_df = with_longest_prefix(
        names_df,
        "name",
        create_local_table(spark, patterns, "p string, label string"),
        "p",
        "label",
    )
    assert collect_by_key(matched_df, "name", "p label") == expected


def test_parses_only_well_formed_json_objects(spark):
    # Synthetic inputs that are deliberately not valid JSON objects.
    invalid_inputs = [None, "", "null", "12", "[]", '[{"a":1}]', '"{}"']
    invalid_inputs += ['{"a":1', '{"a":1} x', '{"a":1},{"a":2}', "{'a':1}"]
    invalid_inputs += [
        '{"a":7}] junk',
        '{"a":9,"x":NaN}',
        '{"a":1},{"_seal":"1"}]',
        '{"a":-Infinity}',
    ]
    valid_cases = {
        "{}": (None,),
        ' {"a":12} ': ("12",),
        '{"a":{"b":[1]}}': ('{"b":[1]}',),
        '{"z":[],"a":"x"}': ("x",),
    }
    json_df = create_local_table(
        spark, [(text,) for text in [*invalid_inputs, *valid_cases]], "text string"
    )
    parsed = {
        row.text: row.parsed
        for row in with_parsed_json(json_df, "text", ["a"], "parsed").collect()
    }
    assert parsed == {**dict.fromkeys(invalid_inputs), **valid_cases}


def test_mode_per_key_ignores_nulls_and_breaks_ties_by_value(spark):
    rows = [
        (1, "x"),
        (1, "y"),
        (1, "y"),
        (2, None),
        (2, None),
        (2, "y"),
        (3, "y"),
        (3, "x"),
        (4, None),
    ]
    df = create_local_table(spark, rows, "k int, v string")
    assert collect_by_key(mode_per_key(df, ["k"], "v"), "k", "v") == {
        1: "y",
        2: "y",
        3: "x",
    }


def test_lookup_join_does_not_match_null_keys_or_duplicate_rows(spark):
    mapping_df = create_local_table(
        spark, [("a", 2), ("a", 1), (None, 3)], "id string, target int"
    )
    df = create_local_table(spark, [("a",), ("b",), (None,)], "id string")
    joined_df = join_skewed(df, build_crosswalk(mapping_df, "id", "target"), "id")
    assert collect_by_key(joined_df, "id", "target") == {"a": 1, "b": None, None: None}


def test_merge_metrics_by_key_fills_zeros_and_matches_null_keys(spark):
    left_df = create_local_table(spark, [("a", -1), (None, 2)], "k string, x int")
    right_df = create_local_table(
        spark, [("b", 0.5), (None, 1.5)], "k string, y double"
    )
    assert collect_by_key(
        merge_metrics_by_key(["k"], left_df, right_df), "k", "x y"
    ) == {"a": (-1, 0.0), "b": (0, 0.5), None: (2, 1.5)}


def test_top_n_rows_are_ranked_in_sort_order(spark):
    assert collect_by_key(
        top_n_rows(spark.range(100), "id % 10 DESC, id", 3), "place", "id"
    ) == {1: 9, 2: 19, 3: 29}
