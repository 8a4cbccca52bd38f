"""Test operators over a globally sorted table against plain Python reference implementations."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hearthcast.operators import encoding, skew, summaries
from hearthcast.operators.ordering import BLOCK, SortedTable, add_row_numbers
from hearthcast.operators.skew import collapse_duplicates, expand_duplicates
from hearthcast.plans import shared_sql
from hearthcast.plans.summaries import approx_indicator_profile, approx_price_quantiles
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    run_sql,
    get_sample_dir,
    write_tables,
)


@pytest.fixture(autouse=True)
def many_blocks(as_if_large, configure):
    configure({"spark.sql.shuffle.partitions": "13"})


@pytest.mark.parametrize("share_known", [0.0, 0.04, 0.6])
def test_shift_and_forward_fill_cross_all_null_blocks(spark, share_known):
    rng = random.Random(3)
    distinct_rows = [
        (key, float(key) if rng.random() < share_known else None) for key in range(120)
    ]
    rows = [row for row in distinct_rows for _ in range(rng.choice([1, 1, 2, 5]))]
    next_values = [value for _, value in rows[1:]] + [None]

    def forward_fill(values) -> list:
        return list(
            itertools.accumulate(
                values, lambda last, value: last if value is None else value
            )
        )

    shuffled_df = create_df(
        spark, rng.sample(rows, len(rows)), {"key": "int", "a.value": "double"}
    )
    table = SortedTable.of(collapse_duplicates(shuffled_df), ["key"])
    result = (
        table.with_column("next", F.col("`a.value`"))
        .shift_up("next")
        .fill_down(["a.value", "next"])
        .rows
    )

    assert table.blocks.select(BLOCK).distinct().count() > 10
    assert (
        get_physical_plan(result).count("Exchange")
        - get_physical_plan(result).count("BroadcastExchange")
        == 1
    )
    assert_rows(
        expand_duplicates(result),
        zip(
            [key for key, _ in rows],
            forward_fill(value for _, value in rows),
            forward_fill(next_values),
        ),
    )


def test_row_numbers_follow_code_point_order_and_restart_per_group(spark):
    df = create_df(
        spark,
        itertools.product("ab", EDGE_CASE_NAMES),
        {"group": "string", "name": "string"},
    )
    expected = [
        (group, name, row_number)
        for group in "ab"
        for row_number, name in enumerate(sorted(EDGE_CASE_NAMES))
    ]
    assert_rows(add_row_numbers(df, ["name"], "number", within="group"), expected)


def test_vocabulary_too_large_to_broadcast_uses_sort_merge_join(spark, monkeypatch):
    schema = {"name": "string", "number": "int", "kind": "string"}
    vocabulary = encoding.Vocabulary.fit(
        create_df(spark, [(name, 1, "k") for name in EDGE_CASE_NAMES], schema)
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)

    encoded_df = vocabulary.one_hot_encode(
        create_df(spark, [("NA", 1, "k"), ("unseen", 2, "k"), (None, 3, None)], schema)
    )

    n_features = len(EDGE_CASE_NAMES) + 1
    expected = [
        (1, n_features, [sorted(EDGE_CASE_NAMES).index("NA"), n_features - 1]),
        (2, n_features, [n_features - 1]),
        (3, n_features, []),
    ]
    assert get_physical_plan(encoded_df).count("SortMergeJoin") == 1
    assert_rows(encoded_df.select("number", "n_features", "positions"), expected)


def test_one_hot_encoding_skips_nulls_and_unseen_values_without_interpreted_expressions(
    spark,
):
    schema = {"name": "string", "kind": "string"}
    rows = [("a", "a"), ("a", "a"), ("", None), (None, "b"), (None, None)]
    vocabulary = encoding.Vocabulary.fit(create_df(spark, rows, schema))

    encoded_df = vocabulary.one_hot_encode(
        create_df(spark, [*rows, ("unseen", "a")], schema)
    )

    positions = [[1, 2], [1, 2], [0], [3], [], [2]]
    assert "lambdafunction" not in get_physical_plan(encoded_df)
    assert_rows(
        encoded_df,
        [
            (*row, 4, active_indices)
            for row, active_indices in zip([*rows, ("unseen", "a")], positions)
        ],
    )
    assert_rows(vocabulary.one_hot_encode(create_df(spark, [], schema)), [])


def test_weighted_median_of_group_spanning_blocks(spark):
    rng = random.Random(0)
    groups = {
        "large": [
            (float(rng.randrange(400)), float(rng.randrange(1, 9))) for _ in range(600)
        ],
        "even halves": [(float(value), 1.0) for value in range(100)],
        "heavy last": [*[(float(value), 1.0) for value in range(100)], (100.0, 101.0)],
        "single": [(-1.0, 0.1)],
    }
    expected = []
    for name, pairs in groups.items():
        total_weight = sum(weight for _, weight in pairs)
        candidates = [
            value
            for value, _ in pairs
            if 2 * sum(w for other, w in pairs if other <= value) >= total_weight
        ]
        expected.append((name, total_weight, min(candidates)))
    ignored_rows = [
        ("single", None, 5.0),
        ("single", 3.0, 0.0),
        ("weightless", 3.0, None),
    ]
    rows = [
        (name, *pair) for name, pairs in groups.items() for pair in pairs
    ] + ignored_rows
    df = create_df(spark, rows, {"group": "string", "x": "double", "w": "double"})
    assert_rows(summaries.weighted_quantile(df, ["group"], "x", "w", 0.5), expected)


def assert_quantiles(values: list[float], quantiles: dict[float, float]) -> None:
    values, rank_tolerance = sorted(values), 0.01 * len(values) + 1
    for probability, quantile in quantiles.items():
        min_rank = values.index(quantile) + 1
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= min_rank + values.count(quantile) - 1 + rank_tolerance
        )


@pytest.fixture(params=["sample", "odd", "large groups"])
def data_dir(request, odd, tmp_path) -> str:
    if request.param != "large groups":
        return odd if request.param == "odd" else get_sample_dir("sf0.01")
    # Use 30 times as many values as a sketch can store exactly.
    values = [(f"area {i}", float(i * 7_919 % 60_000) ** 2) for i in range(60_000)]
    prices = [(area, "flats", 2010, value, 1.0) for area, value in values]
    indicators = [("jobs", area, value, *[None] * 8) for area, value in values]
    return write_tables(tmp_path, housing_prices=prices, area_indicators=indicators)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    statement = f"""
        SELECT information, year, list(price_per_square_meter) FROM {shared_sql.DISTINCT_PRICES}
        WHERE price_per_square_meter IS NOT NULL GROUP BY ALL"""
    groups = {
        (house_type, year): prices
        for house_type, year, prices in collect_rows(run_sql(statement, data_dir))
    }
    for house_type, year, n_prices, *quantiles in collect_rows(
        approx_price_quantiles(spark, data_dir)
    ):
        prices = groups.pop((house_type, year))
        assert n_prices == len(prices)
        assert_quantiles(prices, dict(zip((0.1, 0.5, 0.9), quantiles, strict=True)))
    assert not groups


def test_indicator_profile_matches_exact_statistics_within_tolerance(spark, data_dir):
    cells = shared_sql.cells("area_indicators")
    statement = f"SELECT information, year, list(value), count(DISTINCT area) FROM {cells} GROUP BY ALL"
    groups = {
        (name, year): rest
        for name, year, *rest in collect_rows(run_sql(statement, data_dir))
    }
    profile = collect_rows(approx_indicator_profile(spark, data_dir))
    for name, year, n_cells, min_value, max_value, approx_areas, *quantiles in profile:
        values, n_areas = groups.pop((name, year))
        assert (n_cells, min_value, max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert approx_areas == pytest.approx(n_areas, rel=0.05, abs=2)
        assert_quantiles(values, dict(zip((0.05, 0.5, 0.95), quantiles, strict=True)))
    assert not groups
