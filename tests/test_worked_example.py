"""Test the pipeline against explicit expected results on a panel small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from hearthcast import ForecastSettings
from hearthcast.operators import explorer, reshape, series, summaries
from hearthcast.operators.training import TrainingTable, build_history
from hearthcast.schema import (
    FAMILY_MEASURES,
    PANEL_KEY,
    MEASURES,
    PRICE,
    PRICE_COLUMNS,
    RESPONSE,
    SchemaError,
)
from tests.support import FLATS, HOUSES, assert_rows, create_df

YEARS = (2013, 2014, 2015, 2016)
MISSING_PRICE = (None, None)

# Price and sale count per year.
PRICES = {
    ("Alpha", FLATS): [MISSING_PRICE, MISSING_PRICE, (900, 4), (950, 5)],
    ("Alpha", HOUSES): [(1000, 10), (1100, 12), MISSING_PRICE, (1300, 14)],
    ("Beta", FLATS): [MISSING_PRICE, (2000, 20), (2100, 21), (2200, 22)],
    ("Beta", HOUSES): [(1500, 5), (1600, 6), (1700, 7), (1800, 8)],
    ("Delta", FLATS): [(500, 1), (510, 1), (520, 1), (530, 1)],
    ("Gamma", FLATS): [(3000, 30), (3100, 31), (3200, 32), (3300, 33)],
    ("Gamma", HOUSES): [MISSING_PRICE, MISSING_PRICE, MISSING_PRICE, MISSING_PRICE],
}

STATISTICS = [
    ("num_of_families", "Alpha", 100, 110, 120, 130),
    ("avg_size_of_family", "Alpha", 2.8, 2.7, None, 2.5),
    ("num_of_families", "Beta", 200, 210, 220, 230),
    ("num_of_families", "Beta", 1, 1, 1, 1),
    ("avg_size_of_family", "Beta", 3.0, 3.0, 2.9, 2.9),
    ("num_of_families", "Gamma", 300, None, 320, 330),
    ("avg_size_of_family", "Gamma", 2.4, None, 2.3, 2.2),
    ("never_reported", "Gamma", None, None, None, None),
]

# Panel key, label and filled price, followed by the label and filled price in compat mode.
LABELLED = [
    ("Alpha", HOUSES, 2013, 1100.0, 1000.0, 1100.0, 1000.0),
    ("Alpha", HOUSES, 2014, None, 1100.0, 1100.0, 1100.0),
    ("Alpha", HOUSES, 2015, 1300.0, 1100.0, 1300.0, 1100.0),
    ("Alpha", HOUSES, 2016, None, 1300.0, 1300.0, 1300.0),
    ("Beta", FLATS, 2013, 2000.0, None, 2000.0, 1300.0),
    ("Beta", FLATS, 2014, 2100.0, 2000.0, 2100.0, 2000.0),
    ("Beta", FLATS, 2015, 2200.0, 2100.0, 2200.0, 2100.0),
    ("Beta", FLATS, 2016, None, 2200.0, 2200.0, 2200.0),
    ("Beta", HOUSES, 2013, 1600.0, 1500.0, 1600.0, 1500.0),
    ("Beta", HOUSES, 2014, 1700.0, 1600.0, 1700.0, 1600.0),
    ("Beta", HOUSES, 2015, 1800.0, 1700.0, 1800.0, 1700.0),
    ("Beta", HOUSES, 2016, None, 1800.0, 1800.0, 1800.0),
    ("Gamma", FLATS, 2013, None, 3000.0, 3200.0, 3000.0),
    ("Gamma", FLATS, 2015, 3300.0, 3200.0, 3300.0, 3200.0),
    ("Gamma", FLATS, 2016, None, 3300.0, 3300.0, 3300.0),
]


@pytest.fixture(scope="module")
def prices(spark):
    rows = [
        (*key, year, *measures)
        for key, yearly_measures in PRICES.items()
        for year, measures in zip(YEARS, yearly_measures)
    ]
    return create_df(spark, rows, PRICE_COLUMNS)


@pytest.fixture(scope="module")
def statistics(spark):
    return create_df(
        spark,
        STATISTICS,
        {
            "information": "string",
            "area": "string",
            **{f"y{y}": "double" for y in YEARS},
        },
    )


@pytest.fixture(scope="module")
def history(prices, statistics):
    return build_history(prices, statistics, ForecastSettings(indicators=None))


def test_row_counts_of_each_step(prices, statistics, history):
    assert reshape.unpivot_years(statistics).count() == 25
    assert reshape.pivot_indicators(statistics, FAMILY_MEASURES).count() == 11
    assert series.drop_sparse_series(prices).count() == 20
    assert history.count() == 15
    assert history.columns == [*PANEL_KEY, *MEASURES, *FAMILY_MEASURES]


@pytest.mark.parametrize("compat", [False, True])
def test_labels_and_forward_filled_prices(prices, statistics, history, compat):
    table = TrainingTable.build(
        prices, statistics, ForecastSettings(indicators=FAMILY_MEASURES, compat=compat)
    )
    expected = [row[:3] + row[5:] if compat else row[:5] for row in LABELLED]
    assert_rows(table.filled().select(*PANEL_KEY, RESPONSE, PRICE), expected)
    assert_rows(table.unfilled().select(*history.columns), history)


@pytest.mark.parametrize(("compat", "label"), [(False, None), (True, 3000.0)])
def test_labels_cross_series_boundaries_only_in_compat_mode(
    prices, statistics, compat, label
):
    is_beta_houses = (F.col("area") == "Beta") & (F.col("information") == HOUSES)
    truncated_df = prices.filter(~is_beta_houses | (F.col("year") < 2016))
    table = TrainingTable.build(
        truncated_df,
        statistics,
        ForecastSettings(indicators=FAMILY_MEASURES, compat=compat),
    )
    assert_rows(
        table.in_years(2015).filter(is_beta_houses).select(RESPONSE), [(label,)]
    )


def test_national_rollup_ignores_nulls(history):
    rollup_df = summaries.national_rollup(history).drop("area", "n_priced")
    incomplete_groups_df = rollup_df.filter(
        f"IF(information = '{FLATS}', year < 2015, year = 2015)"
    )
    expected = [
        (2013, FLATS, 3000.0, 30.0, 2.7, 501.0),
        (2014, FLATS, 2000.0, 20.0, 3.0, 211.0),
        (2015, HOUSES, 1700.0, 7.0, 2.9, 341.0),
    ]
    assert_rows(incomplete_groups_df, expected)


def test_axis_margin_uses_largest_series_stddev(history):
    expected = [
        ("Alpha", "both", 1000.0, 1300.0, 152.7525, 694.4950, 1605.5050),
        ("Beta", "both", 1500.0, 2200.0, 129.0994, 1241.8011, 2458.1989),
        ("Gamma", "both", 3000.0, 3300.0, 152.7525, 2694.4950, 3605.5050),
    ]
    assert_rows(
        explorer.chart_range(history, "price").filter("house_type = 'both'"),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "step",
    [
        series.drop_sparse_series,
        lambda df: series.fill_forward(df, MEASURES),
        lambda df: series.fill_backward(df, MEASURES),
    ],
    ids=["clean", "fill forward", "fill backward"],
)
def test_step_is_idempotent(prices, step):
    assert_rows(step(step(prices)), step(prices))


def test_rejects_indicator_that_shadows_panel_column(prices, statistics):
    with pytest.raises(SchemaError, match="Year"):
        build_history(prices, statistics, ForecastSettings(indicators=("Year",)))


def test_holdout_year_must_precede_score_year():
    with pytest.raises(ValueError, match="before"):
        ForecastSettings(test_year=2016, score_year=2016)
