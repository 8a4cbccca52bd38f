"""Test panel queries, audits and updates on synthetic tables against hand-calculated expected values."""

import math
from datetime import UTC, datetime

import pytest

from hearthcast.plans import audits, features, panel, summaries, updates
from hearthcast.schema import (
    FAMILY_COUNT,
    FAMILY_SIZE,
    INDICATORS,
    MEASURES,
    NATIONAL_AREA,
)
from tests.support import FLATS, HOUSES, assert_rows, running_ahead, write_tables

A, B = ("01_A", HOUSES), ("02_B", FLATS)

# A has no 2014 row and one duplicate row. B is missing a price and a sale count, and its area key is
# spelled differently in STATISTICS.
PRICES = [
    (*A, 2012, 100.0, 1.0),
    (*A, 2013, 200.0, 2.0),
    (*A, 2015, 400.0, 0.0),
    (*A, 2016, 500.0, 4.0),
    (*A, 2016, 500.0, 4.0),
    (*B, 2015, math.nan, 5.0),
    (*B, 2016, 60.0, None),
]
# Every indicator for A is 1 from 2012 onward. Jobs has a second row; the two sum to the price divided by 100.
STATISTICS = [
    *[(name, "01_A", *[None] * 4, *[1.0] * 5) for name in INDICATORS],
    ("jobs", "01_A", *[None] * 5, 1.0, None, 3.0, 4.0),
    ("jobs", "02 B", *[None] * 8, 9.0),
    ("jobs", "B", *[None] * 9),
]
FAMILIES = [(FAMILY_COUNT, "01_A", *[None] * 8, 7.0)] * 2 + [
    (FAMILY_SIZE, "02_B", *[None] * 7, 2.5, None)
]
# Columns: year, county, land area, population, stored ratio. Parsed as a time, 7.75 is 495 minutes or 0.34375 days.
POPULATION = [
    (2016, "01 Other name", 10.0, 50, 5.0),
    (2016, "01 Other name", 10.0, 50, 5.0),
    (2016, "02 B", 4.0, 31, 0.34375),
    (2016, "2 C", 0.34375, 11, 11 / 7.75),
    (2016, "ALL AREAS", 20.0, 100, 1.0),
    (2015, "02 B", 0.0, None, 1.0),
]
# Columns: revision ID, release day, then the revised row. Revision 2 has a higher ID than 1 but was released earlier.
REVISIONS = [
    (1, 9, *A, 2013, None, None),
    (2, 8, *A, 2013, 222.0, 2.0),
    (3, 1, *B, 2015, 50.0, 5.0),
    (4, 1, *B, 2017, 70.0, 7.0),
    (1, 9, *A, 2013, None, None),
]
NUMERIC = ["year", *MEASURES, *INDICATORS]
JOBS = {2012: 1.0, 2013: 2.0, 2014: 1.0, 2015: 4.0, 2016: 5.0}


def make_sparse_vector(year: int, price: float, sales: float) -> tuple:
    dense = [
        float(year),
        price,
        sales,
        *[JOBS[year] if name == "jobs" else 1.0 for name in INDICATORS],
        1.0,
        1.0,
    ]
    return (
        36,
        [index for index, value in enumerate(dense) if value],
        [value for value in dense if value],
    )


# Per year: number of areas with a price, how many of them report the indicator, and the coverage ratio.
PRICE_COVERAGE_BY_YEAR = {
    2012: (1, 1, 1.0),
    2013: (1, 1, 1.0),
    2015: (1, 1, 1.0),
    2016: (2, 1, 0.5),
}

EXPECTED = {
    panel.series_coverage: [(*A, 5, 5, 5)],
    panel.family_panel: [(*A, 2016, 500.0, 4.0, None, 14.0)] * 2
    + [(*B, 2015, None, 5.0, 2.5, None)],
    panel.density_price_panel: [
        (*A, 2012, 100.0, None, None, None),
        (*A, 2013, 200.0, None, None, None),
        (*A, 2015, 400.0, None, None, None),
        (*A, 2016, 500.0, 50, 10.0, 5.0),
        (*B, 2015, None, None, None, None),
        (*B, 2016, 60.0, 31, 4.0, 7.75),
    ],
    panel.backward_fill: [*PRICES[:4], (*B, 2015, 60.0, 5.0), (*B, 2016, 60.0, None)],
    panel.temporal_split: [
        (*A, 2012, 100.0, 1.0, "train"),
        (*A, 2013, 200.0, 2.0, "train"),
        (*A, 2015, 400.0, 0.0, "test"),
        *[(*A, 2016, 500.0, 4.0, "score")] * 2,
        (*B, 2015, None, 5.0, "test"),
        (*B, 2016, 60.0, None, "score"),
    ],
    features.ordered_categories: [("01_A", 0), ("02_B", 1), (HOUSES, 2), (FLATS, 3)],
    features.feature_matrix: [
        (*A, 2012, "train", 200.0, *make_sparse_vector(2012, 100.0, 1.0)),
        (*A, 2013, "train", None, *make_sparse_vector(2013, 200.0, 2.0)),
        (*A, 2015, "test", 500.0, *make_sparse_vector(2015, 400.0, 0.0)),
        (*A, 2016, "score", None, *make_sparse_vector(2016, 500.0, 4.0)),
    ],
    features.feature_names: [
        ("one_hot_encode", 0, "area", "01_A"),
        ("one_hot_encode", 1, "area", "02_B"),
        ("one_hot_encode", 2, "information", FLATS),
        ("one_hot_encode", 3, "information", HOUSES),
        *[
            ("feature_matrix", index, "numeric", name)
            for index, name in enumerate(NUMERIC)
        ],
        ("feature_matrix", 34, "area", "01_A"),
        ("feature_matrix", 35, "information", HOUSES),
    ],
    # There were no sales in 2015, so the 2016 price change has zero weight.
    summaries.price_index: [
        (HOUSES, 2012, 0, None, 100.0),
        (HOUSES, 2013, 1, 1.0, 200.0),
        *[(HOUSES, year, 0, None, 200.0) for year in (2014, 2015, 2016)],
        (FLATS, 2016, 0, None, 100.0),
    ],
    # Next-year price growth is 100% when jobs is 1 and 25% when jobs is 4, giving a correlation of -1.
    summaries.indicator_price_correlation: [
        (
            (HOUSES, name, 4, 1.0, 2, -1.0)
            if name == "jobs"
            else (HOUSES, name, 4, None, 2, None)
        )
        for name in INDICATORS
    ],
    audits.series_attrition: [(*A, 4, 4, 4, 4, "kept"), (*B, 2, 1, 0, 0, "sparse")],
    audits.area_key_mismatches: [("02_B", 2, "02 B")],
    audits.indicator_coverage: [
        (
            name,
            year,
            (year >= 2012) + ((name, year) == ("jobs", 2016)),
            *PRICE_COVERAGE_BY_YEAR.get(year, (0, 0, None)),
        )
        for name in INDICATORS
        for year in range(2008, 2017)
    ],
    audits.leakage_audit: [
        (*A, 2013, None, 400.0, 200.0, 200.0),
        (*A, 2016, None, 500.0, 500.0, 500.0),
        (*B, 2015, 60.0, 60.0, None, 500.0),
        (*B, 2016, None, 60.0, 60.0, 60.0),
    ],
    audits.population_ratio_audit: [
        *[(2016, "01 Other name", 5.0, 5.0, "ok")] * 2,
        (2016, "02 B", 0.34375, 7.75, "ratio_corrupt"),
        (2016, "2 C", 11 / 7.75, 32.0, "area_corrupt"),
        (2016, "ALL AREAS", 1.0, 5.0, "other"),
        (2015, "02 B", 1.0, None, "unknown"),
    ],
    audits.population_total_check: [
        (2016, 3, 0, 92, 100, 8),
        (2015, 1, 1, None, None, None),
    ],
    updates.price_upsert: [
        (*A, 2012, 100.0, 1.0, None),
        (*A, 2013, None, None, 1),
        (*A, 2015, 400.0, 0.0, None),
        (*A, 2016, 500.0, 4.0, None),
        (*B, 2015, 50.0, 5.0, 3),
        (*B, 2016, 60.0, None, None),
        (*B, 2017, 70.0, 7.0, 4),
    ],
    updates.incremental_label_refresh: [
        (*A, 2012, "update", None, 100.0, 1.0),
        (*A, 2013, "update", None, 100.0, 1.0),
        (*B, 2015, "update", 60.0, 50.0, 5.0),
        (*B, 2016, "update", 70.0, 60.0, 5.0),
        (*B, 2017, "insert", None, 70.0, 7.0),
    ],
    updates.stream_latest_prices: [
        (*A, 2013, None, None, 1, 2),
        (*B, 2015, 50.0, 5.0, 3, 1),
        (*B, 2017, 70.0, 7.0, 4, 1),
    ],
    updates.stream_national_rollup: [
        (2012, NATIONAL_AREA, HOUSES, 1, 100.0, 1.0),
        (2013, NATIONAL_AREA, HOUSES, 0, None, None),
        (2015, NATIONAL_AREA, HOUSES, 1, 400.0, 0.0),
        (2016, NATIONAL_AREA, HOUSES, 1, 500.0, 4.0),
        (2015, NATIONAL_AREA, FLATS, 1, 50.0, 5.0),
        (2016, NATIONAL_AREA, FLATS, 1, 60.0, None),
        (2017, NATIONAL_AREA, FLATS, 1, 70.0, 7.0),
    ],
    updates.stream_series_coverage: [(*A, 4, 3, "kept"), (*B, 1, 3, "gained")],
    updates.stream_indicator_totals: [
        *[
            (name, "01_A", year, 1.0, 1)
            for name in INDICATORS
            if name != "jobs"
            for year in JOBS
        ],
        *[
            ("jobs", "01_A", year, total, 1 + (total > 1))
            for year, total in JOBS.items()
        ],
        ("jobs", "02 B", 2016, 9.0, 1),
    ],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("panel"),
        housing_prices=PRICES,
        area_indicators=STATISTICS,
        family_stats=FAMILIES,
        area_population=POPULATION,
        price_revisions=[
            (rev_id, datetime(2017, 1, day, tzinfo=UTC), *row)
            for rev_id, day, *row in REVISIONS
        ],
    )
    with running_ahead(spark, data_dir, EXPECTED) as result_of:
        yield result_of


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(result_of, query):
    assert_rows(result_of(query), EXPECTED[query])
