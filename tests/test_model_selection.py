"""Tests for the ensemble models at full-size settings, evaluated on held-out rows."""

import numpy as np
import pytest

from hearthcast.models import selection
from hearthcast.plans import features_sql, models
from hearthcast.plans.features import load_training_table
from hearthcast.schema import INDICATORS, PRICE, SERIES_KEY
from tests.brute_force import DenseLeastSquares, to_records, scores
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows, run_sql, write_tables

FEATURES = ["year", PRICE, "observations", *INDICATORS]


@pytest.fixture(scope="module")
def table(sample):
    return run_sql(features_sql.TRAINING_TABLE, sample).to_pandas()


def test_holdout_labels_do_not_leak_into_random_forest(spark, odd, tmp_path):
    tables = generate_edge_case_tables()
    tables["housing_prices"] = [
        (
            area,
            dwelling_type,
            year,
            price * 3 if price and year == 2016 else price,
            sales,
        )
        for area, dwelling_type, year, price, sales in tables["housing_prices"]
    ]
    assert_rows(
        models.random_forest_fit(spark, write_tables(tmp_path, **tables)),
        models.random_forest_fit(spark, odd),
    )


def test_tie_selects_linear_model_and_refit_includes_holdout_year(
    spark, sample, table, monkeypatch
):
    tied_scores_df = spark.createDataFrame(
        [(name, 1.0) for name in reversed(selection.MODEL_NAMES)],
        "model string, rmse double",
    )
    monkeypatch.setattr(selection, "compare_models", lambda table: tied_scores_df)
    training_table = load_training_table(spark, sample)

    name, model, _ = selection.refit_best(training_table)

    expected_pdf = table.query("year == 2016").assign(
        prediction=DenseLeastSquares(table.dropna(), FEATURES).predict
    )
    columns = [*SERIES_KEY, "prediction"]
    assert name == "linear"
    assert_rows(
        model.predict(training_table.latest()).select(*columns),
        to_records(expected_pdf, columns),
        tolerance=1e-7,
    )


def test_empty_training_set_yields_null_metrics_and_selects_linear_model(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    tables["area_indicators"] = [
        (name, area, *[None] * 7, 1.0, 2.0)
        for name, area, *_ in tables["area_indicators"]
    ]
    table = load_training_table(spark, write_tables(tmp_path, **tables))
    n_test = table.test().count()
    assert n_test

    expected_metrics = [
        (name, 0, n_test, None, None, None) for name in selection.MODEL_NAMES
    ]
    assert_rows(selection.compare_models(table), expected_metrics)
    assert_rows(
        selection.backtest(table, [2014, 2015]),
        [(2014, 0, 0, *[None] * 3), (2015, 0, n_test, *[None] * 3)],
    )
    assert_rows(
        selection.search_forest_depth(table, [2, 5]),
        [(2, 0, 0, None, False), (5, 0, 0, None, False)],
    )
    name, model, _ = selection.refit_best(table)
    assert name == "linear"
    # The refit still has training rows because it includes the holdout year.
    assert_rows(
        model.predict(table.latest()).where("complete <> (prediction IS NOT NULL)"), []
    )
