"""Tests for the least-squares solver on collinear, poorly scaled, weighted and very small design matrices."""

import numpy as np
import pandas as pd
import pytest

from hearthcast.models.linear import fit_linear
from hearthcast.operators.skew import DUPLICATE_COUNT
from hearthcast.schema import PANEL_KEY
from tests.brute_force import DenseLeastSquares, to_records
from tests.support import pandas_to_spark, assert_rows


@pytest.fixture
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    keys = [
        (f"area {area}", dwelling_type, year)
        for area in range(20)
        for dwelling_type in "abc"
        for year in range(2008, 2015)
    ]
    rows = pd.DataFrame(keys, columns=list(PANEL_KEY)).sample(frac=0.7, random_state=0)
    rows["x"], rows["level"] = (
        rng.normal(size=len(rows)),
        rows["area"].str[5:].astype(float) / 7,
    )
    noise = rng.normal(size=len(rows))
    return rows.assign(
        response=3 * rows.x
        + 40 * rows.year
        + 50 * rows.level
        + 300 * (rows.information == "b")
        + noise
    )


def assert_predictions_match(
    spark, model, reference_model: DenseLeastSquares, rows: pd.DataFrame
) -> None:
    predictions_df = model.predict(pandas_to_spark(spark, rows)).select(
        *PANEL_KEY, "prediction"
    )
    assert_rows(
        predictions_df,
        to_records(
            rows.assign(prediction=reference_model.predict), predictions_df.columns
        ),
        tolerance=1e-8,
    )


def test_collinear_features_do_not_change_predictions(spark, rows, as_if_large):
    rows = rows.assign(
        **{"twice x": 2 * rows.x, "zero.`s": 0.0, "trend": rows.year * 0.1 + rows.level}
    )
    model = fit_linear(
        pandas_to_spark(spark, rows),
        ["year", "x", "level", "twice x", "zero.`s", "trend"],
    )

    assert_predictions_match(spark, model, DenseLeastSquares(rows, ["year", "x"]), rows)
    assert model.slopes["level"] == pytest.approx(0, abs=1e-6)


def test_slopes_are_numerically_stable_with_large_area_offsets(spark, rows):
    shifted = rows.assign(x=rows.x + 1e8 * rows.level)
    model = fit_linear(pandas_to_spark(spark, shifted), ["year", "x"])
    assert list(model.slopes.values()) == pytest.approx(
        DenseLeastSquares(rows, ["year", "x"]).slopes, rel=1e-6
    )


def test_weighting_by_duplicate_count_matches_repeated_rows(spark, rows):
    rows[DUPLICATE_COUNT] = np.random.default_rng(1).choice([1, 1, 2, 50], len(rows))
    reference_model = DenseLeastSquares(
        rows.loc[rows.index.repeat(rows[DUPLICATE_COUNT])], ["year", "x"]
    )
    assert_predictions_match(
        spark,
        fit_linear(pandas_to_spark(spark, rows), ["year", "x"]),
        reference_model,
        rows,
    )


def test_unseen_categories_use_mean_effect_and_missing_features_predict_null(
    spark, rows
):
    new_rows = pd.DataFrame(
        [
            ("elsewhere", "a", 2016, 1.0),
            ("area 3", "z", 2016, 1.0),
            ("area 3", "a", 2016, None),
        ],
        columns=[*PANEL_KEY, "x"],
    )
    model = fit_linear(pandas_to_spark(spark, rows), ["year", "x"])
    assert_predictions_match(
        spark, model, DenseLeastSquares(rows, ["year", "x"]), new_rows
    )


def test_fixed_effects_fit_one_row_per_area_exactly(spark, rows):
    one_per_area = rows.drop_duplicates("area")
    predictions_df = fit_linear(
        pandas_to_spark(spark, one_per_area), ["year", "x"]
    ).predict(pandas_to_spark(spark, one_per_area))
    assert_rows(
        predictions_df.select("area", "prediction"),
        to_records(one_per_area, ["area", "response"]),
    )


def test_high_cardinality_dwelling_types_and_areas_spanning_arrow_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    rng = np.random.default_rng(0)
    keys = [
        (area, f"type {type_id}", year)
        for area in "abc"
        for type_id in range(300)
        for year in range(2008, 2015)
    ]
    rows = pd.DataFrame(keys, columns=list(PANEL_KEY)).assign(
        x=rng.normal(size=len(keys))
    )
    rows["response"] = (
        3 * rows.x
        + 40 * rows.year
        + rows.information.str[5:].astype(int)
        + rng.normal(size=len(rows))
    )
    model = fit_linear(pandas_to_spark(spark, rows), ["year", "x"])
    assert_predictions_match(spark, model, DenseLeastSquares(rows, ["year", "x"]), rows)
