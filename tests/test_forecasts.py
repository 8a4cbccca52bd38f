"""Compare the linear model queries with a dense least-squares reference fit on the same rows."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from hearthcast.models.linear import LinearModel
from hearthcast.plans import features_sql, models, shared_sql, updates
from hearthcast.schema import INDICATORS, PANEL_KEY, MEASURES, PRICE, SALES, SERIES_KEY
from hearthcast.storage import read_latest_snapshot
from tests.brute_force import DenseLeastSquares, to_records, scores
from tests.support import pandas_to_spark, assert_rows, run_sql


@dataclass
class ReferenceForecast:
    """Reference linear forecast computed from a data directory's history and training table."""

    data_dir: str
    history: pd.DataFrame
    filled: pd.DataFrame

    @classmethod
    def of(
        cls,
        data_dir: str,
        statistics_table: str = "area_indicators",
        indicators=INDICATORS,
        compat: bool = False,
    ):
        history_sql = shared_sql.history(
            shared_sql.PRICES if compat else shared_sql.DISTINCT_PRICES,
            statistics_table,
            indicators,
        )
        filled_sql = shared_sql.filled(
            shared_sql.with_next_year_price(history_sql),
            (*MEASURES, *indicators),
            shared_sql.SERIES_WINDOW,
        )
        statements = f"FROM {history_sql}", (
            features_sql.TRAINING_TABLE_COMPAT if compat else f"FROM {filled_sql}"
        )
        return cls(
            data_dir,
            *[run_sql(statement, data_dir).to_pandas() for statement in statements],
        )

    @property
    def features(self) -> list[str]:
        return [name for name in self.history.columns if name not in SERIES_KEY]

    def examples(self, condition: str) -> pd.DataFrame:
        return self.filled.dropna().query(condition)

    def model(self, cutoff_year: int = 2015) -> DenseLeastSquares:
        return DenseLeastSquares(self.examples(f"year < {cutoff_year}"), self.features)

    def predicted(self, condition: str, cutoff_year: int = 2015) -> pd.DataFrame:
        return self.filled.query(condition).assign(
            prediction=self.model(cutoff_year).predict
        )

    def forecast(self) -> pd.DataFrame:
        rows = self.predicted("year == 2016")
        return rows.assign(
            **{"year": 2017, PRICE: rows["prediction"], SALES: float("nan")}
        )[self.history.columns]

    def published(self) -> pd.DataFrame:
        return pd.concat([self.history, self.forecast()])


@pytest.fixture(scope="module")
def expected(odd) -> ReferenceForecast:
    return ReferenceForecast.of(odd)


def assert_matches_pandas(actual_df, expected_pdf: pd.DataFrame) -> None:
    assert len(expected_pdf)
    assert_rows(
        actual_df, to_records(expected_pdf, actual_df.schema.names), tolerance=1e-7
    )


def test_saved_model_has_centred_effects_and_scores_without_refitting(
    spark, odd, expected, tmp_path
):
    reference_model = expected.model()
    terms = [
        ("intercept", "intercept", reference_model.intercept),
        *[
            ("slope", *term)
            for term in zip(reference_model.features, reference_model.slopes)
        ],
        *[
            (column, *term)
            for column in SERIES_KEY
            for term in reference_model.effects[column].items()
        ],
    ]
    assert_rows(
        models.linear_fit(spark, odd, f"{tmp_path}/model"), terms, tolerance=1e-6
    )

    rows = expected.predicted("year == 2015").dropna()
    predictions_df = LinearModel.load(spark, f"{tmp_path}/model").predict(
        pandas_to_spark(spark, rows.drop(columns="prediction"))
    )
    assert_matches_pandas(predictions_df.select(*PANEL_KEY, "prediction"), rows)


def test_streamed_revisions_are_scored_once_without_refitting(
    spark, odd, expected, tmp_path, monkeypatch
):
    revisions = run_sql(
        "SELECT DISTINCT * FROM price_revisions WHERE year = 2016", odd
    ).to_pandas()
    rows = revisions.merge(
        expected.filled, on=list(PANEL_KEY), how="left", suffixes=("", "_filled")
    )
    rows = rows.assign(
        **{name: rows[name].fillna(rows[f"{name}_filled"]) for name in MEASURES}
    )
    expected_pdf = rows.assign(forecast_price=expected.model().predict)
    assert 0 < expected_pdf.forecast_price.count() < len(expected_pdf)
    assert_matches_pandas(
        updates.stream_forecast_scoring(spark, odd, str(tmp_path)), expected_pdf
    )

    monkeypatch.delattr("hearthcast.streaming.revisions.fit_linear")
    assert_matches_pandas(
        updates.stream_forecast_scoring(spark, odd, str(tmp_path)), expected_pdf
    )
