"""Queries that train, apply and evaluate the price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.metrics import regression_scores
from hearthcast.jobs.scoring import run_scoring, save_models
from hearthcast.models import selection
from hearthcast.models.binning import binned_rows
from hearthcast.models.boosting import fit_boosting, reweight_once
from hearthcast.models.selection import BOOSTING, FOREST, LINEAR, Model
from hearthcast.operators import series
from hearthcast.operators.reshape import indicator_totals
from hearthcast.operators.revisions import merge_price_updates
from hearthcast.operators.training import TrainingTable
from hearthcast.plans.features import load_training_table
from hearthcast.schema import (
    AREA,
    INDICATORS,
    INFORMATION,
    PANEL_KEY,
    PREDICTION,
    PRICE,
    RESPONSE,
    SPLIT,
    YEAR,
)
from hearthcast.session import freeing_shuffles, get_shuffle_partitions
from hearthcast.settings import COMPAT_SETTINGS, SCORE_YEAR, TEST_YEAR
from hearthcast.sources.tables import read_table
from hearthcast.storage import (
    materialize_bucketed,
    new_snapshot_path,
    resolve_output_folder,
    create_scratch_folder,
    temporary_path,
    write_table,
)

BACKTEST_YEARS = tuple(range(TEST_YEAR - 4, TEST_YEAR + 1))
CANDIDATE_DEPTHS = (2, 5, 8, 11, 14)
N_WORST_ERRORS = 100


def _fit(table: TrainingTable, name: str) -> Model:
    return selection.fit_model(table.train(), table.features, name)


def _fit_and_predict(table: TrainingTable, name: str) -> DataFrame:
    return (
        _fit(table, name)
        .predict(table.in_years(TEST_YEAR, SCORE_YEAR))
        .select(*PANEL_KEY, SPLIT, RESPONSE, PREDICTION)
    )


def _load_baseline_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.price_pairs(
        series.deduplicate_rows(
            read_table(spark, data_dir, "housing_prices").select(*PANEL_KEY, PRICE)
        )
    )


def linear_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the linear model, and return its intercept, slopes and effects."""
    return _fit(load_training_table(spark, data_dir), LINEAR).save(
        resolve_output_folder(spark, output, "linear-model")
    )


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-year prices for the test and scoring years with the linear model."""
    return _fit_and_predict(load_training_table(spark, data_dir), LINEAR)


def random_forest_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the random forest, and return one row per tree node."""
    return _fit(load_training_table(spark, data_dir), FOREST).save(
        resolve_output_folder(spark, output, "forest-model")
    )


def random_forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-year prices for the test and scoring years with the random forest."""
    return _fit_and_predict(load_training_table(spark, data_dir), FOREST)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the random forest."""
    return _fit(load_training_table(spark, data_dir), FOREST).importances()


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's validation error for each candidate maximum depth and flag the best."""
    return selection.search_forest_depth(
        load_training_table(spark, data_dir), CANDIDATE_DEPTHS
    )


def adaboost_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the AdaBoost model, and return each tree's loss and weight."""
    table = load_training_table(spark, data_dir)
    folder = resolve_output_folder(spark, output, "boosted-model")
    with binned_rows(table.train(), table.features) as training_rows:
        fit_result = fit_boosting(training_rows)
    fit_result.model.save(folder)
    return write_table(fit_result.report(), f"{folder}/report")


def adaboost_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-year prices for the test and scoring years with the AdaBoost model."""
    return _fit_and_predict(load_training_table(spark, data_dir), BOOSTING)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save all three models on the published prices, then score the revised panel with the saved models."""
    folder = resolve_output_folder(spark, output, "scoring")
    models_path = new_snapshot_path(f"{folder}/models")
    input_path = f"{create_scratch_folder(spark)}/rows"
    prices = read_table(spark, data_dir, "housing_prices")
    statistics = read_table(spark, data_dir, "area_indicators")

    def write_scoring_input(totals: DataFrame) -> None:
        with freeing_shuffles(spark), temporary_path(
            spark
        ) as prices_path, temporary_path(spark) as revised_path:
            revised_prices = write_table(
                merge_price_updates(
                    prices, read_table(spark, data_dir, "price_revisions")
                ),
                prices_path,
            )
            revised_table = TrainingTable.build(revised_prices, totals).stored(
                path=revised_path
            )
            write_table(revised_table.in_years(TEST_YEAR, SCORE_YEAR), input_path)

    # Run the steps sequentially so each can reuse the disk space freed by the previous one.
    with temporary_path(spark) as table_path:
        with temporary_path(spark) as totals_path:
            totals = materialize_bucketed(
                indicator_totals(statistics, INDICATORS),
                AREA,
                get_shuffle_partitions(spark),
                totals_path,
            )
            write_scoring_input(totals)
            training_table = TrainingTable.build(prices, totals).stored(path=table_path)
        save_models(training_table, models_path)
    return run_scoring(spark, models_path, input_path, f"{folder}/scored")


def adaboost_reweight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights after one AdaBoost update on the errors of the no-change baseline."""
    errors = _load_baseline_pairs(spark, data_dir).select(
        *PANEL_KEY, F.abs(F.col(RESPONSE) - F.col(PRICE)).alias("error")
    )
    return reweight_once(errors, "error").drop("error")


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R2 of the no-change baseline per dwelling type and year."""
    pairs = _load_baseline_pairs(spark, data_dir)
    return pairs.groupBy(INFORMATION, YEAR).agg(
        F.count("*").alias("n_pairs"), *regression_scores(RESPONSE, PRICE)
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSE and R2 on the test year, per dwelling type."""
    table = load_training_table(spark, data_dir)
    predictions = _fit(table, LINEAR).predict(table.test())
    return predictions.groupBy(INFORMATION).agg(
        F.count("*").alias("n_test"), *regression_scores(RESPONSE, PREDICTION)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE and R2 of all three models on the test year."""
    return selection.compare_models(load_training_table(spark, data_dir))


def model_comparison_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models in compat mode, which labels and forward-fills across the globally sorted table."""
    return selection.compare_models(
        load_training_table(spark, data_dir, COMPAT_SETTINGS)
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model against the no-change baseline on each of five held-out years."""
    return selection.backtest(load_training_table(spark, data_dir), BACKTEST_YEARS)


def worst_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series with the largest linear model errors in the test year."""
    table = load_training_table(spark, data_dir)
    return selection.get_largest_errors(
        _fit(table, LINEAR).predict(table.test()), N_WORST_ERRORS
    )
