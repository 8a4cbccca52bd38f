"""Queries for categorical encoding and model training tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.encoding import Vocabulary, categories_by_first_appearance
from hearthcast.operators.skew import expand_duplicates
from hearthcast.operators.training import TrainingTable, build_history
from hearthcast.schema import PANEL_KEY, MEASURES, RESPONSE, SERIES_KEY, SPLIT
from hearthcast.session import run_concurrently
from hearthcast.settings import COMPAT_SETTINGS, DEFAULT_SETTINGS, ForecastSettings
from hearthcast.sources.tables import read_table


def load_training_table(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    with_history: bool = False,
) -> TrainingTable:
    """Build and materialize the training table from the source tables in ``data_dir``."""
    prices = read_table(spark, data_dir, "housing_prices")
    statistics = read_table(spark, data_dir, "area_indicators")
    return TrainingTable.build(prices, statistics, settings).stored(with_history)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each price row's string columns, assigning dense codes in sorted order."""
    prices = read_table(spark, data_dir, "housing_prices")
    return Vocabulary.fit(prices).label_encode(prices.drop(*MEASURES))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each price row's area and dwelling type as a sparse vector."""
    prices = read_table(spark, data_dir, "housing_prices")
    return Vocabulary.fit(prices).one_hot_encode(prices.drop(*MEASURES))


def ordered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the areas, then the dwelling types, by first appearance in the sorted panel."""
    return categories_by_first_appearance(
        read_table(spark, data_dir, "housing_prices"), SERIES_KEY
    )


def _encode_training_table(table: TrainingTable) -> DataFrame:
    return expand_duplicates(
        Vocabulary.fit(table.rows, SERIES_KEY).label_encode(table.filled())
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: cleaned, joined, labelled, forward-filled, split and encoded, without data leakage."""
    return _encode_training_table(load_training_table(spark, data_dir))


def training_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compat training table: keep duplicates, and label and forward-fill across series boundaries."""
    return _encode_training_table(load_training_table(spark, data_dir, COMPAT_SETTINGS))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete row's numeric and one-hot features into a sparse vector, returned with its label."""
    table = load_training_table(spark, data_dir)
    vectors = Vocabulary.fit(table.rows, SERIES_KEY).assemble(
        table.filled().filter("complete"), table.features
    )
    return vectors.select(
        *PANEL_KEY, SPLIT, RESPONSE, "n_features", "positions", "feature_values"
    )


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name for each vector index in ``one_hot_encode`` and ``feature_matrix``."""
    prices = read_table(spark, data_dir, "housing_prices")
    history = build_history(prices, read_table(spark, data_dir, "area_indicators"))
    numeric_columns = [name for name in history.columns if name not in SERIES_KEY]
    one_hot_vocab, matrix_vocab = run_concurrently(
        spark,
        lambda: Vocabulary.fit(prices),
        lambda: Vocabulary.fit(history, SERIES_KEY),
    )
    one_hot_names = one_hot_vocab.feature_names().select(
        F.lit("one_hot_encode").alias("encoding"), "*"
    )
    return one_hot_names.union(
        matrix_vocab.feature_names(numeric_columns).select(F.lit("feature_matrix"), "*")
    )
