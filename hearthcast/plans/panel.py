"""Queries that reshape, clean, join, label and fill the price panel."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import compat, reshape, series
from hearthcast.operators.population import join_density
from hearthcast.operators.skew import (
    collapse_duplicates,
    expand_duplicates,
    salted_lookup_join,
)
from hearthcast.operators.training import build_history
from hearthcast.schema import (
    AREA,
    FAMILY_MEASURES,
    INDICATORS,
    PANEL_KEY,
    MEASURES,
    YEAR,
)
from hearthcast.settings import SCORE_YEAR
from hearthcast.sources.tables import read_table


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_prices")


def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the statistics table to one row per yearly value."""
    return reshape.unpivot_years(read_table(spark, data_dir, "area_indicators"))


def pivot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the indicators to one row per area and year, summing district and block rows."""
    return reshape.pivot_indicators(
        read_table(spark, data_dir, "area_indicators"), INDICATORS
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage counts for the series that have enough prices to be modelled."""
    return series.series_coverage(_read_prices(spark, data_dir))


def drop_sparse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop series with too few prices from the panel."""
    return series.drop_sparse_series(_read_prices(spark, data_dir))


def family_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join prices to family statistics on area and year, preserving duplicate price rows."""
    family_stats = reshape.pivot_indicators(
        read_table(spark, data_dir, "family_stats"), FAMILY_MEASURES
    )
    return salted_lookup_join(
        _read_prices(spark, data_dir), family_stats, [AREA, YEAR]
    ).select(*PANEL_KEY, *MEASURES, *FAMILY_MEASURES)


def enrich_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned panel to all indicators to build the history used by every model."""
    return build_history(
        _read_prices(spark, data_dir), read_table(spark, data_dir, "area_indicators")
    )


def density_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prices to population density by area code, because the sources spell area names differently."""
    return join_density(
        _read_prices(spark, data_dir), read_table(spark, data_dir, "area_population")
    )


def next_period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with the next year's price from the same series."""
    return series.label_next_year(
        series.deduplicate_rows(_read_prices(spark, data_dir)), SCORE_YEAR
    )


def next_period_label_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row, including duplicates, with the next row's price in the globally sorted table."""
    sorted_panel = compat.sort_panel(collapse_duplicates(_read_prices(spark, data_dir)))
    return expand_duplicates(compat.label_next_row(sorted_panel).rows)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values within each series."""
    return series.fill_forward(
        series.deduplicate_rows(_read_prices(spark, data_dir)), MEASURES
    )


def forward_fill_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values across the globally sorted table, preserving duplicates."""
    sorted_panel = compat.sort_panel(collapse_duplicates(_read_prices(spark, data_dir)))
    return expand_duplicates(sorted_panel.fill_down(MEASURES).rows)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values within each series."""
    return series.fill_backward(
        series.deduplicate_rows(_read_prices(spark, data_dir)), MEASURES
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the train, test or score split by year."""
    return series.split_by_year(_read_prices(spark, data_dir))
