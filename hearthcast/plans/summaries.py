"""Queries for national summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import summaries
from hearthcast.operators.series import deduplicate_rows
from hearthcast.operators.training import build_history
from hearthcast.plans.panel import enrich_panel
from hearthcast.schema import (
    FAMILY_MEASURES,
    INDICATORS,
    INFORMATION,
    PANEL_KEY,
    PRICE,
    SALES,
    YEAR,
)
from hearthcast.settings import ForecastSettings
from hearthcast.sources.tables import read_table


def national_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned prices and family statistics to the national level per dwelling type and year."""
    prices = read_table(spark, data_dir, "housing_prices")
    family_stats = read_table(spark, data_dir, "family_stats")
    history = build_history(
        prices, family_stats, ForecastSettings(indicators=FAMILY_MEASURES)
    )
    return summaries.national_rollup(history).drop("n_priced")


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained national price index per dwelling type that is robust to changes in area coverage."""
    return summaries.price_index(
        deduplicate_rows(read_table(spark, data_dir, "housing_prices"))
    )


def weighted_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sales-weighted median price per dwelling type and year."""
    prices = read_table(spark, data_dir, "housing_prices").distinct()
    medians = summaries.weighted_quantile(
        prices, [INFORMATION, YEAR], value=PRICE, weight=SALES, share=0.5
    )
    return medians.withColumnRenamed("quantile", "median_price")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles across areas, for comparison with the national mean."""
    return summaries.price_quantiles(
        read_table(spark, data_dir, "housing_prices")
        .select(*PANEL_KEY, PRICE)
        .distinct()
    )


def approx_indicator_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile area coverage and value distribution per indicator and year in a single pass."""
    return summaries.indicator_profile(read_table(spark, data_dir, "area_indicators"))


def indicator_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each indicator with the price level and with next year's price growth."""
    return summaries.indicator_correlations(enrich_panel(spark, data_dir), INDICATORS)
