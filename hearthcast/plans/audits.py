"""Data quality reports on the forecast's source tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.jobs.quality import validate_panel
from hearthcast.operators import audits, population
from hearthcast.schema import INDICATORS
from hearthcast.sources.tables import read_table
from hearthcast.storage import resolve_output_folder


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "housing_prices"), read_table(
        spark, data_dir, "area_indicators"
    )


def panel_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the price panel against the forecast's assumptions, then write and return the violations."""
    prices = read_table(spark, data_dir, "housing_prices")
    return validate_panel(
        prices, resolve_output_folder(spark, output, "breaches")
    ).breaches


def series_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series is included in the forecast, or which step drops it."""
    return audits.series_attrition(*_read_sources(spark, data_dir), INDICATORS)


def area_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price areas with no match in the indicator join, with each one's likely spelling in the statistics."""
    return audits.area_key_mismatches(*_read_sources(spark, data_dir))


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indicator's coverage of the areas with prices, per year."""
    return audits.indicator_coverage(*_read_sources(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where compat mode produces a spurious label or leaks a price from another series."""
    return audits.find_leaks(read_table(spark, data_dir, "housing_prices"))


def population_ratio_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag population rows with a value that a spreadsheet misparsed as a time, and identify the column."""
    return population.audit_ratios(read_table(spark, data_dir, "area_population"))


def population_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's reported population total with the sum over its municipalities."""
    return population.reconcile_totals(read_table(spark, data_dir, "area_population"))
