"""Queries for the explorer's time series, charts and user selections."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.jobs.explorer import (
    read_charts,
    publish_charts,
    publish_family_chart,
    publish_series_store,
)
from hearthcast.operators import explorer
from hearthcast.plans.files import export_explorer_panel
from hearthcast.schema import NATIONAL_AREA
from hearthcast.sources.tables import read_table
from hearthcast.sources.text_files import read_predictions
from hearthcast.storage import resolve_output_folder, create_scratch_folder


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "explorer_panel")


def _read_prediction_file(spark: SparkSession, data_dir: str) -> DataFrame:
    path = export_explorer_panel(
        spark, data_dir, f"{create_scratch_folder(spark)}/prediction"
    )
    return read_predictions(spark, path, multi_line=True)


def series_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each area's named yearly series from the prediction file, preserving nulls."""
    return publish_series_store(
        _read_prediction_file(spark, data_dir),
        resolve_output_folder(spark, output, "series"),
    )


def series_store_compat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the series on a dense year grid, treating nulls as zero in sums."""
    folder = resolve_output_folder(spark, output, "series")
    return publish_series_store(
        _read_prediction_file(spark, data_dir), folder, compat=True
    )


def explorer_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the area list, and both charts' points and axis bounds for every area and dwelling type selection."""
    folder = resolve_output_folder(spark, output, "explorer")
    return publish_charts(
        _read_prediction_file(spark, data_dir), folder, with_country=False
    )


def national_charts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the charts with the national rollup as an extra area, and return the national points."""
    folder = resolve_output_folder(spark, output, "explorer")
    publish_charts(_read_panel(spark, data_dir), folder)
    return read_charts(spark, folder, NATIONAL_AREA)


def family_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the family chart's points and axis bounds for every area and the national rollup."""
    return publish_family_chart(
        _read_prediction_file(spark, data_dir),
        resolve_output_folder(spark, output, "explorer"),
    )


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly prices pivoted by dwelling type."""
    return explorer.chart_matrix(_read_panel(spark, data_dir), "price")


def observation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sale counts pivoted by dwelling type, with nulls in the forecast year."""
    return explorer.chart_matrix(_read_panel(spark, data_dir), "observations")


def family_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's yearly family size and count."""
    return explorer.family_matrix(_read_panel(spark, data_dir))


def area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each selection to its area's yearly prices and sale counts."""
    return explorer.selected_series(
        read_table(spark, data_dir, "explorer_selections"), _read_panel(spark, data_dir)
    )


def area_family_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each selection to its area's yearly family size and count."""
    return explorer.selected_family_series(
        read_table(spark, data_dir, "explorer_selections"), _read_panel(spark, data_dir)
    )


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price chart's axis bounds for every area and dwelling type selection."""
    return explorer.chart_range(_read_panel(spark, data_dir), "price")


def observation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales chart's axis bounds for every area and dwelling type selection."""
    return explorer.chart_range(_read_panel(spark, data_dir), "observations")


def family_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the family chart's two axes for every area."""
    return explorer.family_ranges(_read_panel(spark, data_dir))


def distinct_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct areas available in the explorer."""
    return explorer.sorted_areas(_read_panel(spark, data_dir))


def forecast_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each price as historical or forecast, and mark the endpoints of the segment connecting the two."""
    return explorer.forecast_segments(_read_panel(spark, data_dir))
