"""Incremental batch and streaming update queries.

Rerunning a query with the same ``output`` resumes from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.jobs.revisions import (
    merge_revisions,
    get_or_create_labelled_panel,
    get_or_create_panel,
    refresh_labels,
)
from hearthcast.operators.revisions import split_by_release_time
from hearthcast.sources.tables import read_table
from hearthcast.storage import resolve_output_folder
from hearthcast.streaming import revisions
from hearthcast.streaming.indicators import (
    start_indicator_totals_stream,
    totals_by_year,
)
from hearthcast.streaming.runner import REPLAY_BATCHES, replay_table
from hearthcast.streaming.selections import start_selection_ranges_stream


def price_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the price panel, upsert revisions in batches by release time, and return the result."""
    panel = get_or_create_panel(
        read_table(spark, data_dir, "housing_prices"),
        resolve_output_folder(spark, output, "panel"),
    )
    for batch in split_by_release_time(
        read_table(spark, data_dir, "price_revisions"), REPLAY_BATCHES
    ):
        merge_revisions(panel, batch)
    return panel.read().drop("released_at")


def incremental_label_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored labels and filled values of the revised series, and return the changed rows."""
    folder = resolve_output_folder(spark, output, "labelled-panel")
    labelled_panel = get_or_create_labelled_panel(
        read_table(spark, data_dir, "housing_prices"), folder
    )
    return refresh_labels(
        labelled_panel, read_table(spark, data_dir, "price_revisions")
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all revisions and return the latest values for each revised price row."""
    folder = resolve_output_folder(spark, output, "latest-prices")
    latest_prices = revisions.start_latest_prices_stream(
        replay_table(spark, data_dir, "price_revisions", folder), folder
    ).result()
    return latest_prices.drop("released_at")


def stream_national_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all revisions and return national mean prices and sales totals."""
    folder = resolve_output_folder(spark, output, "national-rollup")
    stream = replay_table(spark, data_dir, "price_revisions", folder)
    return revisions.keep_national_rollup(
        stream, read_table(spark, data_dir, "housing_prices"), folder
    ).result()


def stream_series_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all revisions and report which series reached or fell below the minimum price count for modelling."""
    folder = resolve_output_folder(spark, output, "series-coverage")
    stream = replay_table(spark, data_dir, "price_revisions", folder)
    return revisions.keep_series_coverage(
        stream, read_table(spark, data_dir, "housing_prices"), folder
    ).result()


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each streamed revision of the latest year with the saved linear model."""
    folder = resolve_output_folder(spark, output, "revised-forecasts")
    prices = read_table(spark, data_dir, "housing_prices")
    statistics = read_table(spark, data_dir, "area_indicators")
    revisions.prepare_scoring(prices, statistics, folder)
    return revisions.start_revision_scoring_stream(
        replay_table(spark, data_dir, "price_revisions", folder), folder
    ).result()


def stream_indicator_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all statistics rows and return indicator totals per area and year."""
    folder = resolve_output_folder(spark, output, "indicator-totals")
    return totals_by_year(
        start_indicator_totals_stream(
            replay_table(spark, data_dir, "area_indicators", folder), folder
        ).result()
    )


def stream_selection_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the axis bounds of both charts, or an error status, for each streamed selection."""
    folder = resolve_output_folder(spark, output, "selection-ranges")
    stream = replay_table(spark, data_dir, "explorer_selections", folder)
    return start_selection_ranges_stream(
        stream, read_table(spark, data_dir, "explorer_panel"), folder
    ).result()
