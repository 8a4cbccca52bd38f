"""Republish the forecast after new deliveries and revisions."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hearthcast.jobs.forecast import ForecastRun, publish_forecast
from hearthcast.jobs.quality import ingest
from hearthcast.operators.revisions import merge_price_updates, merge_statistics_updates
from hearthcast.schema import AREA
from hearthcast.session import get_shuffle_partitions, run_concurrently
from hearthcast.settings import DEFAULT_SETTINGS, ForecastSettings
from hearthcast.sources import deliveries
from hearthcast.storage import new_snapshot_path, write_bucketed_table


class PendingUpdates(NamedTuple):
    """Raw price lines, raw indicator lines and revisions received since the tables were published."""

    price_lines: DataFrame
    indicator_lines: DataFrame
    revisions: DataFrame


def refresh_forecast(
    prices: DataFrame,
    statistics: DataFrame,
    updates: PendingUpdates,
    output_path: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> ForecastRun:
    """Merge pending updates into both tables, refit the linear model and publish its forecast.

    Writes new snapshots under the output path: ``price_lines`` and ``indicator_lines`` with their quarantined
    lines, the updated ``prices`` and ``statistics``, and finally ``prediction``. Readers see the previous
    release until that last write completes, and the same updates always produce the same rows.
    """

    def make_snapshot_path(name: str) -> str:
        return new_snapshot_path(f"{output_path}/{name}")

    def write_bucketed_snapshot(df: DataFrame, name: str) -> DataFrame:
        """Write a table bucketed by area to avoid another shuffle in the forecast."""
        return write_bucketed_table(
            df, make_snapshot_path(name), AREA, get_shuffle_partitions(df.sparkSession)
        )

    def refresh_prices() -> DataFrame:
        accepted_df = ingest(
            deliveries.check_prices(updates.price_lines),
            make_snapshot_path("price_lines"),
        ).accepted
        return write_bucketed_snapshot(
            merge_price_updates(prices, updates.revisions, accepted_df).repartition(
                AREA
            ),
            "prices",
        )

    def refresh_statistics() -> DataFrame:
        accepted_df = ingest(
            deliveries.check_indicators(updates.indicator_lines),
            make_snapshot_path("indicator_lines"),
        ).accepted
        return write_bucketed_snapshot(
            merge_statistics_updates(statistics, accepted_df), "statistics"
        )

    updated_tables = run_concurrently(
        prices.sparkSession, refresh_prices, refresh_statistics
    )
    return publish_forecast(*updated_tables, make_snapshot_path("prediction"), settings)
