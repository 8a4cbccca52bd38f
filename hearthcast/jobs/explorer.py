"""Publish the explorer's data from a prediction table and query it by area."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.columns import require_columns
from hearthcast.jobs.forecast import publish_forecast
from hearthcast.operators import explorer
from hearthcast.schema import (
    AREA,
    FAMILY_MEASURES,
    INFORMATION,
    PANEL_KEY,
    MEASURES,
    YEAR,
)
from hearthcast.session import get_shuffle_partitions, run_concurrently
from hearthcast.settings import DEFAULT_SETTINGS, FORECAST_YEAR, ForecastSettings
from hearthcast.sources.text_files import read_predictions
from hearthcast.storage import (
    is_complete,
    materialize,
    new_snapshot_path,
    read_latest_snapshot,
    write_table,
)

log = logging.getLogger(__name__)

# Published chart tables: one for the price and sales charts, and one for the family chart.
CHARTS, FAMILY_CHART = "charts", "family_chart"

_CHART_SCHEMAS = {
    CHARTS: "area string, house_type string, chart string, information string, year int, value double, "
    "is_forecast boolean, axis_low double, axis_high double",
    FAMILY_CHART: "area string, measure string, year int, value double, axis_low double, axis_high double",
}
_BUCKET_COLUMNS = ("n_buckets", "bucket")


def _write_bucketed_by_area(
    df: DataFrame, path: str, sort_keys: Sequence[str]
) -> DataFrame:
    """Write rows partitioned by a hash bucket of the area. A partition per area would mean millions of small files."""
    n_buckets = get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumns(
        {"n_buckets": F.lit(n_buckets), "bucket": F.pmod(F.hash(AREA), n_buckets)}
    )
    sorted_df = bucketed_df.repartitionById(n_buckets, "bucket").sortWithinPartitions(
        *_BUCKET_COLUMNS, AREA, *sort_keys
    )
    return write_table(sorted_df, path, partition_by=_BUCKET_COLUMNS).drop(
        *_BUCKET_COLUMNS
    )


def read_charts(
    spark: SparkSession, output_path: str, area: str, table: str = CHARTS
) -> DataFrame:
    """Read one area's points from the published ``CHARTS`` or ``FAMILY_CHART`` table, scanning only its bucket."""
    bucket_filter = F.col("bucket") == F.pmod(F.hash(F.lit(area)), F.col("n_buckets"))
    points = read_latest_snapshot(
        spark,
        f"{output_path}/{table}",
        f"{_CHART_SCHEMAS[table]}, n_buckets int, bucket int",
    )
    return points.filter(bucket_filter & (F.col(AREA) == area)).drop(*_BUCKET_COLUMNS)


def read_areas(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the list of areas written by ``publish_charts``."""
    return read_latest_snapshot(spark, f"{output_path}/areas")


def publish_charts(
    predictions: DataFrame,
    output_path: str,
    forecast_year: int = FORECAST_YEAR,
    with_country: bool = True,
) -> DataFrame:
    """Write new snapshots of ``CHARTS`` and ``areas`` under the output path, and return the charts."""
    # Materialize so that a text source is parsed only once across multiple passes.
    panel = materialize(predictions.select(*PANEL_KEY, *MEASURES))
    panel = explorer.with_national_rollup(panel) if with_country else panel

    def write_charts() -> DataFrame:
        points = explorer.chart_points(panel, forecast_year)
        path = new_snapshot_path(f"{output_path}/{CHARTS}")
        return _write_bucketed_by_area(
            points, path, ["house_type", "chart", INFORMATION, YEAR]
        )

    def write_areas() -> DataFrame:
        return write_table(
            explorer.sorted_areas(panel).orderBy("ordinal"),
            new_snapshot_path(f"{output_path}/areas"),
        )

    return run_concurrently(panel.sparkSession, write_charts, write_areas)[0]


def publish_family_chart(predictions: DataFrame, output_path: str) -> DataFrame:
    """Write a new snapshot of ``FAMILY_CHART`` under the output path, and return it."""
    require_columns(predictions.columns, FAMILY_MEASURES, "the prediction table")
    path = new_snapshot_path(f"{output_path}/{FAMILY_CHART}")
    return _write_bucketed_by_area(
        explorer.family_points(predictions), path, ["measure", YEAR]
    )


def publish_series_store(
    predictions: DataFrame,
    store_path: str,
    forecast_year: int = FORECAST_YEAR,
    compat: bool = False,
) -> DataFrame:
    """Overwrite the series store and return it. Rows are sorted so that area filters benefit from data skipping.

    With ``compat``, write the dense grid from ``explorer.series_grid``.
    """
    if compat:
        series_df = explorer.series_grid(
            materialize(predictions.select(*PANEL_KEY, *MEASURES)), forecast_year
        )
    else:
        series_df = explorer.series_store(predictions, forecast_year)
    return write_table(
        series_df.orderBy(AREA, "series", YEAR), store_path, replace=True
    )


def publish_forecast_and_series(
    prices: DataFrame,
    statistics: DataFrame,
    output_path: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write ``prediction`` under the output path, then derive ``series`` from that file alone.

    The output path identifies one release. Rerunning with the same path resumes it: a complete
    prediction file is reused, and a partial one is rewritten. Raises ValueError if the complete
    file was produced with different settings. Returns the series store.
    """
    spark = prices.sparkSession
    prediction_path = f"{output_path}/prediction"
    settings_path = f"{output_path}/settings"
    settings_json = json.dumps(asdict(settings), sort_keys=True)
    if is_complete(spark, prediction_path):
        (saved_json,) = read_latest_snapshot(spark, settings_path).first()
        if saved_json != settings_json:
            raise ValueError(
                f"{prediction_path} was made with {saved_json}; choose a new folder for {settings_json}"
            )
        log.info("resuming from %s", prediction_path)
    else:
        write_table(
            spark.range(1, numPartitions=1).select(
                F.lit(settings_json).alias("settings")
            ),
            new_snapshot_path(settings_path),
        )
        publish_forecast(prices, statistics, prediction_path, settings)
    predictions = read_predictions(spark, prediction_path, multi_line=True)
    return publish_series_store(
        predictions, f"{output_path}/series", settings.score_year + 1, settings.compat
    )
