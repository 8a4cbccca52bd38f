"""Streaming job that processes user selections from the explorer."""

from pyspark.sql import DataFrame

from hearthcast.operators.explorer import CHARTS, chart_ranges, selected_ranges
from hearthcast.schema import AREA
from hearthcast.settings import FORECAST_YEAR
from hearthcast.sources.versioned import VersionedTable
from hearthcast.storage import materialize
from hearthcast.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    start_versioned_sink,
)

_OUTPUT_COLUMNS = {
    "selection_id": "bigint",
    "status": "string",
    **{f"{chart}_{bound}": "double" for chart in CHARTS for bound in ("low", "high")},
}


def start_selection_ranges_stream(
    selections: DataFrame,
    panel: DataFrame,
    folder: str,
    forecast_year: int = FORECAST_YEAR,
    interval: str | None = None,
) -> StreamJob:
    """Append both charts' axis bounds for each selection. The bounds are computed once, not per batch."""
    ranges = materialize(chart_ranges(panel, forecast_year=forecast_year))

    def look_up_ranges(batch: DataFrame, _: int) -> DataFrame:
        return selected_ranges(
            batch, ranges.join(batch.select(AREA).distinct(), AREA, "left_semi")
        )

    table = VersionedTable(panel.sparkSession, f"{folder}/table", _OUTPUT_COLUMNS)
    deduplicated_df = deduplicate_stream(selections)
    return start_versioned_sink(
        deduplicated_df,
        table,
        f"{folder}/checkpoint",
        look_up_ranges,
        interval,
        cache_batch=True,
    )
