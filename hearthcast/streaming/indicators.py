"""Streaming aggregation of wide-format statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.reshape import unpivot_years, year_columns
from hearthcast.schema import AREA, INFORMATION, YEAR
from hearthcast.sources.versioned import VersionedTable
from hearthcast.streaming.runner import StreamJob, start_versioned_sink


def start_indicator_totals_stream(
    wide_df: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain yearly totals per indicator and area as district and block rows arrive.

    The state and the output table have one row per indicator and area, with a total such as ``y2008``
    and its non-null count ``n_y2008`` for each year. The output is therefore itself a statistics table
    that can be used as forecast input. Only the rows updated by a batch are written.
    """
    year_column_names = year_columns(wide_df).values()
    sums = [F.sum(name).alias(name) for name in year_column_names]
    counts = [F.count(name).alias(f"n_{name}") for name in year_column_names]
    totals = wide_df.groupBy(INFORMATION, AREA).agg(*sums, *counts)
    table = VersionedTable(
        wide_df.sparkSession,
        f"{folder}/table",
        dict(totals.dtypes),
        (INFORMATION, AREA),
    )
    return start_versioned_sink(
        totals, table, f"{folder}/checkpoint", lambda batch, _: batch, interval
    )


def totals_by_year(totals: DataFrame) -> DataFrame:
    """Unpivot the output of ``start_indicator_totals_stream`` to one row per indicator, area and year with data."""
    year_structs = [
        F.struct(F.col(name).alias("total"), F.col(f"n_{name}").alias("n_cells")).alias(
            name
        )
        for name in year_columns(totals).values()
    ]
    long_df = unpivot_years(totals.select(INFORMATION, AREA, *year_structs))
    return long_df.select(INFORMATION, AREA, YEAR, "value.*").filter(
        F.col("n_cells") > 0
    )
