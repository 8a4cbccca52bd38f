"""Datasets for the price explorer: series, matrices, axis bounds and selection results.

The input is a prediction table (history plus forecast). Rows with the same area, dwelling type
and year are summed. Areas are never pivoted into columns, as the schema would grow with the data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.operators.ordering import add_row_numbers
from hearthcast.operators.skew import collect_summary, salted_lookup_join, sum_by_keys
from hearthcast.operators.summaries import national_rollup
from hearthcast.schema import (
    AREA,
    BOTH_TYPES,
    DWELLING_TYPES,
    FAMILY_COUNT,
    FAMILY_MEASURES,
    FAMILY_SIZE,
    INFORMATION,
    PANEL_KEY,
    NATIONAL_AREA,
    PRICE,
    SALES,
    SERIES_KEY,
    YEAR,
)
from hearthcast.settings import FORECAST_YEAR

CHARTS = ("price", "observations")

# Maps each ``house_type`` option to the dwelling types it includes.
CHOICES = {
    **{dwelling_type: (dwelling_type,) for dwelling_type in DWELLING_TYPES},
    BOTH_TYPES: DWELLING_TYPES,
}

# Axis padding beyond the min and max values, in standard deviations.
AXIS_MARGIN_STDDEVS = 2


def _select_chart_values(panel: DataFrame, forecast_year: int) -> DataFrame:
    """Select the panel key and one column per chart. Sale counts are null in the forecast year, which has no sales yet."""
    sales = F.when(F.col(YEAR) != forecast_year, F.col(SALES))
    return panel.select(
        *PANEL_KEY, F.col(PRICE).alias("price"), sales.alias("observations")
    )


def _filter_dwelling_types(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col(INFORMATION).isin(*DWELLING_TYPES))


def _expand_house_types(df: DataFrame) -> DataFrame:
    """Explode rows of the supported dwelling types into one row per ``house_type`` that includes them."""
    return df.withColumn(
        "house_type", F.explode(F.array(INFORMATION, F.lit(BOTH_TYPES)))
    )


def _axis_bounds(
    min_value: Column, max_value: Column, stddev: Column
) -> dict[str, Column]:
    return {
        "axis_low": min_value - AXIS_MARGIN_STDDEVS * stddev,
        "axis_high": max_value + AXIS_MARGIN_STDDEVS * stddev,
    }


def year_axis(panel: DataFrame) -> list[int]:
    """Return the table's distinct years in ascending order. All series share this axis."""
    return [year for (year,) in collect_summary(panel.select(YEAR).distinct())]


def yearly_totals(panel: DataFrame, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Sum ``price`` and ``observations`` by area, dwelling type and year."""
    return (
        _select_chart_values(panel, forecast_year)
        .groupBy(*PANEL_KEY)
        .agg(*[F.sum(chart).alias(chart) for chart in CHARTS])
    )


def _to_named_series(totals: DataFrame) -> DataFrame:
    long_df = totals.unpivot(list(PANEL_KEY), list(CHARTS), "chart", "value")
    return long_df.select(
        AREA, F.concat_ws("_", INFORMATION, "chart").alias("series"), YEAR, "value"
    )


def series_store(panel: DataFrame, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Return each area's yearly values as series named ``<type>_price`` and ``<type>_observations``."""
    # Partitioning by area improves compression in this shuffle and in a downstream sort.
    return _to_named_series(
        sum_by_keys(_select_chart_values(panel, forecast_year), AREA, PANEL_KEY)
    )


def series_grid(panel: DataFrame, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Return a dense series store with spreadsheet pivot table semantics.

    Every series has a row for every year in the table. Absent years are null, but years that
    contain only missing values sum to 0.
    """
    totals = yearly_totals(panel.fillna(0.0, [PRICE, SALES]), forecast_year)
    # The map is bounded: a series has at most one entry per year.
    by_year = F.map_from_entries(F.collect_list(F.struct(YEAR, F.struct(*CHARTS))))
    all_years = F.explode(F.lit(year_axis(panel)).cast("array<int>"))
    grid = (
        totals.groupBy(*SERIES_KEY)
        .agg(by_year.alias("by_year"))
        .withColumn(YEAR, all_years)
    )
    return _to_named_series(
        grid.withColumn("cell", F.col("by_year")[F.col(YEAR)]).select(
            *PANEL_KEY, "cell.*"
        )
    )


def dwelling_matrix(panel: DataFrame, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Pivot the supported dwelling types into columns, with one row per area and year.

    Each type gets ``<type>_price``, ``<type>_observations`` and ``has_<type>``. The flag is true
    if a source row exists, even if its values are null.
    """
    agg_exprs = []
    for dwelling_type in DWELLING_TYPES:
        matches_type = F.col(INFORMATION) == dwelling_type
        agg_exprs += [
            F.sum(F.when(matches_type, F.col(chart))).alias(f"{dwelling_type}_{chart}")
            for chart in CHARTS
        ]
        agg_exprs.append(F.bool_or(matches_type).alias(f"has_{dwelling_type}"))
    return (
        _select_chart_values(_filter_dwelling_types(panel), forecast_year)
        .groupBy(AREA, YEAR)
        .agg(*agg_exprs)
    )


def chart_matrix(
    panel: DataFrame, chart: str, forecast_year: int = FORECAST_YEAR
) -> DataFrame:
    """Return one chart's values pivoted by dwelling type, with one row per area and year."""
    return dwelling_matrix(panel, forecast_year).select(
        AREA, YEAR, *[f"{dwelling_type}_{chart}" for dwelling_type in DWELLING_TYPES]
    )


def family_matrix(panel: DataFrame) -> DataFrame:
    """Return family measures by area and year. Averaging collapses the values repeated per dwelling type."""
    return panel.groupBy(AREA, YEAR).agg(
        *[F.avg(measure).alias(measure) for measure in FAMILY_MEASURES]
    )


def chart_ranges(
    panel: DataFrame, charts: Sequence[str] = CHARTS, forecast_year: int = FORECAST_YEAR
) -> DataFrame:
    """Compute the min, max and axis bounds per area and ``house_type``, as one struct per chart.

    The margin uses the largest standard deviation of any displayed series, not that of their combined values.
    """

    def series_stats_agg(chart: str) -> Column:
        fields = (
            F.min(chart).alias("least"),
            F.max(chart).alias("greatest"),
            F.stddev_samp(chart).alias("std"),
        )
        return F.struct(*fields).alias(chart)

    def bounds_agg(chart: str) -> Column:
        fields = {
            "min_value": F.min(f"{chart}.least"),
            "max_value": F.max(f"{chart}.greatest"),
            "max_std": F.max(f"{chart}.std"),
        }
        fields |= _axis_bounds(*fields.values())
        return F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
            chart
        )

    # Each area is small after the yearly aggregation, and both aggregations below reuse this shuffle.
    totals = yearly_totals(_filter_dwelling_types(panel), forecast_year).repartition(
        AREA
    )
    series_stats = totals.groupBy(*SERIES_KEY).agg(*map(series_stats_agg, charts))
    return (
        _expand_house_types(series_stats)
        .groupBy(AREA, "house_type")
        .agg(*map(bounds_agg, charts))
    )


def chart_range(
    panel: DataFrame, chart: str, forecast_year: int = FORECAST_YEAR
) -> DataFrame:
    """Compute one chart's min, max and axis bounds per area and ``house_type``."""
    return chart_ranges(panel, [chart], forecast_year).select(
        AREA, "house_type", f"{chart}.*"
    )


def family_ranges(panel: DataFrame) -> DataFrame:
    """Compute the min, max and axis bounds per area and family measure. Each measure has its own axis."""
    yearly = family_matrix(panel).unpivot(
        AREA, list(FAMILY_MEASURES), "measure", "value"
    )
    stats = yearly.groupBy(AREA, "measure").agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_samp("value").alias("std_value"),
    )
    return stats.withColumns(
        _axis_bounds(F.col("min_value"), F.col("max_value"), F.col("std_value"))
    )


def with_national_rollup(panel: DataFrame) -> DataFrame:
    """Return prices and sale counts with the national rollup as an extra area, replacing any existing national rows."""
    areas = panel.filter(F.col(AREA) != NATIONAL_AREA).select(*PANEL_KEY, PRICE, SALES)
    return areas.unionByName(national_rollup(areas).drop("n_priced"))


def family_points(panel: DataFrame) -> DataFrame:
    """Return the family chart's points for each area and the national rollup, with axis bounds per measure.

    The rollup counts each area once, regardless of its number of dwelling types.
    """
    areas = family_matrix(panel.filter(F.col(AREA) != NATIONAL_AREA))
    national = areas.groupBy(YEAR).agg(
        F.avg(FAMILY_SIZE).alias(FAMILY_SIZE), F.sum(FAMILY_COUNT).alias(FAMILY_COUNT)
    )
    yearly = areas.unionByName(national.withColumn(AREA, F.lit(NATIONAL_AREA)))
    points = yearly.unpivot([AREA, YEAR], list(FAMILY_MEASURES), "measure", "value")
    measure_window = Window.partitionBy(AREA, "measure")
    bounds = _axis_bounds(
        *[
            agg_fn("value").over(measure_window)
            for agg_fn in (F.min, F.max, F.stddev_samp)
        ]
    )
    return points.select(AREA, "measure", YEAR, "value").withColumns(bounds)


def forecast_segments(panel: DataFrame) -> DataFrame:
    """Return yearly prices, flagging the table's last year as ``is_forecast`` and its last two as ``in_connector``."""
    years = year_axis(panel)
    return yearly_totals(panel).select(
        *PANEL_KEY,
        "price",
        F.col(YEAR).isin(years[-1:]).alias("is_forecast"),
        F.col(YEAR).isin(years[-2:]).alias("in_connector"),
    )


def chart_points(panel: DataFrame, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Return the points and axis bounds of both charts for each area and ``house_type``."""
    totals = yearly_totals(_filter_dwelling_types(panel), forecast_year).repartition(
        AREA
    )
    chart_structs = F.array(
        *[
            F.struct(F.lit(chart).alias("chart"), F.col(chart).alias("value"))
            for chart in CHARTS
        ]
    )
    long_df = totals.select(*PANEL_KEY, F.inline(chart_structs))
    points = _expand_house_types(
        long_df.withColumn(
            "std", F.stddev_samp("value").over(Window.partitionBy(*SERIES_KEY, "chart"))
        )
    )

    chart_window = Window.partitionBy(AREA, "house_type", "chart")
    bounds = _axis_bounds(
        F.min("value").over(chart_window),
        F.max("value").over(chart_window),
        F.max("std").over(chart_window),
    )
    is_forecast = (F.col("chart") == "price") & F.col(YEAR).isin(year_axis(panel)[-1:])
    return points.withColumns(bounds).select(
        AREA,
        "house_type",
        "chart",
        INFORMATION,
        YEAR,
        "value",
        is_forecast.alias("is_forecast"),
        *bounds,
    )


def sorted_areas(panel: DataFrame) -> DataFrame:
    """Return the distinct areas, each with its ``ordinal`` in code point order."""
    return add_row_numbers(panel.select(AREA).distinct(), [AREA], "ordinal")


def _join_selections_by_area(selections: DataFrame, yearly: DataFrame) -> DataFrame:
    """Join each distinct selection to its area's rows. The explorer's default area is a hot key."""
    selection_keys = selections.filter(F.col(AREA).isNotNull()).select(
        "selection_id", AREA, "house_type"
    )
    return salted_lookup_join(
        selection_keys.distinct(), yearly, [AREA], probe=selection_keys
    )


def selected_series(
    selections: DataFrame, panel: DataFrame, forecast_year: int = FORECAST_YEAR
) -> DataFrame:
    """Look up yearly prices and sale counts for each selection's area and dwelling types.

    Columns of unselected types are null. An unknown area or ``house_type`` yields no rows.
    """
    valid_selections = selections.filter(F.col("house_type").isin(*CHOICES))
    joined = _join_selections_by_area(
        valid_selections, dwelling_matrix(panel, forecast_year)
    )
    has_selected_type = F.lit(False)
    value_columns = []
    for dwelling_type in DWELLING_TYPES:
        is_selected = F.col("house_type").isin(dwelling_type, BOTH_TYPES)
        has_selected_type |= is_selected & F.col(f"has_{dwelling_type}")
        value_columns += [
            F.when(is_selected, F.col(f"{dwelling_type}_{chart}")).alias(
                f"{dwelling_type}_{chart}"
            )
            for chart in CHARTS
        ]
    return joined.filter(has_selected_type).select(
        "selection_id", AREA, YEAR, *value_columns
    )


def selected_family_series(selections: DataFrame, panel: DataFrame) -> DataFrame:
    """Look up the yearly family measures for each selection's area."""
    return _join_selections_by_area(selections, family_matrix(panel)).select(
        "selection_id", AREA, YEAR, *FAMILY_MEASURES
    )


def selected_ranges(selections: DataFrame, ranges: DataFrame) -> DataFrame:
    """Look up both charts' bounds from ``chart_ranges`` for each selection. ``status`` explains unmatched selections."""
    joined = salted_lookup_join(
        selections,
        ranges.withColumn("found", F.lit(True)),
        [AREA, "house_type"],
        "left",
    )
    match_status = F.when(F.col("found"), "ok").otherwise("no_data")
    status = F.when(F.col("house_type").isin(*CHOICES), match_status).otherwise(
        "bad_type"
    )
    bounds = [
        F.col(f"{chart}.axis_{bound}").alias(f"{chart}_{bound}")
        for chart in CHARTS
        for bound in ("low", "high")
    ]
    return joined.select("selection_id", status.alias("status"), *bounds)
