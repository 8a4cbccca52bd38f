"""DuckDB reference SQL for the queries in ``plans.explorer``."""

from hearthcast.plans.shared_sql import format_each, table
from hearthcast.schema import DWELLING_TYPES, NATIONAL_AREA

_PANEL = table("explorer_panel")

_TOTALS = f"""(
    SELECT area, information, year, sum(price_per_square_meter) AS price,
        if(year = 2017, NULL, sum(observations)) AS observations
    FROM {_PANEL} GROUP BY area, information, year)"""

_CHOICES = """(VALUES
    ('block_of_flats', 'block_of_flats'), ('single_family_houses', 'single_family_houses'),
    ('both', 'block_of_flats'), ('both', 'single_family_houses')) AS choices (house_type, information)"""

_SELECTIONS = (
    "(SELECT DISTINCT selection_id, area, house_type FROM explorer_selections)"
)


def _unpivot_charts_sql(totals: str) -> str:
    return f"(FROM {totals} UNPIVOT INCLUDE NULLS (value FOR chart IN (price, observations)))"


def _named_series_sql(totals: str) -> str:
    return f"SELECT area, information || '_' || chart AS series, year, value FROM {_unpivot_charts_sql(totals)}"


def _pivot_dwelling_types_sql(*charts: str) -> str:
    agg_template = ", ".join(
        f"sum({chart}) FILTER (information = '{{0}}') AS {{0}}_{chart}"
        for chart in charts
    )
    return format_each(agg_template, DWELLING_TYPES)


def _chart_matrix_sql(chart: str) -> str:
    return f"""
        SELECT area, year, {_pivot_dwelling_types_sql(chart)}
        FROM {_TOTALS} WHERE information IN {DWELLING_TYPES} GROUP BY area, year"""


def _chart_ranges_sql(totals: str) -> str:
    return f"""(
        SELECT area, house_type, chart, min(low) AS min_value, max(high) AS max_value, max(deviation) AS max_std,
            min_value - 2 * max_std AS axis_low, max_value + 2 * max_std AS axis_high
        FROM (
            SELECT area, information, chart, min(value) AS low, max(value) AS high, stddev_samp(value) AS deviation
            FROM {_unpivot_charts_sql(totals)} GROUP BY area, information, chart
        ) JOIN {_CHOICES} USING (information) GROUP BY area, house_type, chart)"""


def _chart_points_sql(totals: str) -> str:
    return f"""
        SELECT area, house_type, chart, information, year, value,
            chart = 'price' AND year = (SELECT max(year) FROM {totals}) AS is_forecast, axis_low, axis_high
        FROM {_unpivot_charts_sql(totals)} JOIN {_CHOICES} USING (information)
        JOIN {_chart_ranges_sql(totals)} USING (area, house_type, chart)"""


_RANGES = _chart_ranges_sql(_TOTALS)

SERIES_STORE = _named_series_sql(_TOTALS)

SERIES_STORE_COMPAT = _named_series_sql(
    f"""(
    SELECT area, information, year, if(present, coalesce(price, 0), NULL) AS price,
        if(present AND year <> 2017, coalesce(observations, 0), NULL) AS observations
    FROM (
        SELECT area, information, unnest((SELECT list(DISTINCT year) FROM explorer_panel)) AS year
        FROM (SELECT DISTINCT area, information FROM explorer_panel)
    ) LEFT JOIN (SELECT *, true AS present FROM {_TOTALS}) USING (area, information, year))"""
)

EXPLORER_CHARTS = _chart_points_sql(_TOTALS)

NATIONAL_CHARTS = _chart_points_sql(
    f"""(
    SELECT '{NATIONAL_AREA}' AS area, information, year, avg(price_per_square_meter) AS price,
        if(year = 2017, NULL, sum(observations)) AS observations
    FROM {_PANEL} AS panel WHERE panel.area <> '{NATIONAL_AREA}' GROUP BY information, year)"""
)

PRICE_MATRIX = _chart_matrix_sql("price")

OBSERVATION_MATRIX = _chart_matrix_sql("observations")

FAMILY_MATRIX = f"""
    SELECT area, year, avg(avg_size_of_family) AS avg_size_of_family, avg(num_of_families) AS num_of_families
    FROM {_PANEL} GROUP BY area, year"""

AREA_SERIES = f"""
    SELECT selection_id, area, year, {_pivot_dwelling_types_sql("price", "observations")}
    FROM {_SELECTIONS} JOIN {_CHOICES} USING (house_type) JOIN {_TOTALS} USING (area, information)
    GROUP BY selection_id, area, year"""

AREA_FAMILY_SERIES = f"SELECT * EXCLUDE (house_type) FROM {_SELECTIONS} JOIN ({FAMILY_MATRIX}) USING (area)"

PRICE_RANGE = f"SELECT * EXCLUDE (chart) FROM {_RANGES} WHERE chart = 'price'"

OBSERVATION_RANGE = (
    f"SELECT * EXCLUDE (chart) FROM {_RANGES} WHERE chart = 'observations'"
)

FAMILY_RANGE = f"""
    SELECT area, measure, min(value) AS min_value, max(value) AS max_value, stddev_samp(value) AS std_value,
        min_value - 2 * std_value AS axis_low, max_value + 2 * std_value AS axis_high
    FROM ({FAMILY_MATRIX}) UNPIVOT INCLUDE NULLS (value FOR measure IN (avg_size_of_family, num_of_families))
    GROUP BY area, measure"""

FAMILY_CHART = f"""
    WITH areas AS (FROM ({FAMILY_MATRIX}) WHERE area <> '{NATIONAL_AREA}')
    SELECT area, measure, year, value, min(value) OVER line - 2 * stddev_samp(value) OVER line AS axis_low,
        max(value) OVER line + 2 * stddev_samp(value) OVER line AS axis_high
    FROM (
        FROM areas UNION ALL
        SELECT '{NATIONAL_AREA}', year, avg(avg_size_of_family), sum(num_of_families) FROM areas GROUP BY year
    ) UNPIVOT INCLUDE NULLS (value FOR measure IN (avg_size_of_family, num_of_families))
    WINDOW line AS (PARTITION BY area, measure)"""

DISTINCT_AREAS = "SELECT area, row_number() OVER (ORDER BY area) - 1 AS ordinal FROM explorer_panel GROUP BY area"

FORECAST_SEGMENTS = f"""
    SELECT area, information, year, price, dense_rank() OVER latest_first = 1 AS is_forecast,
        dense_rank() OVER latest_first <= 2 AS in_connector
    FROM {_TOTALS} WINDOW latest_first AS (ORDER BY year DESC)"""
