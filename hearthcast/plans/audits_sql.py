"""DuckDB reference SQL for the queries in ``plans.audits``."""

from hearthcast.plans import shared_sql as sql
from hearthcast.plans.panel_sql import FORWARD_FILL, NEXT_PERIOD_LABEL, PIVOT_INDICATORS
from hearthcast.plans.shared_sql import (
    DISTINCT_PRICES,
    POPULATION,
    PRICES,
    SERIES_WINDOW,
)
from hearthcast.schema import DWELLING_TYPES, PRICE, RESPONSE

PANEL_VALIDATION = f"""
    SELECT * FROM (
        SELECT area, information, year, unnest([
            if(n > 1, 'repeated_row', NULL),
            if(information NOT IN {DWELLING_TYPES}, 'unknown_type', NULL),
            if(year NOT BETWEEN 2008 AND 2016, 'year_out_of_range', NULL),
            if(price_per_square_meter <= 0, 'nonpositive_price', NULL),
            if(price_per_square_meter IS NOT NULL AND (observations > 0) IS NOT TRUE, 'price_without_sales', NULL),
            if(next_year > year + 1, 'year_gap', NULL),
            if(next_year IS NULL AND year < 2016, 'ends_early', NULL)]) AS rule
        FROM (
            SELECT *, lead(year) OVER ({SERIES_WINDOW}) AS next_year
            FROM (SELECT *, count(*) AS n FROM {PRICES} GROUP BY ALL)))
    WHERE rule IS NOT NULL"""

SERIES_ATTRITION = f"""
    SELECT area, information, count(*) AS n_rows, count(price_per_square_meter) AS n_prices,
        count(joinable) AS n_joinable, count(price_per_square_meter) FILTER (joinable) AS n_joinable_prices,
        CASE WHEN n_prices < 3 THEN 'sparse' WHEN n_joinable = 0 THEN 'no_indicators'
            WHEN count(joinable) FILTER (year = 2016) = 0 THEN 'no_2016_row' ELSE 'kept' END AS outcome
    FROM {DISTINCT_PRICES} LEFT JOIN (SELECT area, year, true AS joinable FROM ({PIVOT_INDICATORS})) USING (area, year)
    GROUP BY area, information"""


def _area_keys_sql(table_name: str) -> str:
    return f"""(
        SELECT DISTINCT area, {sql.area_code("area")} AS code, regexp_replace(area, '^[0-9]+[_ ]', '') AS name
        FROM {table_name})"""


AREA_KEY_MISMATCHES = f"""
    SELECT lost.area, count(known.area) AS n_candidates, min(known.area) AS suggested_area
    FROM (FROM {_area_keys_sql("housing_prices")} WHERE area NOT IN (SELECT area FROM area_indicators)) AS lost
    LEFT JOIN {_area_keys_sql("area_indicators")} AS known ON coalesce(lost.code = known.code, lost.name = known.name)
    GROUP BY lost.area"""

INDICATOR_COVERAGE = f"""
    WITH reporting AS (
        SELECT DISTINCT information AS indicator, area, year FROM {sql.cells("area_indicators")}
    ), priced AS (
        SELECT DISTINCT area, year FROM {PRICES} WHERE price_per_square_meter IS NOT NULL
    ), grid AS (
        SELECT indicator, CAST(unnest(generate_series(2008, 2016)) AS INT) AS year
        FROM (SELECT DISTINCT information AS indicator FROM area_indicators)
    )
    SELECT *, n_covered / nullif(n_priced, 0) AS coverage FROM (
        SELECT indicator, year,
            (SELECT count(*) FROM reporting WHERE indicator = grid.indicator AND year = grid.year) AS n_reporting,
            (SELECT count(*) FROM priced WHERE year = grid.year) AS n_priced,
            (SELECT count(*) FROM reporting JOIN priced USING (area, year)
                WHERE indicator = grid.indicator AND year = grid.year) AS n_covered
        FROM grid)"""

_COMPAT_FILLED = sql.filled(
    sql.with_next_row_price(DISTINCT_PRICES), (PRICE, RESPONSE), "ORDER BY place"
)

LEAKAGE_AUDIT = f"""
    SELECT area, information, year, labelled.response, compat.response AS compat_response,
        filled.price_per_square_meter AS filled_price, compat.price_per_square_meter AS compat_price
    FROM ({NEXT_PERIOD_LABEL}) AS labelled
    JOIN ({FORWARD_FILL}) AS filled USING (area, information, year)
    JOIN {_COMPAT_FILLED} AS compat USING (area, information, year)
    WHERE labelled.response IS DISTINCT FROM compat_response OR filled_price IS DISTINCT FROM compat_price"""


def _spreadsheet_time_sql(expr: str) -> str:
    return f"(60 * floor({expr}) + 100 * ({expr} - floor({expr}))) / 1440"


POPULATION_RATIO_AUDIT = f"""
    SELECT year, county, population_area_ratio AS stored_ratio, population / nullif(area, 0) AS density, CASE
        WHEN stored_ratio IS NULL OR density IS NULL THEN 'unknown'
        WHEN abs(stored_ratio - density) <= 0.01 THEN 'ok'
        WHEN abs(stored_ratio - {_spreadsheet_time_sql("density")}) <= 0.001 THEN 'ratio_corrupt'
        WHEN stored_ratio <> 0 AND abs(area - {_spreadsheet_time_sql("population / stored_ratio")}) <= 0.001 THEN 'area_corrupt'
        ELSE 'other' END AS verdict
    FROM {POPULATION}"""

POPULATION_TOTAL_CHECK = f"""
    SELECT year, count(*) FILTER (municipal) AS n_counties,
        count(*) FILTER (municipal AND population IS NULL) AS n_missing,
        CAST(sum(population) FILTER (municipal) AS BIGINT) AS counted,
        CAST(sum(population) FILTER (NOT municipal) AS BIGINT) AS stated, stated - counted AS difference
    FROM (SELECT DISTINCT *, regexp_matches(county, '^[0-9]+ ') AS municipal FROM {POPULATION}) GROUP BY year"""
