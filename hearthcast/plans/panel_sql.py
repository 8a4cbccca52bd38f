"""DuckDB reference SQL for the queries in ``plans.panel``."""

from hearthcast.plans import shared_sql as sql
from hearthcast.plans.shared_sql import (
    DISTINCT_PRICES,
    POPULATION,
    PRICES,
    SERIES_WINDOW,
)
from hearthcast.schema import FAMILY_MEASURES, INDICATORS, MEASURES

UNPIVOT_YEARS = f"SELECT * FROM {sql.cells('area_indicators')}"

PIVOT_INDICATORS = f"SELECT * FROM {sql.totals('area_indicators', INDICATORS)}"

SERIES_COVERAGE = f"""
    SELECT area, information, count(*) AS n_rows, count(price_per_square_meter) AS n_prices,
        count(observations) AS n_observations
    FROM {PRICES} GROUP BY area, information HAVING n_prices >= 3"""

DROP_SPARSE_SERIES = f"SELECT * FROM {sql.filter_covered_series(PRICES)}"

FAMILY_PANEL = f"SELECT * FROM {PRICES} JOIN {sql.totals('family_stats', FAMILY_MEASURES)} USING (area, year)"

ENRICH_PANEL = (
    f"SELECT * FROM {sql.history(DISTINCT_PRICES, 'area_indicators', INDICATORS)}"
)

DENSITY_PRICE_PANEL = f"""
    WITH totals AS (
        SELECT {sql.area_code("county")} AS code, year, CAST(sum(population) AS BIGINT) AS population,
            sum(area) AS land_area
        FROM (SELECT DISTINCT * FROM {POPULATION}) WHERE population IS NOT NULL AND area > 0 GROUP BY code, year
    )
    SELECT area, information, year, price_per_square_meter, population, land_area, population / land_area AS density
    FROM (SELECT *, {sql.area_code("area")} AS code FROM {DISTINCT_PRICES}) LEFT JOIN totals USING (code, year)"""

NEXT_PERIOD_LABEL = f"""
    SELECT * REPLACE (if(year = 2016, NULL, response) AS response) FROM {sql.with_next_year_price(DISTINCT_PRICES)}"""

NEXT_PERIOD_LABEL_COMPAT = (
    f"SELECT * EXCLUDE (place) FROM {sql.with_next_row_price(PRICES)}"
)

FORWARD_FILL = f"SELECT * FROM {sql.filled(DISTINCT_PRICES, MEASURES, SERIES_WINDOW)}"

FORWARD_FILL_COMPAT = (
    f"SELECT * FROM {sql.filled(PRICES, MEASURES, 'ORDER BY area, information, year')}"
)

BACKWARD_FILL = (
    f"SELECT * FROM {sql.filled(DISTINCT_PRICES, MEASURES, f'{SERIES_WINDOW} DESC')}"
)

TEMPORAL_SPLIT = f"""
    SELECT *, CASE year WHEN 2016 THEN 'score' WHEN 2015 THEN 'test' ELSE 'train' END AS split FROM {PRICES}"""
