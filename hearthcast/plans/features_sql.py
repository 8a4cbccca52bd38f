"""DuckDB reference SQL for the queries in ``plans.features``."""

from hearthcast.plans import shared_sql as sql
from hearthcast.plans.shared_sql import DISTINCT_PRICES, PRICES, SERIES_WINDOW
from hearthcast.schema import INDICATORS, MEASURES

_NUMERIC_COLUMNS = (*MEASURES, *INDICATORS)

_CATEGORY_CODES = """
    dense_rank() OVER (ORDER BY area) - 1 AS area_code,
    dense_rank() OVER (ORDER BY information) - 1 AS information_code"""

_MODELLING_COLUMNS = f"""
    CASE year WHEN 2016 THEN 'score' WHEN 2015 THEN 'test' ELSE 'train' END AS split,
    {sql.format_each("{0} IS NOT NULL", _NUMERIC_COLUMNS, " AND ")} AS complete, {_CATEGORY_CODES}"""

_CARDINALITIES = "max(area_code) OVER () + 1 AS n_areas, max(information_code) OVER () + 1 AS n_types"

LABEL_ENCODE = f"SELECT area, information, year, {_CATEGORY_CODES} FROM housing_prices"

ONE_HOT_ENCODE = f"""
    SELECT area, information, year, n_areas + n_types AS n_features,
        [area_code, n_areas + information_code] AS positions
    FROM (SELECT *, {_CARDINALITIES} FROM ({LABEL_ENCODE}))"""

ORDERED_CATEGORIES = """
    WITH sorted AS (
        SELECT *, row_number() OVER (ORDER BY area, information, year) AS place, count(*) OVER () AS n_rows
        FROM housing_prices
    ), met AS (
        SELECT area AS category, place FROM sorted UNION ALL SELECT information, n_rows + place FROM sorted
    )
    SELECT category, row_number() OVER (ORDER BY min(place)) - 1 AS ordinal FROM met GROUP BY category"""

_LABELLED = sql.with_next_year_price(
    sql.history(DISTINCT_PRICES, "area_indicators", INDICATORS)
)

TRAINING_TABLE = f"SELECT *, {_MODELLING_COLUMNS} FROM {sql.filled(_LABELLED, _NUMERIC_COLUMNS, SERIES_WINDOW)}"

_LABELLED_COMPAT = sql.with_next_row_price(
    sql.history(PRICES, "area_indicators", INDICATORS)
)

TRAINING_TABLE_COMPAT = f"""
    SELECT * EXCLUDE (place), {_MODELLING_COLUMNS}
    FROM {sql.filled(_LABELLED_COMPAT, (*_NUMERIC_COLUMNS, "response"), "ORDER BY place")}"""

FEATURE_MATRIX = f"""
    SELECT area, information, year, split, response, len(numbers) + n_areas + n_types AS n_features,
        [place - 1 FOR place IN generate_series(1, len(numbers)) IF numbers[place] <> 0]
            || [len(numbers) + area_code, len(numbers) + n_areas + information_code] AS positions,
        [number FOR number IN numbers IF number <> 0] || CAST([1, 1] AS DOUBLE[]) AS feature_values
    FROM (SELECT *, [year, {", ".join(_NUMERIC_COLUMNS)}] AS numbers, {_CARDINALITIES} FROM ({TRAINING_TABLE}))
    WHERE complete"""
