"""DuckDB reference SQL that fully recomputes the final results of the queries in ``plans.updates``."""

from hearthcast.plans import shared_sql as sql
from hearthcast.plans.explorer_sql import OBSERVATION_RANGE, PRICE_RANGE
from hearthcast.plans.shared_sql import DISTINCT_PRICES, SERIES_WINDOW
from hearthcast.schema import MEASURES, NATIONAL_AREA

STREAM_LATEST_PRICES = f"""
    SELECT area, information, year, price_per_square_meter, observations, revision_id,
        count(*) OVER (PARTITION BY area, information, year) AS n_revisions
    FROM (SELECT DISTINCT * FROM {sql.table("price_revisions")})
    QUALIFY row_number() OVER (PARTITION BY area, information, year ORDER BY released_at DESC, revision_id DESC) = 1"""

PRICE_UPSERT = f"""
    SELECT * EXCLUDE (n_revisions) FROM ({STREAM_LATEST_PRICES})
    UNION ALL
    SELECT *, NULL FROM {DISTINCT_PRICES} ANTI JOIN price_revisions USING (area, information, year)"""


def _label_and_fill_sql(panel: str) -> str:
    return f"""(
        SELECT area, information, year, response, price_per_square_meter AS filled_price,
            observations AS filled_observations
        FROM {sql.filled(sql.with_next_year_price(panel), MEASURES, SERIES_WINDOW)})"""


INCREMENTAL_LABEL_REFRESH = f"""
    SELECT area, information, year, if(existed, 'update', 'insert') AS change_type,
        response, filled_price, filled_observations
    FROM ({_label_and_fill_sql(f"({PRICE_UPSERT})")} EXCEPT {_label_and_fill_sql(DISTINCT_PRICES)})
    LEFT JOIN (SELECT area, information, year, true AS existed FROM {DISTINCT_PRICES})
        USING (area, information, year)"""

STREAM_NATIONAL_ROLLUP = f"""
    SELECT year, '{NATIONAL_AREA}' AS area, information, count(price_per_square_meter) AS n_priced,
        avg(price_per_square_meter) AS price_per_square_meter, sum(observations) AS observations
    FROM ({PRICE_UPSERT}) GROUP BY year, information"""

STREAM_SERIES_COVERAGE = f"""
    SELECT area, information, coalesce(earlier.n, 0) AS n_before, later.n AS n_after,
        if(n_before >= 3, if(n_after >= 3, 'kept', 'lost'), if(n_after >= 3, 'gained', 'sparse')) AS status
    FROM (
        SELECT area, information, count(price_per_square_meter) AS n FROM ({PRICE_UPSERT})
        GROUP BY area, information HAVING count(revision_id) > 0
    ) AS later LEFT JOIN (
        SELECT area, information, count(price_per_square_meter) AS n FROM {DISTINCT_PRICES} GROUP BY area, information
    ) AS earlier USING (area, information)"""

STREAM_INDICATOR_TOTALS = f"""
    SELECT information, area, year, sum(value) AS total, count(*) AS n_cells
    FROM {sql.cells("area_indicators")} GROUP BY information, area, year"""

STREAM_SELECTION_RANGES = f"""
    SELECT selection_id,
        if(house_type IN ('block_of_flats', 'single_family_houses', 'both'), if(found, 'ok', 'no_data'), 'bad_type')
            AS status,
        price.axis_low AS price_low, price.axis_high AS price_high,
        sales.axis_low AS observations_low, sales.axis_high AS observations_high
    FROM (SELECT DISTINCT selection_id, area, house_type FROM explorer_selections)
    LEFT JOIN (SELECT *, true AS found FROM ({PRICE_RANGE})) AS price USING (area, house_type)
    LEFT JOIN ({OBSERVATION_RANGE}) AS sales USING (area, house_type)"""
