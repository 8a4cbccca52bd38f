"""DuckDB reference SQL for the exact (non-approximate) queries in ``plans.summaries``."""

from hearthcast.plans.panel_sql import ENRICH_PANEL
from hearthcast.plans.shared_sql import DISTINCT_PRICES, history, with_next_year_price
from hearthcast.schema import FAMILY_MEASURES, INDICATORS, NATIONAL_AREA

NATIONAL_ROLLUP = f"""
    SELECT year, '{NATIONAL_AREA}' AS area, information, avg(price_per_square_meter) AS price_per_square_meter,
        sum(observations) AS observations, avg(avg_size_of_family) AS avg_size_of_family,
        sum(num_of_families) AS num_of_families
    FROM {history(DISTINCT_PRICES, "family_stats", FAMILY_MEASURES)} GROUP BY year, information"""

PRICE_INDEX = f"""
    SELECT information, year, coalesce(n_series, 0) AS n_series, growth,
        100 * product(1 + coalesce(growth, 0)) OVER (PARTITION BY information ORDER BY year) AS price_index
    FROM (
        SELECT information, unnest(generate_series(min(year), max(year)))::INT AS year
        FROM {DISTINCT_PRICES} WHERE price_per_square_meter > 0 GROUP BY information
    ) LEFT JOIN (
        SELECT information, year + 1 AS year, count(*) AS n_series,
            sum(response * observations) / sum(price_per_square_meter * observations) - 1 AS growth
        FROM {with_next_year_price(DISTINCT_PRICES)}
        WHERE price_per_square_meter > 0 AND response > 0 AND observations > 0 GROUP BY ALL
    ) USING (information, year)"""

WEIGHTED_MEDIAN = f"""
    SELECT information, year, total_weight, min(price_per_square_meter) AS median_price
    FROM (
        SELECT *, sum(observations) OVER (PARTITION BY information, year) AS total_weight,
            sum(observations) OVER (PARTITION BY information, year ORDER BY price_per_square_meter) AS reached
        FROM {DISTINCT_PRICES} WHERE price_per_square_meter IS NOT NULL AND observations > 0)
    WHERE 2 * reached >= total_weight GROUP BY information, year, total_weight"""


def _correlation_sql(column: str) -> str:
    both_have_variance = f"""count(DISTINCT value) FILTER ({column} IS NOT NULL) > 1
        AND count(DISTINCT {column}) FILTER (value IS NOT NULL) > 1"""
    return f"if({both_have_variance}, corr(value, {column}), NULL)"


INDICATOR_PRICE_CORRELATION = f"""
    SELECT information, indicator, count(value) AS n_level, {_correlation_sql("price_per_square_meter")} AS level_corr,
        count(value + growth) AS n_growth, {_correlation_sql("growth")} AS growth_corr
    FROM (
        SELECT *, response / price_per_square_meter - 1 AS growth
        FROM {with_next_year_price(f"({ENRICH_PANEL} WHERE price_per_square_meter > 0)")}
    ) UNPIVOT INCLUDE NULLS (value FOR indicator IN ({", ".join(INDICATORS)}))
    GROUP BY information, indicator"""
