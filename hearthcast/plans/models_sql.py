"""DuckDB reference SQL for the queries in ``plans.models`` that do not fit a model."""

from hearthcast.plans.shared_sql import DISTINCT_PRICES, with_next_year_price

_PAIRS = f"""(
    SELECT area, information, year, price_per_square_meter AS price, response, abs(response - price) AS miss
    FROM {with_next_year_price(DISTINCT_PRICES)} WHERE miss IS NOT NULL)"""

BASELINE_SCORES = f"""
    SELECT information, year, count(*) AS n_pairs, sqrt(avg(miss * miss)) AS rmse,
        if(count(DISTINCT response) > 1, 1 - avg(miss * miss) / var_pop(response), NULL) AS r2,
        if(count(DISTINCT price) > 1, 1 - avg(miss * miss) / var_pop(price), NULL) AS r2_compat
    FROM {_PAIRS} GROUP BY information, year"""

ADABOOST_REWEIGHT = f"""
    WITH losses AS (
        SELECT area, information, year, coalesce(miss / nullif(max(miss) OVER (), 0), 0) AS loss FROM {_PAIRS}
    ), weights AS (
        SELECT *, if(e > 0 AND e < 0.5, pow(e / (1 - e), 0.001 * (1 - loss)), 1) AS weight
        FROM (SELECT *, avg(loss) OVER () AS e FROM losses)
    )
    SELECT area, information, year, loss, weight / sum(weight) OVER () AS row_weight,
        CASE WHEN e = 0 THEN 1 WHEN e < 0.5 THEN 0.001 * ln((1 - e) / e) END AS tree_weight
    FROM weights"""
