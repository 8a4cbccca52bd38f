"""DuckDB subqueries shared by the ``*_sql`` modules."""

from collections.abc import Iterable, Sequence

from hearthcast.sources.tables import TABLE_SCHEMAS

SERIES_WINDOW = "PARTITION BY area, information ORDER BY year"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def table(table_name: str) -> str:
    """Build a subquery that reads a table and replaces NaN with null."""
    double_columns = [
        column
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if dtype == "double"
    ]
    return f"(SELECT * REPLACE ({format_each('if(isnan({0}), NULL, {0}) AS {0}', double_columns)}) FROM {table_name})"


def cells(table_name: str) -> str:
    """Build a subquery that unpivots a wide statistics table to one row per value."""
    return f"""(
        SELECT information, area, CAST(substr(header, 2) AS INT) AS year, value
        FROM (UNPIVOT {table(table_name)} ON COLUMNS('^y[0-9]+$') INTO NAME header VALUE value))"""


def totals(table_name: str, indicators: Sequence[str]) -> str:
    """Build a subquery that sums the given indicators per area and year."""
    return f"""(
        SELECT area, year, {format_each("sum(value) FILTER (information = '{0}') AS {0}", indicators)}
        FROM {cells(table_name)} WHERE information IN ({format_each("'{0}'", indicators)}) GROUP BY area, year)"""


def filter_covered_series(prices: str) -> str:
    """Build a subquery that keeps only the series with at least three non-null prices."""
    return f"(FROM {prices} QUALIFY count(price_per_square_meter) OVER (PARTITION BY area, information) >= 3)"


def history(prices: str, table_name: str, indicators: Sequence[str]) -> str:
    """Build a subquery that joins series with enough prices to the totals of a statistics table."""
    return f"(FROM {filter_covered_series(prices)} JOIN {totals(table_name, indicators)} USING (area, year))"


def with_next_year_price(relation: str) -> str:
    """Build a subquery that labels deduplicated panel rows with their series' price exactly one year later."""
    return f"""(
        SELECT *,
            max(price_per_square_meter) OVER ({SERIES_WINDOW} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS response
        FROM {relation})"""


def with_next_row_price(relation: str) -> str:
    """Build a subquery that adds a global row number (``place``) and, except in 2016, the next row's price."""
    return f"""(
        SELECT *, if(year = 2016, NULL, lead(price_per_square_meter) OVER (ORDER BY place)) AS response
        FROM (SELECT *, row_number() OVER (ORDER BY area, information, year) AS place FROM {relation}))"""


def filled(relation: str, columns: Sequence[str], window: str) -> str:
    """Build a subquery that fills nulls with each column's last non-null value in the window."""
    fill_exprs = format_each(
        f"last_value({{0}} IGNORE NULLS) OVER ({window}) AS {{0}}", columns
    )
    return f"(SELECT * REPLACE ({fill_exprs}) FROM {relation})"


def area_code(column: str) -> str:
    """Build an expression that extracts the numeric code from an area key, or null if it has none."""
    return f"nullif(regexp_extract({column}, '^([0-9]+)[_ ]', 1), '')"


PRICES = table("housing_prices")
DISTINCT_PRICES = f"(SELECT DISTINCT * FROM {PRICES})"
POPULATION = table("area_population")
