"""DuckDB reference SQL for the queries in ``plans.files``."""

from collections.abc import Sequence

from hearthcast.plans.shared_sql import POPULATION, format_each, table
from hearthcast.schema import PANEL_KEY, MEASURES

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^";]*)'


def _records_sql(table_name: str, required_columns: Sequence[str]) -> str:
    """Build a subquery that parses each file's non-empty data lines and extracts the required columns as strings."""
    return rf"""(
        WITH texts AS (
            SELECT *, regexp_replace(if(line_no = 1, regexp_replace(line, '^\x{{FEFF}}', ''), line), '\r$', '') AS text
            FROM {table_name}
        ), split AS (
            SELECT *, CASE WHEN regexp_full_match(text || ';', '({_FIELD_PATTERN};)+') THEN [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(text || ';', '({_FIELD_PATTERN});', 1)] END AS fields
            FROM texts
        ), headers AS (
            SELECT file_name, fields AS header FROM split
            WHERE line_no = 1 AND {format_each("len([field FOR field IN fields IF field = '{0}']) = 1", required_columns, " AND ")}
        )
        SELECT *, coalesce(len(fields) = len(header), false) AS well_shaped,
            {format_each("fields[list_position(header, '{0}')] AS {0}", required_columns)}
        FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND text <> '')"""


def _is_numeric_sql(column: str) -> str:
    return rf"regexp_full_match({column}, '|NA|NaN|-?[0-9]+(\.[0-9]+)?')"


def _parse_double_sql(column: str) -> str:
    return f"TRY_CAST(nullif({column}, 'NaN') AS DOUBLE)"


_VALIDATED_PRICES = f"""(
    SELECT *, CASE
        WHEN header IS NULL THEN 'bad_header'
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN area = '' OR information = '' THEN 'missing_key'
        WHEN NOT regexp_full_match(year, '[0-9]{{4}}') THEN 'bad_year'
        WHEN NOT ({_is_numeric_sql("price_per_square_meter")} AND {_is_numeric_sql("observations")}) THEN 'bad_number'
    END AS reason
    FROM {_records_sql("price_lines", (*PANEL_KEY, *MEASURES))})"""

SCAN_PRICES = f"""
    SELECT file_name, line_no, area, information, TRY_CAST(year AS INT) AS year,
        {_parse_double_sql("price_per_square_meter")} AS price_per_square_meter, {_parse_double_sql("observations")} AS observations
    FROM {_VALIDATED_PRICES} WHERE reason IS NULL"""

PRICE_LINE_REJECTS = f"SELECT file_name, line_no, line, reason FROM {_VALIDATED_PRICES} WHERE reason IS NOT NULL"

SCAN_INDICATORS = f"""
    WITH cells AS (
        SELECT file_name, line_no, information, area, unnest(header) AS heading, unnest(fields) AS cell
        FROM {_records_sql("indicator_lines", ("information", "area"))}
        WHERE well_shaped AND information <> '' AND area <> '' AND len(list_distinct(header)) = len(header)
    )
    SELECT file_name, line_no, information, area, TRY_CAST(heading AS INT) AS year, {_parse_double_sql("cell")} AS value
    FROM cells WHERE heading NOT IN ('information', 'area')
    QUALIFY cell NOT IN ('', 'NA', 'NaN')
        AND bool_and(regexp_full_match(heading, '[0-9]{{4}}') AND {_is_numeric_sql("cell")})
            OVER (PARTITION BY file_name, line_no)"""

SCAN_POPULATION = rf"""
    SELECT * EXCLUDE (repaired), population / nullif(area, 0) AS population_area_ratio, repaired
    FROM (
        SELECT file_name, line_no, TRY_CAST(year AS INT) AS year, county,
            TRY_CAST(regexp_extract(replace(area, ',', '.'), '^[0-9]+(\.[0-9]+)?') AS DOUBLE) AS area,
            TRY_CAST(population AS BIGINT) AS population, regexp_matches(area, ',|\..*\.') AS repaired
        FROM {_records_sql("population_lines", ("year", "county", "area", "population"))}
        WHERE well_shaped AND county <> '' AND regexp_full_match(year, '[0-9]{{4}}')
            AND regexp_full_match(population, '[0-9]{{0,18}}')
            AND regexp_full_match(area, '|[0-9]+([.,][0-9]+)?|[0-9]+\.[0-9][0-9]\.00'))"""

SCAN_FAMILY = f"SELECT * FROM {table('family_stats')}"

POPULATION_DENSITY = f"SELECT * REPLACE (population / nullif(area, 0) AS population_area_ratio) FROM {POPULATION}"

SCAN_PREDICTIONS = f"SELECT * EXCLUDE (row_index) FROM {table('explorer_panel')}"

SINK_PREDICTIONS = f"""
    SELECT row_number() OVER (
        ORDER BY area, information, year, price_per_square_meter NULLS FIRST, observations NULLS FIRST,
            avg_size_of_family NULLS FIRST, num_of_families NULLS FIRST) AS row_no, *
    FROM ({SCAN_PREDICTIONS})"""
