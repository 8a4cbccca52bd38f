"""Schemas and a reader for the Parquet tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.functions.columns import nan_to_null, quoted, require_columns
from hearthcast.schema import (
    AREA,
    FAMILY_MEASURES,
    INFORMATION,
    POPULATION_COLUMNS,
    PRICE_COLUMNS,
)
from hearthcast.settings import HISTORY_YEARS

_STATISTICS_COLUMNS = {
    INFORMATION: "string",
    AREA: "string",
    **{f"y{year}": "double" for year in HISTORY_YEARS},
}
_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line": "string"}

TABLE_SCHEMAS = {
    "housing_prices": PRICE_COLUMNS,
    "area_indicators": _STATISTICS_COLUMNS,
    "family_stats": _STATISTICS_COLUMNS,
    "area_population": POPULATION_COLUMNS,
    "explorer_panel": {
        "row_index": "bigint",
        **PRICE_COLUMNS,
        **dict.fromkeys(FAMILY_MEASURES, "double"),
    },
    "explorer_selections": {
        "selection_id": "bigint",
        "selected_at": "timestamp",
        AREA: "string",
        "house_type": "string",
    },
    "price_revisions": {
        "revision_id": "bigint",
        "released_at": "timestamp",
        **PRICE_COLUMNS,
    },
    "price_lines": _LINE_COLUMNS,
    "indicator_lines": _LINE_COLUMNS,
    "population_lines": _LINE_COLUMNS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, cast it to its declared schema and convert NaN to null."""
    path = table_path(data_dir, table_name)
    raw_df = spark.read.parquet(path)
    require_columns(raw_df.columns, TABLE_SCHEMAS[table_name], path)
    cast_exprs = [
        f"CAST({quoted(column)} AS {data_type}) AS {quoted(column)}"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    ]
    return nan_to_null(raw_df.selectExpr(*cast_exprs))
