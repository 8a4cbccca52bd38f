"""Expression helpers for wide DataFrames and dynamically named columns.

Wide projections are built as SQL strings, which need only one JVM call per column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.schema import INFORMATION, SchemaError


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"{float(value)!r}D"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def lookup_by_dwelling_type(mapping: Mapping[str, float]) -> Column:
    """Map each row's dwelling type to its value, or null if absent. A join on so few keys would be badly skewed."""
    keys = F.lit(list(mapping)).cast("array<string>")
    values = F.lit(list(mapping.values())).cast("array<double>")
    return F.map_from_arrays(keys, values)[F.col(INFORMATION)]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark treats NaN as a number in counts, sums and fills."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in double_columns}
    )


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise a SchemaError that names the source if any required column is missing."""
    available = list(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{source} lacks the columns {missing}; it has {available}")
