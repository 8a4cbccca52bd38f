"""Reshaping wide statistics tables.

A wide table has the columns ``information`` (the indicator), ``area`` and one per year, named
``y2008`` and so on. Rows with the same indicator and area sum to one total, and a large city
may report thousands of them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted
from hearthcast.operators.skew import collect_summary, sum_by_keys
from hearthcast.schema import AREA, INFORMATION, RESERVED_NAMES, YEAR, SchemaError


def year_columns(wide_df: DataFrame) -> dict[int, str]:
    """Map each year to its column name, in ascending year order."""
    columns_by_year = {
        int(name[1:]): name for name in wide_df.columns if re.fullmatch("y[0-9]+", name)
    }
    if not columns_by_year:
        raise SchemaError(
            f"a statistics table needs a column per year; it has {wide_df.columns}"
        )
    return dict(sorted(columns_by_year.items()))


def indicator_names(wide_df: DataFrame) -> tuple[str, ...]:
    """Return the sorted names of the indicators that have at least one non-null value."""
    non_empty = wide_df.filter(F.coalesce(*year_columns(wide_df).values()).isNotNull())
    return tuple(
        name for (name,) in collect_summary(non_empty.select(INFORMATION).distinct())
    )


def unpivot_years(wide_df: DataFrame) -> DataFrame:
    """Unpivot the year columns into ``year`` and ``value``, dropping null values. Other columns are preserved."""
    columns_by_year = year_columns(wide_df)
    id_columns = [
        quoted(name) for name in wide_df.columns if name not in columns_by_year.values()
    ]
    value_columns = [
        F.col(name).alias(str(year)) for year, name in columns_by_year.items()
    ]
    long_df = wide_df.unpivot(id_columns, value_columns, YEAR, "value")
    return long_df.filter(F.col("value").isNotNull()).withColumn(
        YEAR, F.col(YEAR).cast("int")
    )


def _indexed_indicator_totals(
    wide_df: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Sum the year columns by area and indicator. ``number`` is the 1-based index into ``indicators``.

    The data stays in wide format for the single shuffle, which moves a ninth of the rows that
    unpivoting first would. Partial aggregation reduces a large city's rows before the shuffle.
    """
    if not indicators:
        raise SchemaError("there is no indicator to work with")
    value_columns = list(year_columns(wide_df).values())
    indicator_index = F.array_position(
        F.lit(list(indicators)), F.col(INFORMATION)
    ).alias("number")
    filtered = wide_df.filter(F.col(INFORMATION).isin(*indicators)).select(
        AREA, indicator_index, *value_columns
    )
    return sum_by_keys(filtered, AREA, [AREA, "number"])


def indicator_totals(wide_df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Sum the given indicators per area, returning a wide table partitioned by area."""
    indicator_name = F.element_at(
        F.lit(list(indicators)), F.col("number").cast("int")
    ).alias(INFORMATION)
    return _indexed_indicator_totals(wide_df, indicators).select(
        indicator_name, AREA, *year_columns(wide_df).values()
    )


def _collect_totals_by_area(wide_df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Return one row per area with ``_yearly``, a nested array of totals indexed by indicator, then year."""
    entries = F.collect_list(
        F.struct("number", F.array(*year_columns(wide_df).values()).alias("totals"))
    ).alias("entries")
    per_area = _indexed_indicator_totals(wide_df, indicators).groupBy(AREA).agg(entries)
    index_exprs = [
        f"int(array_position(numbers, {indicators.index(name) + 1}L)) - 1"
        for name in indicators
    ]
    totals_sql = ", ".join(
        f"get(entries, {index_expr}).totals" for index_expr in index_exprs
    )
    return per_area.withColumn("numbers", F.col("entries.number")).selectExpr(
        AREA, f"array({totals_sql}) AS _yearly"
    )


def _unpack_yearly_totals(df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Extract the totals at index ``_year_at`` into one column per indicator, dropping rows where all are null."""
    other_columns = [
        quoted(name) for name in df.columns if name not in ("_yearly", "_year_at")
    ]
    total_exprs = [
        f"get(get(_yearly, {i}), _year_at) AS {quoted(name)}"
        for i, name in enumerate(indicators)
    ]
    return df.selectExpr(*other_columns, *total_exprs).filter(
        f"coalesce({', '.join(map(quoted, indicators))}) IS NOT NULL"
    )


def pivot_indicators(wide_df: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Pivot the indicator totals into columns, with one row per area and year that has a value."""
    years = F.posexplode(F.lit(list(year_columns(wide_df)))).alias("_year_at", YEAR)
    return _unpack_yearly_totals(
        _collect_totals_by_area(wide_df, indicators).select("*", years), indicators
    )


def join_indicators(
    panel: DataFrame, wide_df: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Add the indicators for each row's area and year, dropping rows that have none.

    The panel must be deduplicated so that no area is a hot key. Area is the only join key, so
    the wide result stays partitioned by area for downstream window functions.
    """
    lowercase_names = [
        name.lower() for name in (*panel.columns, *RESERVED_NAMES, *indicators)
    ]
    collisions = [
        name for name in indicators if lowercase_names.count(name.lower()) > 1
    ]
    if collisions:
        raise SchemaError(
            f"the indicators {collisions} would share a name with another column"
        )
    year_index = (
        F.array_position(F.lit(list(year_columns(wide_df))), F.col(YEAR)).cast("int")
        - 1
    )
    joined = panel.withColumn("_year_at", year_index).join(
        _collect_totals_by_area(wide_df, indicators), AREA
    )
    return _unpack_yearly_totals(
        joined.select(*map(quoted, panel.columns), "_yearly", "_year_at"), indicators
    )
