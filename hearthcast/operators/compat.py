"""Spreadsheet-style labelling and forward filling across the globally sorted panel.

These operators ignore series boundaries, so values leak between areas. They exist to reproduce
figures published that way; see ``operators.series`` for the leak-free versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted, with_expressions
from hearthcast.operators.ordering import POSITION, SortedTable, split_last_duplicate
from hearthcast.operators.skew import DUPLICATE_COUNT
from hearthcast.schema import AREA, PANEL_KEY, MEASURES, PRICE, RESPONSE, YEAR
from hearthcast.session import get_shuffle_partitions
from hearthcast.settings import SCORE_YEAR
from hearthcast.storage import materialize, materialize_bucketed

_ENDS_AREA = "_ends_area"
_FIRST_PRICE = "_first_price"
_NEXT_PRICE = "_next_price"


def _sort_columns(panel: DataFrame) -> list[str]:
    return [*PANEL_KEY, *(name for name in MEASURES if name in panel.columns)]


def sort_panel(panel: DataFrame) -> SortedTable:
    """Sort a panel by area, dwelling type and year. Duplicates must already be dropped or counted."""
    return SortedTable.of(panel, _sort_columns(panel))


def _mask_score_year_label(next_price: Column, score_year: int) -> Column:
    return F.when(F.col(YEAR) != score_year, next_price)


def label_next_row(panel: SortedTable, score_year: int = SCORE_YEAR) -> SortedTable:
    """Add the next row's price as ``response``, ignoring series boundaries. It is null in ``score_year``."""
    shifted = panel.with_column(RESPONSE, F.col(PRICE)).shift_up(RESPONSE)
    return shifted.with_column(
        RESPONSE, _mask_score_year_label(F.col(RESPONSE), score_year)
    )


def _label_and_fill_by_area(
    panel: DataFrame, columns: Sequence[str], score_year: int
) -> DataFrame:
    """Label and forward-fill each area independently, recording its first price and flagging its last row."""
    area_window = Window.partitionBy(AREA).orderBy(*_sort_columns(panel)[1:])
    window_columns = {
        RESPONSE: F.lead(PRICE).over(area_window),
        POSITION: F.row_number().over(area_window),
        _ENDS_AREA: F.lead(F.lit(False), default=True).over(area_window),
        _FIRST_PRICE: F.first(PRICE).over(
            area_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    df = panel.withColumns(window_columns)
    if DUPLICATE_COUNT in df.columns:
        df = split_last_duplicate(df, PRICE, RESPONSE)
        df = df.withColumn(_ENDS_AREA, F.col(_ENDS_AREA) & (F.col(POSITION) % 2 == 1))
    fill_window = f"PARTITION BY {AREA} ORDER BY {POSITION} ROWS UNBOUNDED PRECEDING"
    fill_exprs = {
        name: f"last({quoted(name)}, true) OVER ({fill_window})"
        for name in (*columns, RESPONSE)
    }
    return with_expressions(
        df.withColumn(RESPONSE, _mask_score_year_label(F.col(RESPONSE), score_year)),
        fill_exprs,
    ).drop(POSITION)


def label_and_fill(
    panel: DataFrame, columns: Sequence[str], score_year: int = SCORE_YEAR
) -> DataFrame:
    """Label each row with the next row's unfilled price, then forward-fill ``columns`` and the label globally.

    An area's rows are contiguous in sort order, so only each area's last row needs a global sort to
    propagate values between adjacent areas. The other rows stay partitioned by area.
    """
    df = materialize_bucketed(
        _label_and_fill_by_area(panel, columns, score_year),
        AREA,
        get_shuffle_partitions(panel.sparkSession),
    )
    carry_columns = {name: f"_above_{i}" for i, name in enumerate((*columns, RESPONSE))}

    def resolve_response(next_price: Column) -> Column:
        return F.coalesce(
            F.when(F.col(_ENDS_AREA), _mask_score_year_label(next_price, score_year)),
            RESPONSE,
        )

    # The last rows are read three times, so materialize them to avoid repeated full table scans.
    required_columns = (
        AREA,
        YEAR,
        _ENDS_AREA,
        F.col(_FIRST_PRICE).alias(_NEXT_PRICE),
        *map(quoted, carry_columns),
    )
    last_rows = materialize(df.filter(_ENDS_AREA).select(*required_columns))
    boundaries = (
        SortedTable.of(last_rows, [AREA])
        .shift_up(_NEXT_PRICE)
        .with_column(RESPONSE, resolve_response(F.col(_NEXT_PRICE)))
    )
    carry_values = boundaries.fill_down(
        list(carry_columns), keep_own=False
    ).rows.select(AREA, _NEXT_PRICE, *map(quoted, carry_columns))
    joined = df.join(
        carry_values.toDF(AREA, _NEXT_PRICE, *carry_columns.values()), AREA, "left"
    )

    # Rows with a null area sort first and never match in the join, so look up their next price separately.
    first_area_price = last_rows.agg(F.min_by(_NEXT_PRICE, AREA)).first()[0]
    next_price = F.when(F.col(AREA).isNull(), F.lit(first_area_price)).otherwise(
        F.col(_NEXT_PRICE)
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {carry_column})"
        for name, carry_column in carry_columns.items()
    }
    result = with_expressions(
        joined.withColumn(RESPONSE, resolve_response(next_price)), fill_exprs
    )
    return result.select(
        *[quoted(name) for name in df.columns if name not in (_ENDS_AREA, _FIRST_PRICE)]
    )
