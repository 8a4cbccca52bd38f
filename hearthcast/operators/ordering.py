"""Operators that need a global ordering, without moving the table into a single partition.

The table is range-partitioned into consecutive blocks and materialized, which fixes each row's
block assignment. Blocks are then processed independently, taking boundary values from a
summary with one row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted, with_expressions
from hearthcast.operators.skew import (
    DUPLICATE_COUNT,
    join_local_table,
    materialize_and_join,
    with_row_ids,
)
from hearthcast.session import get_shuffle_partitions
from hearthcast.storage import materialize

BLOCK = "_block"
POSITION = "_position"


def sort_with_salt(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort with a salt as tiebreaker, so rows with a hot sort key can span adjacent partitions."""
    sort_keys = [*map(quoted, order_by), "_tie"]
    # Set the partition count explicitly: duplicates compress so well that Spark would coalesce their partitions.
    partitioned = with_row_ids(df, "_tie").repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("_tie")


def number_sorted_runs(
    df: DataFrame,
    run_keys: Sequence[str],
    output_column: str,
    start: int = 0,
    within: str | None = None,
) -> DataFrame:
    """Add row numbers to data already in sorted runs, such as file splits or sorted partitions.

    ``run_keys`` identify and order the runs. A run's rows must be contiguous within one
    partition. Numbering restarts for each value of ``within``, which must be one of ``run_keys``.
    """
    materialized = materialize(
        df.withColumn(output_column, F.monotonically_increasing_id())
    )
    run_stats = materialized.groupBy(*run_keys).agg(
        F.count("*").alias("_size"), F.min(output_column).alias("_first_id")
    )
    preceding_runs = (
        Window.partitionBy(*[within] if within else [])
        .orderBy(*run_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        start
        + F.coalesce(F.sum("_size").over(preceding_runs), F.lit(0))
        - F.col("_first_id")
    )
    with_offsets = materialize_and_join(
        materialized, run_stats.select(*run_keys, offset.alias("_shift")), run_keys
    )
    return with_offsets.withColumn(
        output_column, F.col(output_column) + F.col("_shift")
    ).drop("_shift")


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: str | None = None,
) -> DataFrame:
    """Number distinct rows from 0 in the given order, separately for each value of ``within``."""
    group_keys = [within] if within else []
    sorted_df = df.orderBy(*group_keys, *order_by).withColumn(
        BLOCK, F.spark_partition_id()
    )
    return number_sorted_runs(
        sorted_df, [*group_keys, BLOCK], output_column, within=within
    ).drop(BLOCK)


def _lead_across_blocks(values: pa.Array) -> pa.Array:
    return pa.concat_arrays([values, pa.nulls(1, values.type)])[1:]


def _forward_fill_across_blocks(values: pa.Array) -> pa.Array:
    return pc.fill_null_forward(pa.concat_arrays([pa.nulls(1, values.type), values]))[
        :-1
    ]


def split_last_duplicate(blocks: DataFrame, column: str, lead_column: str) -> DataFrame:
    """Split the last duplicate out of each collapsed row. It keeps the lead value; the rest use their own value."""
    is_last = F.col("_is_last")
    is_last_flags = F.when(F.col(DUPLICATE_COUNT) > 1, F.lit([False, True])).otherwise(
        F.lit([True])
    )
    updates = {
        lead_column: F.when(is_last, F.col(lead_column)).otherwise(
            F.col(quoted(column))
        ),
        DUPLICATE_COUNT: F.when(is_last, 1).otherwise(F.col(DUPLICATE_COUNT) - 1),
        POSITION: F.col(POSITION) * 2 + is_last.cast("int"),
    }
    return (
        blocks.withColumn("_is_last", F.explode(is_last_flags))
        .withColumns(updates)
        .drop("_is_last")
    )


@dataclass(frozen=True)
class SortedTable:
    """A table with a total row ordering.

    All operators use windows over the same blocks, so chaining them costs a single shuffle.

    Attributes:
        blocks: the rows, each with its block ID and a monotonically increasing position.
        gathered: whether Spark already knows that the data is partitioned by block.
    """

    blocks: DataFrame
    gathered: bool = False

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> Self:
        """Sort rows that are unique on ``order_by``. Apply ``collapse_duplicates`` first if there are duplicates."""
        position_columns = {
            BLOCK: F.spark_partition_id(),
            POSITION: F.monotonically_increasing_id(),
        }
        return cls(
            materialize(
                df.orderBy(*map(quoted, order_by)).withColumns(position_columns)
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the block and position columns."""
        return self.blocks.drop(BLOCK, POSITION)

    def _with_edges(
        self, boundary_exprs: dict[str, str], propagate: Callable[[pa.Array], pa.Array]
    ) -> DataFrame:
        """Aggregate boundary values per block, propagate them across blocks and join them back to the rows."""
        spark = self.blocks.sparkSession
        summary = self.blocks.groupBy(BLOCK).agg(
            *[F.expr(f"{sql} AS {name}") for name, sql in boundary_exprs.items()]
        )
        boundaries = summary.toArrow().sort_by(BLOCK)
        propagated = pa.table(
            {
                BLOCK: boundaries[BLOCK],
                **{
                    name: propagate(boundaries[name].combine_chunks())
                    for name in boundary_exprs
                },
            }
        )
        # Partition by ID, since hash partitioning would assign several blocks to the same task.
        blocks = (
            self.blocks
            if self.gathered
            else self.blocks.repartitionById(get_shuffle_partitions(spark), BLOCK)
        )
        return join_local_table(blocks, propagated, [BLOCK])

    def with_column(self, name: str, value: Column) -> Self:
        """Add or replace a column. The expression must depend only on the current row."""
        return type(self)(self.blocks.withColumn(name, value), self.gathered)

    def shift_up(self, column: str) -> Self:
        """Replace the column with the next row's value (a global ``lead``). The last row gets null."""
        block_window = Window.partitionBy(BLOCK).orderBy(POSITION)
        is_last_in_block = F.lead(POSITION).over(block_window).isNull()
        next_value = F.when(is_last_in_block, F.col("_next")).otherwise(
            F.lead(quoted(column)).over(block_window)
        )
        blocks = self._with_edges(
            {"_next": f"min_by({quoted(column)}, {POSITION})"}, _lead_across_blocks
        )
        blocks = blocks.withColumn("_next", next_value)
        if DUPLICATE_COUNT in blocks.columns:
            blocks = split_last_duplicate(blocks, column, "_next")
        return type(self)(
            blocks.withColumn(column, F.col("_next")).drop("_next"), gathered=True
        )

    def fill_down(self, columns: Sequence[str], keep_own: bool = True) -> Self:
        """Forward-fill nulls in the given columns across the whole table.

        If ``keep_own`` is false, every row gets the last preceding non-null value, even if its own is not null.
        """
        frame_end = "CURRENT ROW" if keep_own else "1 PRECEDING"
        window_sql = f"PARTITION BY {BLOCK} ORDER BY {POSITION} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        boundary_exprs, fill_exprs = {}, {}
        for i, name in enumerate(columns):
            column = quoted(name)
            carry_column = f"_carried_{i}"
            boundary_exprs[carry_column] = (
                f"max_by({column}, IF({column} IS NULL, NULL, {POSITION}))"
            )
            fill_exprs[name] = (
                f"coalesce(last({column}, true) OVER ({window_sql}), {carry_column})"
            )
        blocks = with_expressions(
            self._with_edges(boundary_exprs, _forward_fill_across_blocks), fill_exprs
        )
        return type(self)(blocks.drop(*boundary_exprs), gathered=True)
