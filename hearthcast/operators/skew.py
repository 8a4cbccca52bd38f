"""Skew handling for hot keys and large groups of duplicate rows."""

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted
from hearthcast.session import get_shuffle_partitions
from hearthcast.storage import folder_bytes, create_scratch_folder, write_table

DUPLICATE_COUNT = "_copies"

# A group of at most this many rows is not worth splitting across tasks.
ROWS_PER_CHUNK = 10_000

# Tables up to this measured size are broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = 32 << 20

# Factors for estimating a materialized table's hash table size: per-row overhead and a multiplier on its disk size.
_BYTES_PER_ROW, _INFLATION = 48, 3

_SAMPLE_FRACTION = 0.01
_BATCHES_PER_SUM = 16


def join_local_table(
    rows: DataFrame, local_table: pa.Table, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a local Arrow table, such as a per-partition summary, broadcasting it if small enough."""
    lookup = rows.sparkSession.createDataFrame(local_table)
    return rows.join(
        F.broadcast(lookup) if local_table.nbytes <= BROADCAST_BYTES else lookup,
        list(keys),
        how,
    )


def collect_summary(rows: DataFrame) -> list[Row]:
    """Collect a small summary (one row per year, dwelling type or indicator), sorted by its first column."""
    return sorted(rows.collect(), key=lambda row: row[0])


def _is_partitioned_by(rows: DataFrame, key: str) -> bool:
    """Return whether grouping by the key needs no shuffle, as with a bucketed table."""
    return (
        "Exchange"
        not in rows.groupBy(key).count()._jdf.queryExecution().executedPlan().toString()
    )


def sum_by_keys(rows: DataFrame, partition_by: str, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns (double or bigint) by ``keys``, shuffling once on the ``partition_by`` key only.

    A plain ``groupBy`` would partition by all keys and force another shuffle downstream. Each task
    pre-aggregates its rows, so hot keys do not skew the shuffle. A table already bucketed by
    ``partition_by`` is not shuffled at all.
    """
    value_columns = [name for name in rows.columns if name not in keys]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_SUM)):
            sums = table.group_by(list(keys), use_threads=False).aggregate(
                [(name, "sum") for name in value_columns]
            )
            yield from sums.rename_columns([*keys, *value_columns]).select(
                table.column_names
            ).to_batches()

    if not _is_partitioned_by(rows, partition_by):
        rows = rows.mapInArrow(pre_aggregate, rows.schema).repartition(partition_by)
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in value_columns])


def collapse_duplicates(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Collapse identical rows into one row with a duplicate count, pre-aggregating before the shuffle.

    The shuffle partitions by ``partition_by`` if given, otherwise by all columns.
    """
    if partition_by:
        return sum_by_keys(
            rows.withColumn(DUPLICATE_COUNT, F.lit(1).cast("bigint")),
            partition_by,
            rows.columns,
        )
    return rows.groupBy(*map(quoted, rows.columns)).agg(
        F.count("*").alias(DUPLICATE_COUNT)
    )


def copies(rows: DataFrame) -> Column:
    """Return the duplicate count column added by ``collapse_duplicates``, or a literal 1 if it is absent."""
    return (
        F.col(DUPLICATE_COUNT)
        if DUPLICATE_COUNT in rows.columns
        else F.lit(1).cast("bigint")
    )


def expand_duplicates(rows: DataFrame) -> DataFrame:
    """Reverse ``collapse_duplicates``. Large groups are split into chunks and expanded in parallel."""
    if DUPLICATE_COUNT not in rows.columns:
        return rows
    # On a materialized table, predicate pushdown lets Parquet statistics answer this without reading any rows.
    if (
        rows.filter(F.col(DUPLICATE_COUNT) > ROWS_PER_CHUNK)
        .agg(F.max(DUPLICATE_COUNT))
        .first()[0]
    ):
        offsets = F.sequence(
            F.lit(0), F.col(DUPLICATE_COUNT) - 1, F.lit(ROWS_PER_CHUNK)
        )
        chunks = rows.withColumn("_start", F.explode(offsets))
        rows = (
            chunks.repartition(
                get_shuffle_partitions(rows.sparkSession), *map(quoted, chunks.columns)
            )
            .withColumn(
                DUPLICATE_COUNT,
                F.least(
                    F.col(DUPLICATE_COUNT) - F.col("_start"), F.lit(ROWS_PER_CHUNK)
                ),
            )
            .drop("_start")
        )
    return rows.withColumn(
        DUPLICATE_COUNT,
        F.explode(F.array_repeat(F.lit(1), F.col(DUPLICATE_COUNT).cast("int"))),
    ).drop(DUPLICATE_COUNT)


def with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add unique row IDs, consecutive within each partition, that are safe to use as a shuffle key.

    A retried task may receive its rows in a different order. Sorting first makes the IDs
    deterministic, so no row is lost or duplicated when only part of the shuffle is recomputed.
    """
    columns = list(map(quoted, rows.columns))
    # The hash resolves nearly all comparisons cheaply; the columns break ties.
    sorted_rows = rows.sortWithinPartitions(F.xxhash64(*columns), *columns)
    return sorted_rows.withColumn(name, F.monotonically_increasing_id())


def _salts_of_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate the number of salt buckets per hot key from a sample. This affects the plan, not the result.

    The k-th largest key holds at most 1/k of the rows. So with P shuffle partitions, only the P
    largest keys can overload a partition, and P/k buckets are enough for the k-th.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    sample = rows.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_sizes = sample.groupBy("key").agg(
        (F.count("*") / _SAMPLE_FRACTION / ROWS_PER_CHUNK).alias("pieces")
    )
    hot_keys = (
        key_sizes.filter(F.col("pieces") > 1)
        .orderBy(F.desc("pieces"))
        .take(n_partitions)
    )
    return {
        key: math.ceil(min(n_chunks, n_partitions / rank))
        for rank, (key, n_chunks) in enumerate(hot_keys, start=1)
    }


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the table's estimated size fits the auto-broadcast threshold, making key skew irrelevant."""
    n_bytes = int(
        str(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        n_bytes
        <= lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    Rows of a hot key are salted and only that key's lookup rows are replicated. ``how`` may be
    inner, left, left_semi or left_anti. The join keys must have the same types on both sides.
    If given, ``probe`` is sampled for hot keys instead: a table with the same keys that is cheaper to scan.
    """
    key_hash = F.xxhash64(*keys)
    salt_counts = (
        {}
        if _is_broadcastable(lookup)
        else _salts_of_hot_keys(rows if probe is None else probe, key_hash)
    )
    if not salt_counts:
        return rows.join(lookup, list(keys), how)

    salt_table = pa.table(
        {"_key": list(salt_counts), "_salt": list(salt_counts.values())}
    )
    n_salts = F.coalesce(F.col("_salt"), F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = join_local_table(
            df.withColumn("_key", key_hash), salt_table, ["_key"], "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key")

    salted_rows = add_salt(with_row_ids(rows, "_row"), F.pmod("_row", n_salts)).drop(
        "_row"
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], n_bytes: int
) -> DataFrame:
    """Left-join a lookup table of known size, broadcasting it if small enough, else using ``salted_lookup_join``."""
    if n_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return salted_lookup_join(rows, lookup, keys, "left")


def materialize_and_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: bool = True,
) -> DataFrame:
    """Materialize a lookup table, measure its size, and broadcast-join it if small enough.

    Larger tables use a shuffle join, salted by ``salted_lookup_join`` unless ``hot_keys`` is false.
    """
    folder = f"{create_scratch_folder(rows.sparkSession)}/lookup"
    materialized = write_table(lookup, folder)
    n_bytes = _INFLATION * folder_bytes(rows.sparkSession, folder)
    if (
        n_bytes <= BROADCAST_BYTES
        and n_bytes + _BYTES_PER_ROW * materialized.count() <= BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(materialized), list(keys), how)
    return (
        salted_lookup_join(rows, materialized, keys, how)
        if hot_keys
        else rows.join(materialized, list(keys), how)
    )
