"""Convert panel rows into cached, binned blocks for tree training."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hearthcast.models.effects import (
    AREA_EFFECT,
    TYPE_EFFECT,
    CategoryEffects,
    type_effect,
)
from hearthcast.models.ensemble import feature_array
from hearthcast.models.tree_arrays import Block, to_feature_major
from hearthcast.models.tree_growth import BinnedRows, cache_unbatched, compute_num_tasks
from hearthcast.operators.skew import DUPLICATE_COUNT, collect_summary, copies
from hearthcast.schema import AREA, INFORMATION, PANEL_KEY, PRICE, RESPONSE
from hearthcast.session import run_concurrently
from hearthcast.storage import materialize

# The current year's price carries most of the signal, so it gets as many bins as fit in a byte.
PRICE_BINS = 255
OTHER_BINS = 32

# Number of folds for out-of-fold target encoding of the area.
N_FOLDS = 5

# Histogram buckets per natural-log unit, fine enough to distinguish consecutive years.
_BUCKETS_PER_NAT = 4_096

_MIN_ROWS_PER_PARTITION = 25_000
_BATCHES_PER_BLOCK = 16


def _out_of_fold_mean() -> Column:
    """Return the area's mean response, excluding the row's own fold to avoid target leakage."""
    area_window = Window.partitionBy(AREA)
    fold_window = Window.partitionBy(AREA, F.pmod(F.xxhash64(*PANEL_KEY), N_FOLDS))
    sum_cols = F.col(DUPLICATE_COUNT) * F.col(RESPONSE), F.col(DUPLICATE_COUNT)
    return F.try_divide(
        *[
            F.sum(col).over(area_window) - F.sum(col).over(fold_window)
            for col in sum_cols
        ]
    )


def _compute_bin_edges(df: DataFrame, feature_names: Sequence[str]) -> list[np.ndarray]:
    """Compute quantile bin edges for the leading features in ``values``.

    Quantiles come from a fine-grained histogram of all rows, whose counts are additive across tasks.
    A feature with fewer buckets than bins gets one edge per bucket.
    """
    exploded_df = df.select(
        F.posexplode(F.slice("values", 1, len(feature_names))).alias("feature", "value")
    )
    bucket_cols = F.signum("value").alias("sign"), F.floor(
        F.log(F.abs("value")) * _BUCKETS_PER_NAT
    ).alias("scale")
    histogram_df = exploded_df.groupBy("feature", *bucket_cols).agg(
        F.count("*").alias("n"), F.max("value").alias("edge")
    )

    feature_window = Window.partitionBy("feature")
    n_bins = F.col("n_bins")
    rank_cols = {
        "n_bins": F.lit(
            [PRICE_BINS if name == PRICE else OTHER_BINS for name in feature_names]
        )[F.col("feature")],
        "n_buckets": F.count("*").over(feature_window),
        "total": F.sum("n").over(feature_window),
        "so_far": F.sum("n").over(
            feature_window.orderBy("edge").rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    is_bin_boundary = F.expr(
        "so_far * n_bins div total > (so_far - n) * n_bins div total"
    )
    edges_df = histogram_df.withColumns(rank_cols).filter(
        is_bin_boundary | (F.col("n_buckets") < n_bins)
    )
    edges = dict(edges_df.groupBy("feature").agg(F.collect_list("edge")).collect())
    return [
        np.sort(edges.get(feature_idx, [])) for feature_idx in range(len(feature_names))
    ]


def _to_blocks(df: DataFrame, edges: list[np.ndarray], n_tasks: int) -> RDD:
    """Bin rows and serialize each block as a few byte strings to reduce JVM-to-Python transfer overhead."""
    dtypes = np.min_scalar_type(max(map(len, edges))), float, float, np.uint64

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, _BATCHES_PER_BLOCK):
            columns, table = to_feature_major(
                batch["values"] for batch in group
            ), pa.Table.from_batches(group)
            bins = np.array(
                [
                    col_edges.searchsorted(column).astype(dtypes[0])
                    for col_edges, column in zip(edges, columns)
                ]
            )
            arrays = bins, *(
                table[name].to_numpy() for name in (RESPONSE, DUPLICATE_COUNT, "key")
            )
            serialized = [
                [array.astype(dtype).tobytes()] for array, dtype in zip(arrays, dtypes)
            ]
            yield pa.record_batch(serialized, names=Block._fields)

    def deserialize_block(serialized: Row) -> tuple:
        bins, *rest = map(np.frombuffer, serialized, dtypes)
        return bins.reshape(len(edges), -1), *rest

    # A recomputed block must have the same row order to stay aligned with the saved boosting weights.
    sorted_df = df.sortWithinPartitions("key")
    blocks_df = sorted_df.mapInArrow(
        serialize_blocks, ", ".join(f"{name} binary" for name in Block._fields)
    )
    # Coalesce after serializing to keep each partition's sort of the wide rows small.
    return blocks_df.coalesce(n_tasks).rdd.map(deserialize_block)


@contextmanager
def binned_rows(examples: DataFrame, features: Sequence[str]) -> Iterator[BinnedRows]:
    """Bin and cache panel rows, which must have a non-null response and features.

    Area and dwelling type are target-encoded by their mean response. Under squared error the optimal
    binary split of the categories is a threshold on that mean, which needs one feature instead of one per area.
    """
    weighted_df = examples.withColumn(DUPLICATE_COUNT, copies(examples))
    row_count = F.sum(DUPLICATE_COUNT)
    response_sum = F.sum(F.col(DUPLICATE_COUNT) * F.col(RESPONSE))
    type_stats_df = weighted_df.groupBy(INFORMATION).agg(
        F.count("*").alias("n_distinct"),
        row_count.alias("n"),
        response_sum.alias("total"),
        F.min(RESPONSE).alias("low"),
        F.max(RESPONSE).alias("high"),
    )
    type_stats = collect_summary(type_stats_df)
    n_distinct = sum(row.n_distinct for row in type_stats)
    n_rows = sum(row.n for row in type_stats)
    mean = math.fsum(row.total for row in type_stats) / max(n_rows, 1)
    label_stats = (
        min((row.low for row in type_stats), default=mean),
        mean,
        max((row.high for row in type_stats), default=mean),
    )
    type_effects = {row[INFORMATION]: row.total / row.n - mean for row in type_stats}

    # Casting to float masks rounding differences from summation order, so both passes see the same effect.
    area_effect = F.coalesce((_out_of_fold_mean() - mean).cast("float"), F.lit(0.0))
    encoded_df = weighted_df.withColumns(
        {AREA_EFFECT: area_effect, TYPE_EFFECT: type_effect(type_effects)}
    ).select(
        feature_array(features).alias("values"),
        RESPONSE,
        DUPLICATE_COUNT,
        F.xxhash64(*PANEL_KEY, RESPONSE, DUPLICATE_COUNT).alias("key"),
    )
    edges, area_effects_df = run_concurrently(
        weighted_df.sparkSession,
        lambda: [
            *_compute_bin_edges(encoded_df, [*features, AREA]),
            np.unique(list(type_effects.values())),
        ],
        lambda: materialize(
            weighted_df.groupBy(AREA).agg(
                (response_sum / row_count - mean).alias(AREA_EFFECT)
            )
        ),
    )
    encoded_df = encoded_df.coalesce(
        max(math.ceil(n_distinct / _MIN_ROWS_PER_PARTITION), 2)
    )
    blocks = cache_unbatched(
        _to_blocks(
            encoded_df,
            edges,
            compute_num_tasks(weighted_df.sparkSession.sparkContext, n_distinct),
        )
    )
    try:
        yield BinnedRows(
            blocks,
            tuple(features),
            CategoryEffects(area_effects_df, type_effects),
            edges,
            n_rows,
            label_stats,
        )
    finally:
        blocks.unpersist()
