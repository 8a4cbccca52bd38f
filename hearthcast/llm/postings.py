"""Find keys shared by multiple postings when nearly all keys are unique.

A posting associates an owner, such as a document, with a key, such as a signature. A corpus has
about one posting per word, so postings are shuffled as packed arrays, with one row per chunk and
bucket. Only the few postings with a shared key are expanded into individual rows.

A very large corpus has more buckets than a chunk has postings, which would leave one posting per row.
In that case, postings are first shuffled by bucket range and then repacked by bucket, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.arrays import offsets, mark_run_starts, mix64
from hearthcast.session import get_shuffle_partitions

POSTINGS_PER_BUCKET = 500_000

# Above this bucket count, each packed row holds so few postings that a two-stage shuffle is cheaper.
MAX_DIRECT_BUCKETS = 40_000

# Keys estimated to have at least this many postings are salted across all buckets to avoid skew.
HOT_KEY_POSTINGS = 1_000

# The hot key table is broadcast, so limit it to the most frequent keys (at most 12 MB).
MAX_HOT_KEYS = 500_000

PROBE_FRACTION = 0.01

_PACKED_DTYPES = {"marks": np.uint32, "owners": np.int64, "values": np.int32}
_RELAY_DTYPES = _PACKED_DTYPES | {"buckets": np.uint32}


class Postings(NamedTuple):
    """Parallel arrays of uniformly distributed 64-bit keys, 64-bit owner IDs and 32-bit values."""

    key: np.ndarray
    owner: np.ndarray
    value: np.ndarray


class _HotKeys(NamedTuple):
    key: np.ndarray
    holders: np.ndarray
    leader: np.ndarray


PostingSource = Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]]


def _estimate_hot_keys(rows: DataFrame, source: PostingSource) -> _HotKeys:
    """Estimate the most frequent keys from a sample. This affects partitioning, not which postings are kept."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in source(batches):
            yield pa.record_batch(
                {"key": postings.key.view(np.int64), "owner": postings.owner}
            )

    sample = rows.sample(PROBE_FRACTION, seed=0).mapInArrow(
        generate_postings, "key bigint, owner bigint"
    )
    estimated_count = F.ceil(F.count("*") / PROBE_FRACTION).alias("holders")
    key_stats = sample.groupBy("key").agg(
        estimated_count, F.min("owner").alias("leader")
    )
    hot_keys = (
        key_stats.filter(F.col("holders") >= HOT_KEY_POSTINGS)
        .orderBy(F.desc("holders"))
        .limit(MAX_HOT_KEYS)
    )
    return _HotKeys(
        *(column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns)
    )


def _assign_buckets(
    postings: Postings, hot_keys: np.ndarray, n_buckets: int
) -> dict[str, np.ndarray]:
    """Encode each key as a bucket and a 32-bit fingerprint (``marks``).

    Hot keys are salted by owner and use their index in ``hot_keys`` as the fingerprint.
    """
    bucket = ((postings.key >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    fingerprint = postings.key.astype(np.uint32)
    if len(hot_keys):
        key_idx = np.searchsorted(hot_keys[:-1], postings.key.view(np.int64))
        hot_idx = np.flatnonzero(hot_keys[key_idx] == postings.key.view(np.int64))
        bucket[hot_idx], fingerprint[hot_idx] = (
            n_buckets + mix64(postings.owner[hot_idx]) % n_buckets,
            key_idx[hot_idx],
        )
    return {
        "marks": fingerprint,
        "owners": postings.owner,
        "values": postings.value,
        "buckets": bucket,
    }


def _pack(
    postings: dict[str, np.ndarray], dtypes: dict[str, type], buckets_per_row: int = 1
) -> pa.RecordBatch:
    """Pack postings into one row per bucket range, with a binary column for each field in ``dtypes``."""
    bucket = postings["buckets"] // buckets_per_row
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(mark_run_starts(bucket[order]))
    columns = {"bucket": bucket[order[starts]].astype(np.int64)}
    for name, dtype in dtypes.items():
        values = postings[name][order].astype(dtype, copy=False)
        byte_offsets = (np.append(starts, len(values)) * values.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def _unpack(
    packed: pa.Table | pa.RecordBatch, dtypes: dict[str, type]
) -> dict[str, np.ndarray]:
    return {
        name: np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }


def _by_bucket(
    rows: DataFrame, source: PostingSource, hot: Broadcast, n_buckets: int
) -> DataFrame:
    """Generate all postings and pack them into rows that each belong to a single ``bucket``."""
    two_stage = n_buckets > MAX_DIRECT_BUCKETS
    dtypes, buckets_per_row = (
        (_RELAY_DTYPES, math.isqrt(n_buckets)) if two_stage else (_PACKED_DTYPES, 1)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys = _HotKeys(*hot.value).key
        return (
            _pack(_assign_buckets(chunk, hot_keys, n_buckets), dtypes, buckets_per_row)
            for chunk in source(batches)
            if len(chunk.key)
        )

    def repack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack(_unpack(batch, _RELAY_DTYPES), _PACKED_DTYPES) for batch in batches
        )

    packed = rows.mapInArrow(
        pack_batches, "bucket bigint, " + ", ".join(f"{name} binary" for name in dtypes)
    )
    if not two_stage:
        return packed
    repartitioned = packed.repartition("bucket").sortWithinPartitions("bucket")
    return repartitioned.mapInArrow(repack_batches, packed.drop("buckets").schema)


def _find_shared_in_bucket(packed: pa.Table, hot: _HotKeys, n_buckets: int) -> pa.Table:
    bucket = packed["bucket"][0].as_py()
    fingerprint, owner, value = _unpack(packed, _PACKED_DTYPES).values()
    if bucket < n_buckets:
        # Sorting fingerprints with the row index in the low bits is several times faster than argsort.
        sorted_pairs = np.sort(
            fingerprint.astype(np.uint64) << 32
            | np.arange(len(fingerprint), dtype=np.uint64)
        )
        is_run_start = mark_run_starts(sorted_pairs >> 32)
        shared_idx = sorted_pairs[
            ~(is_run_start & np.append(is_run_start[1:], True))
        ].astype(np.uint32)
        fingerprint = fingerprint[shared_idx]
        owner = owner[shared_idx]
        value = value[shared_idx]

    order = np.lexsort((value, owner, fingerprint))
    order = order[mark_run_starts(fingerprint[order], owner[order], value[order])]
    fingerprint = fingerprint[order].astype(np.int64)
    owner = owner[order]
    value = value[order]
    if bucket < n_buckets:
        sizes = np.diff(
            np.flatnonzero(mark_run_starts(fingerprint)), append=len(fingerprint)
        )
        key = bucket << 32 | fingerprint
        counts = sizes.repeat(sizes)
        min_owner = owner[offsets(sizes)[:-1]].repeat(sizes)
    else:
        key = -1 - fingerprint
        counts = hot.holders[fingerprint]
        min_owner = hot.leader[fingerprint]
    postings = pa.table(
        {
            "key": key,
            "owner": owner,
            "value": value,
            "holders": counts,
            "leader": min_owner,
        }
    )
    return postings.filter(counts > 1)


def find_shared_postings(
    rows: DataFrame, source: PostingSource, n_postings: int
) -> DataFrame:
    """Return every distinct posting that shares its key with another posting.

    About 1 in 10,000 of the remaining postings is also returned because of fingerprint collisions.
    ``source`` converts one task's batches of ``rows`` into postings, and ``n_postings`` is the
    estimated total across all tasks.

    Returns:
        ``owner`` and ``value``, plus three columns that are constant per key: ``key``, a surrogate key;
        ``holders``, the posting count; and ``leader``, the minimum owner ID. The last two are estimates
        for hot keys.
    """
    spark = rows.sparkSession
    n_buckets = max(
        get_shuffle_partitions(spark), math.ceil(n_postings / POSTINGS_PER_BUCKET)
    )
    hot_keys_broadcast = spark.sparkContext.broadcast(
        tuple(_estimate_hot_keys(rows, source))
    )

    def find_shared(bucket: pa.Table) -> pa.Table:
        return _find_shared_in_bucket(
            bucket, _HotKeys(*hot_keys_broadcast.value), n_buckets
        )

    buckets = _by_bucket(rows, source, hot_keys_broadcast, n_buckets).groupBy("bucket")
    return buckets.applyInArrow(
        find_shared,
        "key bigint, owner bigint, value int, holders bigint, leader bigint",
    )
