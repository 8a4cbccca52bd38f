"""Tokenise a corpus into bit-packed shards ordered by document id, and read them back."""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.llm import documents
from hearthcast.llm.arrays import (
    as_bytes,
    iter_chunks,
    to_list_array,
    offsets,
    mark_run_starts,
)
from hearthcast.llm.token_shards import BLOCK_IDS, Shard, write_shard
from hearthcast.llm.tokenising import Encoding
from hearthcast.session import get_shuffle_partitions
from hearthcast.storage import glob, qualify_path, write_table

# Approximate default limit on documents per shard, since writers and readers hold a shard's index in memory.
DOCUMENTS_PER_SHARD = 250_000

_CHUNK_BYTES = 1 << 20
_IDS_PER_BATCH = 1 << 20


def _compute_shard_boundaries(texts: DataFrame, n_shards: int) -> np.ndarray:
    """Return the ``doc_id`` boundaries of roughly equal-sized shards. They do not affect the global document order."""
    doc_ids = texts.select("doc_id").dropna().repartitionByRange(n_shards, "doc_id")
    min_ids = (
        doc_ids.withColumn("shard", F.spark_partition_id())
        .groupBy("shard")
        .agg(F.min("doc_id"))
    )
    return np.unique(min_ids.toArrow()[1].to_numpy())[1:]


def _tokenise(
    texts: DataFrame, encoding: Encoding, boundaries: np.ndarray, id_type: np.dtype
) -> DataFrame:
    broadcast_state = texts.sparkSession.sparkContext.broadcast(
        {"encoding": asdict(encoding)}
    )
    end_id_bytes = np.array(encoding.end_id, id_type).tobytes()

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encode = (
            broadcast_state.value.get("encoder")
            or Encoding(**broadcast_state.value["encoding"]).encoder()
        )
        broadcast_state.value["encoder"] = encode
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            encoded = encode(as_bytes(chunk["text"]))
            tokens_per_doc = np.split(
                encoded.values.to_numpy().astype(id_type),
                encoded.offsets.to_numpy()[1:-1],
            )
            shard = np.searchsorted(
                boundaries,
                chunk["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
                side="right",
            )
            ids = [doc_tokens.tobytes() + end_id_bytes for doc_tokens in tokens_per_doc]
            yield pa.record_batch(
                {"shard": shard.astype(np.int32), "doc_id": chunk["doc_id"], "ids": ids}
            )

    return texts.mapInArrow(tokenise_batches, "shard int, doc_id bigint, ids binary")


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    n_shards: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Tokenise each row's full text and write the token ids in ascending ``doc_id`` order.

    ``folder`` must be new or empty, on a file system accessible to both Spark and PyArrow. Each task
    attempt writes its own file, and only files listed in the Parquet table ``manifest`` are valid. The
    manifest is committed last, so a lost executor cannot leave a partial corpus. ``n_shards`` defaults
    to the number of shuffle partitions, increased as needed to respect ``DOCUMENTS_PER_SHARD``.

    A null text is treated as empty and produces only the end id. Null ids sort last. Duplicate rows
    are all written, and rows with the same id are ordered by their tokens. Empty input produces an
    empty manifest. Other columns are ignored.

    Returns:
        The manifest: ``shard``, ``file``, ``n_documents``, ``n_tokens``, and ``start``, the number
        of token ids in all earlier shards.
    """
    spark = docs.sparkSession
    if glob(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = qualify_path(spark, folder)
    bits = encoding.bits
    id_type = np.min_scalar_type((1 << bits) - 1)
    documents.use_small_batches(docs.sparkSession)
    texts = docs.select(documents.doc_id(), documents.text())
    n_shards = n_shards or max(
        get_shuffle_partitions(spark), math.ceil(texts.count() / DOCUMENTS_PER_SHARD)
    )
    boundaries = _compute_shard_boundaries(texts, n_shards)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for shard, shard_rows in groupby(rows, lambda row: row[0]):
            file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.tokens"
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{file_name}") as file:
                shard_docs = (
                    (doc_id, np.frombuffer(ids, id_type))
                    for _, doc_id, ids in shard_rows
                )
                n_documents, n_tokens = write_shard(file, shard_docs, bits, block_ids)
            entry = {
                "shard": shard,
                "file": file_name,
                "n_documents": n_documents,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sharded_docs = _tokenise(texts, encoding, boundaries, id_type).repartitionById(
        len(boundaries) + 1, "shard"
    )
    sorted_docs = sharded_docs.sortWithinPartitions(F.asc_nulls_last("doc_id"), "ids")
    manifest = sorted_docs.mapInArrow(
        write_partition,
        "shard bigint, file string, n_documents bigint, n_tokens bigint",
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return write_table(manifest.withColumn("start", start), f"{folder}/manifest")


def _read_shards(
    spark: SparkSession, folder: str, describe: Callable[..., dict], schema: str
) -> DataFrame:
    """Read each document's ``doc_id`` and ``start``, plus the columns ``describe`` derives from a batch's token ids and counts."""
    folder_uri = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                shard = Shard(file)
                batch_starts = np.flatnonzero(
                    mark_run_starts(shard.bounds[:-1] // _IDS_PER_BATCH)
                )
                for start, end in zip(
                    batch_starts, [*batch_starts[1:], len(shard.doc_ids)]
                ):
                    bounds = shard.bounds[start : end + 1]
                    base_columns = {
                        "doc_id": shard.doc_ids[start:end],
                        "start": entry["start"] + bounds[:-1],
                    }
                    yield pa.record_batch(
                        base_columns
                        | describe(
                            shard.ids(*bounds[[0, -1]].tolist()), np.diff(bounds)
                        )
                    )

    manifest = spark.read.parquet(f"{folder}/manifest")
    entries = manifest.repartitionById(
        max(manifest.count(), 1), F.col("shard").cast("int")
    )
    return entries.mapInArrow(read_partition, f"doc_id bigint, start bigint, {schema}")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, global token offset ``start``, and token ``ids``."""
    return _read_shards(
        spark,
        folder,
        lambda ids, sizes: {"ids": to_list_array(ids.view(np.int32), sizes)},
        "ids array<int>",
    )


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_tokens``, but return ``n_tokens`` and ``ids_crc32`` (over little-endian 32-bit integers) instead of ``ids``."""

    def compute_checksums(ids: np.ndarray, sizes: np.ndarray) -> dict:
        return {
            "n_tokens": sizes,
            "ids_crc32": [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(ids, offsets(sizes)[1:-1])
            ],
        }

    return _read_shards(
        spark, folder, compute_checksums, "n_tokens bigint, ids_crc32 bigint"
    )
