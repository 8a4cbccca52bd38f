"""Streaming table sources and an exactly-once sink for versioned tables."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthcast import storage
from hearthcast.functions.columns import to_ddl, nan_to_null
from hearthcast.sources.bucketed import BucketedPanel
from hearthcast.sources.tables import TABLE_SCHEMAS, read_table, table_path
from hearthcast.sources.versioned import VersionedTable

REPLAY_BATCHES = 3

# Late data is always accepted, so there is no watermark and the unbounded state must be stored off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(NamedTuple):
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable | BucketedPanel

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def read_file_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the named table's declared schema."""
    # By default Spark skips a file that arrives with a timestamp more than a week old.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return nan_to_null(reader.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(folder))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches.

    A table with at least ``n_batches`` files is read in place. Otherwise it is first split into files
    under ``folder``. This happens only once, so a restarted query finds the files it already processed.
    """
    df = read_table(spark, data_dir, table_name)
    source_path = table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        source_path = storage.latest_snapshot_path(spark, f"{folder}/inbox")
        if source_path is None:
            source_path = storage.new_snapshot_path(f"{folder}/inbox")
            rows_per_file = math.ceil(df.count() / n_batches)
            storage.create_writer(df, source_path).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(source_path)
        n_files = len(storage.glob(spark, f"{source_path}/part-*"))
    return read_file_stream(
        spark, source_path, table_name, math.ceil(n_files / n_batches)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    Streaming ``dropDuplicates`` has no map-side combine, so a heavily duplicated row would skew one
    task. An aggregation does combine before its shuffle. A row is new if the first and last batches
    containing it have the same timestamp, which Spark records and reuses when it replays a batch.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context. Existing session settings take precedence."""
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_versioned_sink(
    stream: DataFrame,
    table: VersionedTable | BucketedPanel,
    checkpoint_path: str,
    transform_batch: Callable[[DataFrame, int], DataFrame],
    interval: str | None = None,
    cache_batch: bool = False,
) -> StreamJob:
    """Start a query that commits ``transform_batch(batch, version)`` to the table; batch n becomes version n + 1.

    On restart, Spark may replay its last batch with the same ID. Commits are idempotent per version,
    so no rows are lost or duplicated. With a trigger ``interval`` such as "5 minutes" the query keeps
    running. Without one it stops after processing all available data. Set ``cache_batch`` if
    ``transform_batch`` reads the batch more than once.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version <= table.latest_version():
            # Already committed, but stateful operators save their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        if cache_batch:
            batch.persist()
        try:
            table.commit(transform_batch(batch, version), version)
        finally:
            batch.unpersist()

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return StreamJob(writer.start(), table)
