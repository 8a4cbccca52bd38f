"""Utilities for folders and intermediate tables on the cluster's shared file system."""

import logging
import re
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthcast.session import freeing_shuffles

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# Matches the output of a Spark write: data files, commit metadata and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*|\w+=.*"
)

# Measurements rarely repeat across areas, so dictionary encoding is slow and saves little space.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


class FileEntry(NamedTuple):
    """Metadata for a file or folder."""

    path: str
    name: str
    size: int
    is_folder: bool


def shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="hearthcast-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _unique_folder_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_root(spark)}/hearthcast/{purpose}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves the same way in other libraries and on other machines."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data. It is deleted when the application exits."""
    folder = _unique_folder_path(spark, "scratch")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_path(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table path in a new folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark)
    file_system, scratch_path = _get_fs_and_path(spark, folder)
    try:
        yield f"{folder}/rows"
    finally:
        file_system.delete(scratch_path, True)


def resolve_output_folder(spark: SparkSession, chosen: str | None, purpose: str) -> str:
    """Return the given output folder, defaulting to a new shared one that outlives the application."""
    folder = chosen or _unique_folder_path(spark, purpose)
    log.info("writing %s to %s", purpose, folder)
    return folder


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders that match a Hadoop glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = [
        (status.getPath().toString(), status)
        for status in file_system.globStatus(hadoop_path) or ()
    ]
    return [
        FileEntry(path, path.rsplit("/", 1)[-1], status.getLen(), status.isDirectory())
        for path, status in matches
    ]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the success marker of a completed Spark write."""
    return bool(glob(spark, f"{folder}/{SUCCESS_MARKER}"))


def new_snapshot_path(folder: str) -> str:
    """Return a path for a table's next snapshot. Readers see the previous one until the write completes."""
    return f"{folder}/edition-{time.time_ns()}"


def latest_snapshot_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of a table's latest complete snapshot, or None if there is none."""
    markers = glob(spark, f"{folder}/edition-*/{SUCCESS_MARKER}")
    return max(
        (marker.path.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers),
        default=None,
    )


def read_latest_snapshot(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read a table's latest complete snapshot. ``schema`` is required for a partitioned table that may be empty."""
    snapshot_path = latest_snapshot_path(spark, folder)
    if snapshot_path is None:
        raise FileNotFoundError(f"{folder} has no complete edition")
    return spark.read.load(snapshot_path, "parquet", schema)


def create_writer(
    rows: DataFrame, folder: str, replace: bool = False
) -> DataFrameWriter:
    """Create a writer that emits a success marker, refusing to overwrite anything but Spark output."""
    if replace:
        entries = glob(rows.sparkSession, f"{folder}/*")
        unexpected_names = [
            entry.name
            for entry in entries
            if not _SPARK_OUTPUT_PATTERN.fullmatch(entry.name)
        ]
        unexpected_names += [
            entry.name
            for entry in glob(rows.sparkSession, folder)
            if not entry.is_folder
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{folder} is not an earlier output, so it is left alone: found {unexpected_names[0]}"
            )
    mode = "overwrite" if replace else "errorifexists"
    return rows.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def write_table(
    rows: DataFrame,
    folder: str,
    replace: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write rows as a Parquet table and return a DataFrame that reads it."""
    create_writer(rows, folder, replace).partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The rows are written to Parquet in the shared folder, so they survive executor loss
    and downstream steps read only the columns they need.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def write_bucketed_table(
    rows: DataFrame, folder: str, bucket_column: str, n_buckets: int, **options: str
) -> DataFrame:
    """Write and return a table hash-bucketed by a column, so downstream steps keyed on it avoid a shuffle."""
    spark = rows.sparkSession
    table_name = f"hearthcast_{uuid.uuid4().hex}"
    # Spark reads bucketing metadata only from a catalog. The entry can be dropped once the table is resolved.
    with freeing_shuffles(spark):
        create_writer(rows, folder).bucketBy(n_buckets, bucket_column).saveAsTable(
            table_name, "parquet", path=folder, **options
        )
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_bucketed(
    rows: DataFrame, bucket_column: str, n_buckets: int, path: str | None = None
) -> DataFrame:
    """Materialize rows with ``write_bucketed_table``, at ``path`` if given or else in a scratch folder."""
    return write_bucketed_table(
        rows,
        path or f"{create_scratch_folder(rows.sparkSession)}/rows",
        bucket_column,
        n_buckets,
        **_COMPACT_WRITE_OPTIONS,
    )


def checkpoint(spark: SparkSession, cached: RDD) -> None:
    """Truncate a cached RDD's lineage with a checkpoint in the shared folder, kept until the application exits."""
    shared_root(spark)
    cached.checkpoint()
    cached.count()
    file_system, checkpoint_path = _get_fs_and_path(spark, cached.getCheckpointFile())
    file_system.deleteOnExit(checkpoint_path)
