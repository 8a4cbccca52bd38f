"""Helpers for keying and joining document tables, regardless of their ids or extra columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.arrays import CHUNK_BYTES
from hearthcast.operators.skew import materialize_and_join
from hearthcast.sources.tables import table_path

# The document join key. Unlike the id alone, it is null-safe and distinguishes different texts
# that share an id. It sorts by id, then by digest.
KEY = "key"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already has a limit configured.

    Spark's default allows batches of up to 64 MB, and each task holds several off-heap copies.
    The setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def key() -> Column:
    """Build the ``KEY`` column from the document id and a hash of the id and text."""
    return (
        F.struct(doc_id(), F.xxhash64(doc_id(), text()).alias("digest"))
        .cast(KEY_TYPE)
        .alias(KEY)
    )


def join_on_doc_key(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table on ``KEY``. ``df`` is shuffled only if ``lookup_df`` is large."""
    return materialize_and_join(df, lookup_df, [KEY], how, hot_keys=False)


def nest_rows_with_key(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with working columns, and add its ``KEY``."""
    return docs.select(F.struct("*").alias("row"), key(), *extra_columns)


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_keys`` on ``KEY``, leaving the remaining rows unchanged."""
    return join_on_doc_key(
        nest_rows_with_key(docs), excluded_keys.select(KEY), "left_anti"
    ).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by content hash, returning all rows if the input is within the limit.

    Prefiltering to about twice the limit keeps the collected data small regardless of the task count.
    """
    row_hash = F.xxhash64(*df.columns)
    return (
        df.filter((row_hash / 2.0**64 + 0.5) * df.count() <= 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )
