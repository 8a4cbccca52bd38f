"""Helpers for building small test tables and comparing results."""

import contextlib
import csv
import io
import math
import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.sources.tables import TABLE_SCHEMAS

FLATS = "block_of_flats"
HOUSES = "single_family_houses"

# Disable automatic broadcast joins and AQE partition coalescing so small tables are planned like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a separate session configured with ``LARGE_SCALE_CONF``."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def to_arrow(rows: Iterable[Sequence], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: dict[str, str]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, columns))


def pandas_to_spark(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(rows.get(name, ()), columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextlib.contextmanager
def running_ahead(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator[Callable]:
    """Run queries concurrently and yield a function that blocks for a given query's result.

    Planning and scheduling dominate runtime on small tables, so concurrency gives a large speedup.
    """

    def run_query(query: Callable) -> pa.Table:
        return query(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    futures = {query: pool.submit(run_query, query) for query in queries}
    try:
        yield lambda query: (
            run_query(query) if futures[query].cancel() else futures[query].result()
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if isinstance(value, (str, int))]
    rounded = [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that ``actual`` and ``expected`` contain the same rows, ignoring order."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", None) or field.type)
        for field in table.schema
    ]


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that a result has the same columns, types and rows as the reference SQL output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(statement, data_dir)
    assert _types(actual) == _types(expected)
    assert_rows(actual, expected)


def read_text_rows(directory: Path, delimiter: str = ",") -> list[dict[str, str]]:
    """Read delimited part files in file name order, using a CSV parser independent of Spark."""
    rows = []
    for path in sorted(directory.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file, delimiter=delimiter)
    return rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        size
        for _, size in df.select(F.spark_partition_id().alias("at"))
        .groupBy("at")
        .count()
        .collect()
    ]


def measure_shuffle_bytes(spark: SparkSession, action: Callable) -> tuple[object, int]:
    """Run an action and return its result and the shuffle bytes written."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    return action(), get_total_shuffle_bytes() - bytes_before


def measure_rows_read(spark: SparkSession, action: Callable) -> tuple[object, int]:
    """Run an action and return its result and the number of rows read from files."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return result, sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def find_leftover_shuffle_files(
    spark: SparkSession, action: Callable
) -> tuple[object, list[str]]:
    """Run an action and return its result and the names of its shuffle files still on disk after a short wait."""
    sc = spark.sparkContext._jsc.sc()
    start_id = sc.newShuffleId()
    result = action()
    end_id = sc.newShuffleId()
    prefixes = tuple(
        f"shuffle_{shuffle_id}_" for shuffle_id in range(start_id + 1, end_id)
    )
    assert prefixes, "the action shuffled nothing"
    local_dirs = list(sc.env().blockManager().diskBlockManager().localDirsString())
    # Poll because Spark deletes shuffle files asynchronously.
    for _ in range(100):
        names = [
            name
            for local_dir in local_dirs
            for _, _, files in os.walk(local_dir)
            for name in files
        ]
        if not (remaining := [name for name in names if name.startswith(prefixes)]):
            break
        time.sleep(0.05)
    return result, remaining
