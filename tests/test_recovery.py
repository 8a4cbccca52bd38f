"""Test that stored tables and streams handle failures, replays and out-of-order batches."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hearthcast.jobs.revisions import (
    merge_revisions,
    get_or_create_labelled_panel,
    get_or_create_panel,
    refresh_labels,
)
from hearthcast.operators.revisions import label_and_fill, split_by_release_time
from hearthcast.plans import updates, updates_sql
from hearthcast.schema import PRICE
from hearthcast.sources import bucketed
from hearthcast.sources.tables import TABLE_SCHEMAS, read_table
from hearthcast.sources.versioned import VersionedTable
from hearthcast.storage import new_snapshot_path, read_latest_snapshot, write_table
from hearthcast.streaming.revisions import (
    start_latest_prices_stream,
    keep_national_rollup,
    keep_series_coverage,
)
from hearthcast.streaming.runner import read_file_stream
from tests.support import (
    assert_matches_sql,
    assert_rows,
    measure_shuffle_bytes,
    create_df,
    run_sql,
    running_ahead,
)

COLUMNS = {"key": "int", "value": "double"}

STREAMS = {
    updates.stream_latest_prices: updates_sql.STREAM_LATEST_PRICES,
    updates.stream_national_rollup: updates_sql.STREAM_NATIONAL_ROLLUP,
    updates.stream_series_coverage: updates_sql.STREAM_SERIES_COVERAGE,
    updates.stream_indicator_totals: updates_sql.STREAM_INDICATOR_TOTALS,
    updates.stream_selection_ranges: updates_sql.STREAM_SELECTION_RANGES,
}


@pytest.mark.parametrize(("n_rows", "compacted_as"), [(2, "full"), (5000, "merged")])
def test_versioned_reads_reflect_upserts_across_compaction(
    spark, tmp_path, n_rows, compacted_as
):
    table = VersionedTable(spark, str(tmp_path), COLUMNS, ("key",), compact_every=3)
    batches = [
        {key: key / 7 for key in range(n_rows)},
        {1: 5.0, -3: 3.0},
        {1: None},
        {},
        {0: 7.0},
        {-3: 8.0},
    ]
    expected_states = [{}]
    for batch in batches:
        table.commit(create_df(spark, batch.items(), COLUMNS))
        expected_states.append(expected_states[-1] | batch)

    assert list(tmp_path.glob(f"v*3-{compacted_as}-*"))
    for version, state in enumerate(expected_states, start=-1):
        assert_rows(table.read(as_of=version), state.items())


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COLUMNS)
    table.commit(create_df(spark, [(1, 1.0)], COLUMNS), 0)
    table.commit(create_df(spark, [(2, 2.0)], COLUMNS), 1)
    next(tmp_path.glob("v*1-batch-*/_SUCCESS")).unlink()
    assert_rows(table.read(), [(1, 1.0)])

    for _ in range(2):
        table.commit(create_df(spark, [(3, 3.0)], COLUMNS), 1)
    assert_rows(table.read(), [(1, 1.0), (3, 3.0)])


def test_reads_latest_complete_snapshot(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete edition"):
        read_latest_snapshot(spark, str(tmp_path))
    for key in range(3):
        write_table(
            create_df(spark, [(key, 1.0)], COLUMNS), new_snapshot_path(str(tmp_path))
        )
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows(read_latest_snapshot(spark, str(tmp_path)), [(1, 1.0)])


def test_merge_handles_out_of_order_replayed_and_failed_batches(spark, odd, tmp_path):
    panel = get_or_create_panel(read_table(spark, odd, "housing_prices"), str(tmp_path))
    older_df, newer_df = split_by_release_time(
        read_table(spark, odd, "price_revisions"), 2
    )
    merge_revisions(panel, newer_df)
    before_failure = panel.read().toArrow()

    with pytest.raises(Exception, match="stopped"):
        merge_revisions(
            panel,
            older_df.withColumn(
                "observations", F.raise_error("stopped").cast("double")
            ),
        )
    assert_rows(panel.read(), before_failure)

    for batch_df in (older_df, newer_df):
        merge_revisions(panel, batch_df)
        assert_matches_sql(
            panel.read().drop("released_at"), updates_sql.PRICE_UPSERT, odd
        )


def test_incremental_label_refresh_matches_full_rebuild(spark, odd, tmp_path):
    labelled_panel = get_or_create_labelled_panel(
        read_table(spark, odd, "housing_prices"), str(tmp_path)
    )
    revisions_df = read_table(spark, odd, "price_revisions")
    for batch_df in reversed(split_by_release_time(revisions_df, 2)):
        assert refresh_labels(labelled_panel, batch_df).count()

    rebuilt_df = label_and_fill(
        spark.createDataFrame(run_sql(updates_sql.PRICE_UPSERT, odd))
    )
    assert_rows(labelled_panel.read().select(*rebuilt_df.columns), rebuilt_df)
    assert_rows(refresh_labels(labelled_panel, revisions_df), [])


@pytest.fixture(scope="module")
def after_stops(spark, odd, tmp_path_factory):
    """Run each stream three times: fail before committing its second batch, fail just after, then finish."""
    original_commit = VersionedTable.commit
    failure_points = {}

    def commit_with_injected_failure(table: VersionedTable, rows, number=None) -> None:
        failure_point = (
            failure_points.pop(table.folder.split("/buckets-")[0], None)
            if number == 2
            else None
        )
        if failure_point != "before":
            original_commit(table, rows, number)
        if failure_point:
            raise RuntimeError(f"stopped {failure_point} the write")

    def run_with_restarts(query, job_dir: str, spark, data_dir: str):
        for failure_point in ("before", "after"):
            failure_points[f"{job_dir}/table"] = failure_point
            with pytest.raises(
                StreamingQueryException, match=f"stopped {failure_point}"
            ):
                query(spark.newSession(), data_dir, job_dir)
        return query(spark.newSession(), data_dir, job_dir)

    runners = {
        query: partial(run_with_restarts, query, str(tmp_path_factory.mktemp("stream")))
        for query in STREAMS
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_with_injected_failure)
        with running_ahead(spark, odd, runners.values()) as get_result:
            yield lambda query: get_result(runners[query])


@pytest.mark.parametrize("query", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(after_stops, odd, query):
    assert_matches_sql(after_stops(query), STREAMS[query], odd)


def test_multi_file_table_is_streamed_without_staging(spark, odd, tmp_path):
    read_table(spark, odd, "price_revisions").repartition(5).write.parquet(
        f"{tmp_path}/price_revisions.parquet"
    )

    latest_df = updates.stream_latest_prices(spark, str(tmp_path), f"{tmp_path}/job")

    assert_matches_sql(latest_df, updates_sql.STREAM_LATEST_PRICES, odd)
    assert (
        len(list(tmp_path.glob("job/table/*/v*"))) == 3
        and not (tmp_path / "job" / "inbox").exists()
    )


def test_running_stream_processes_new_files(spark, odd, tmp_path):
    older_df, newer_df = split_by_release_time(
        read_table(spark, odd, "price_revisions"), 2
    )
    newer_df.write.parquet(f"{tmp_path}/inbox")
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", "price_revisions")
    job = start_latest_prices_stream(
        stream_df, f"{tmp_path}/job", interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        older_df.unionByName(newer_df).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        job.query.processAllAvailable()
        assert any(
            "rocksdb" in metric
            for metric in job.query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        job.query.stop()
    assert_matches_sql(
        job.table.read().drop("released_at"), updates_sql.STREAM_LATEST_PRICES, odd
    )


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        (keep_national_rollup, [(2016, "000_Finland", "flats", 39, 10.0, 39.0)]),
        (keep_series_coverage, [("area 7", "flats", 1, 0, "sparse")]),
    ],
)
def test_single_revision_batch_reads_one_panel_bucket(
    spark, tmp_path, configure, keep, expected
):
    prices_df = create_df(
        spark,
        [(f"area {n}", "flats", 2016, 10.0, 1.0) for n in range(40)],
        TABLE_SCHEMAS["housing_prices"],
    )
    retraction = (
        1,
        datetime(2017, 1, 1, tzinfo=UTC),
        "area 7",
        "flats",
        2016,
        None,
        None,
    )
    (tmp_path / "inbox").mkdir()
    keep(
        read_file_stream(spark, f"{tmp_path}/inbox", "price_revisions"),
        prices_df,
        f"{tmp_path}/job",
    ).result()

    # Corrupt the other buckets so that reading any of them fails the stream.
    target_bucket = spark.range(1).select(F.pmod(F.hash(F.lit("area 7")), 4)).first()[0]
    other_bucket_files = [
        file
        for file in tmp_path.glob("job/panel/*/*/*/part-*")
        if file.parent.name != f"bucket={target_bucket}"
    ]
    for file in other_bucket_files:
        file.write_bytes(b"unreadable")
    create_df(spark, [retraction], TABLE_SCHEMAS["price_revisions"]).coalesce(
        1
    ).write.mode("append").parquet(f"{tmp_path}/inbox")
    configure({"spark.sql.shuffle.partitions": "3"})

    job = keep(
        read_file_stream(spark, f"{tmp_path}/inbox", "price_revisions"),
        prices_df,
        f"{tmp_path}/job",
    )
    assert len(other_bucket_files) == 3
    assert_rows(job.result(), expected)


def test_incremental_coverage_update_does_not_shuffle_published_rows(
    spark, tmp_path, as_if_large
):
    key_exprs = (
        "md5(string(id DIV 20)) AS area",
        "'flats' AS information",
        "int(1997 + id % 20) AS year",
    )
    prices_df = spark.range(100_000).selectExpr(
        *key_exprs, f"double(xxhash64(id)) AS {PRICE}", "1D AS observations"
    )
    revision_exprs = "1L AS revision_id", "TIMESTAMP '2017-01-01' AS released_at"
    retractions_df = prices_df.filter("year = 2016 AND area LIKE '00%'").withColumn(
        PRICE, F.lit(None).cast("double")
    )

    def process_available_files():
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", "price_revisions")
        return keep_series_coverage(stream_df, prices_df, f"{tmp_path}/job").result()

    (tmp_path / "inbox").mkdir()
    _, initial_shuffle_bytes = measure_shuffle_bytes(spark, process_available_files)
    retractions_df.selectExpr(*revision_exprs, "*").coalesce(1).write.mode(
        "append"
    ).parquet(f"{tmp_path}/inbox")
    coverage_df, incremental_shuffle_bytes = measure_shuffle_bytes(
        spark, process_available_files
    )

    assert incremental_shuffle_bytes < initial_shuffle_bytes / 8
    assert_rows(
        coverage_df,
        [
            (area, "flats", 20, 19, "kept")
            for (area,) in retractions_df.select("area").collect()
        ],
    )


@pytest.mark.parametrize(
    ("n_others", "compact_every", "kinds"),
    [(0, 16, []), (0, 2, ["full"]), (5000, 2, ["merged"])],
)
def test_coverage_handles_null_keys_and_duplicates_across_compaction(
    spark, tmp_path, monkeypatch, n_others, compact_every, kinds
):
    monkeypatch.setattr(
        bucketed, "VersionedTable", partial(VersionedTable, compact_every=compact_every)
    )
    published_rows = [
        *[
            ("a", "flats", year, price)
            for year, price in [(2014, 1.0), (2014, 1.0), (2014, 2.0), (2015, 3.0)]
        ],
        *[
            ("b", "flats", year, price)
            for year, price in [(None, 1.0), (2015, None), (2016, 2.0)]
        ],
        (None, "flats", 2016, 1.0),
        *[(f"other {i}", "flats", 2016, i / 7) for i in range(n_others)],
    ]
    batches = [
        [
            (5, "a", "flats", 2014, None),
            (5, "a", "flats", 2014, None),
            (2, "b", "flats", None, 4.0),
        ],
        [
            (3, None, "flats", 2016, None),
            (4, "c", None, 2016, 1.0),
            (None, "b", "flats", 2015, 5.0),
        ],
        [
            (1, "a", "flats", 2014, 6.0),
            (6, "b", "flats", 2016, 7.0),
            (7, "new", "flats", 2016, None),
        ],
        [],
    ]
    prices_df = create_df(
        spark, [(*row, 1.0) for row in published_rows], TABLE_SCHEMAS["housing_prices"]
    )
    for batch in batches:
        rows = [
            (revision_id, datetime(2017, 1, 1, tzinfo=UTC), *row, 1.0)
            for revision_id, *row in batch
        ]
        create_df(spark, rows, TABLE_SCHEMAS["price_revisions"]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")

    job = keep_series_coverage(
        read_file_stream(spark, f"{tmp_path}/inbox", "price_revisions"),
        prices_df,
        f"{tmp_path}/job",
    )

    expected = [
        ("a", "flats", 3, 1, "lost"),
        ("b", "flats", 2, 4, "gained"),
        ("new", "flats", 0, 0, "sparse"),
    ]
    assert_rows(job.result(), expected)
    version_kinds = [
        path.name.split("-")[1] for path in tmp_path.glob("job/panel/*/v0000000002-*")
    ]
    assert [kind for kind in version_kinds if kind != "batch"] == kinds
