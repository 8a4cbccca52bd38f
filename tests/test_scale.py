"""Test plan scalability: shuffles, pruning, data skew and shared storage."""

import gzip
import re
from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthcast import storage
from hearthcast.jobs import refresh
from hearthcast.operators import compat, skew
from hearthcast.operators.ordering import sort_with_salt
from hearthcast.operators.reshape import join_indicators
from hearthcast.operators.training import TrainingTable, build_history
from hearthcast.plans import audits, explorer, features, panel, summaries
from hearthcast.schema import PANEL_KEY, PRICE, PRICE_COLUMNS
from hearthcast.session import freeing_shuffles
from hearthcast.settings import COMPAT_SETTINGS
from hearthcast.sources.tables import read_table
from tests.support import (
    assert_rows,
    measure_shuffle_bytes,
    create_df,
    get_partition_sizes,
    get_physical_plan,
    measure_rows_read,
    find_leftover_shuffle_files,
)

N_ROWS = 300_000


@pytest.fixture(autouse=True)
def large(as_if_large, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates of one row, all in one input partition."""
    return spark.range(0, N_ROWS, numPartitions=3).selectExpr(
        f"IF(id < {N_ROWS / 3}, 0L, id) AS key"
    )


def get_shuffle_partitionings(df) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (\w+)", get_physical_plan(df))


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (panel.unpivot_years, 0),
        (panel.temporal_split, 0),
        (audits.population_ratio_audit, 0),
        (features.label_encode, 0),
        (panel.series_coverage, 1),
        (panel.next_period_label, 1),
        (panel.forward_fill, 1),
        (panel.forward_fill_compat, 1),
        (explorer.price_matrix, 1),
        (panel.pivot_indicators, 1),
        (explorer.price_range, 2),
        (audits.series_attrition, 2),
        (panel.enrich_panel, 2),
    ],
)
def test_final_plan_shuffle_count(spark, sample, query, n_shuffles):
    partitionings = get_shuffle_partitionings(query(spark, sample))
    assert len(partitionings) == n_shuffles and "SinglePartition" not in partitionings


def test_label_and_fill_adds_no_shuffle_after_join(spark, sample):
    prices_df = read_table(spark, sample, "housing_prices")
    indicators_df = read_table(spark, sample, "area_indicators")
    assert get_shuffle_partitionings(
        TrainingTable.build(prices_df, indicators_df).rows
    ) == get_shuffle_partitionings(panel.enrich_panel(spark, sample))


def test_join_indicators_avoids_interpreted_expressions(spark):
    prices_df = spark.sql("SELECT string(id) AS area, 2008 AS year FROM range(3)")
    indicators_df = spark.sql(
        "SELECT 'births' AS information, string(id % 2) AS area, double(id) AS y2008 FROM range(4)"
    )
    joined_df = join_indicators(prices_df, indicators_df, ["deaths", "births"])
    assert (
        "lambdafunction"
        not in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert_rows(joined_df, [("0", 2008, None, 2.0), ("1", 2008, None, 4.0)])


@pytest.mark.parametrize(("own_limit", "limit"), [(None, "8000"), ("30000", "30000")])
def test_training_table_sets_codegen_method_limit_unless_configured(
    spark, own_limit, limit
):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    if own_limit:
        session.conf.set(config_key, own_limit)
    TrainingTable(session.sql("SELECT 'north' AS area"), (), COMPAT_SETTINGS).stored()
    assert session.conf.get(config_key) == limit


def test_counting_duplicate_prices_uses_same_shuffles_as_deduplication(spark, sample):
    prices_df = read_table(spark, sample, "housing_prices")
    indicators_df = read_table(spark, sample, "area_indicators")
    assert get_shuffle_partitionings(
        build_history(prices_df, indicators_df, COMPAT_SETTINGS)
    ) == get_shuffle_partitionings(build_history(prices_df, indicators_df))


def test_refresh_does_not_reshuffle_materialized_tables(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        refresh,
        "publish_forecast",
        lambda prices_df, indicators_df, *_: build_history(prices_df, indicators_df),
    )
    table_names = (
        "housing_prices",
        "area_indicators",
        "price_lines",
        "indicator_lines",
        "price_revisions",
    )
    prices_df, indicators_df, *update_dfs = (
        read_table(spark, sample, name) for name in table_names
    )
    assert (
        get_shuffle_partitionings(
            refresh.refresh_forecast(
                prices_df,
                indicators_df,
                refresh.PendingUpdates(*update_dfs),
                str(tmp_path),
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "query",
    [audits.area_key_mismatches, summaries.weighted_median, explorer.area_series],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, sample, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|EvalPython",
        get_physical_plan(query(spark, sample)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(explorer.price_matrix(spark, sample))
    assert (
        "PushedFilters: [In(information, [block_of_flats,single_family_houses])]"
        in plan
    )
    assert (
        "ReadSchema: struct<area:string,information:string,year:int,price_per_square_meter:double>"
        in plan
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(40).selectExpr("id DIV 2 AS key", "id AS value")

    def compute_checksum(df):
        return df.agg(F.count("*"), F.sum(F.hash(*df.columns)))

    salted_df = skew.salted_lookup_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_rows(
        compute_checksum(salted_df),
        compute_checksum(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = skew.salted_lookup_join(
        skewed, spark.range(N_ROWS).selectExpr("id AS key", "id AS value"), ["key"]
    )
    assert max(get_partition_sizes(joined_df)) < N_ROWS / 5


def test_sum_by_keys_uses_one_small_shuffle_despite_hot_keys(spark):
    column_exprs = (
        "IF(id % 5 = 0, NULL, id % 2) AS key",
        "id % 3 AS part",
        "IF(id % 3 = 0, NULL, double(id)) AS amount",
    )
    df = spark.range(0, N_ROWS, numPartitions=3).selectExpr(*column_exprs)
    sums_df = skew.sum_by_keys(df, "key", ["key", "part"])
    assert (
        len(get_shuffle_partitionings(sums_df.groupBy("key").agg(F.max("amount")))) == 1
    )
    actual, shuffle_bytes = measure_shuffle_bytes(spark, sums_df.toArrow)
    assert_rows(actual, df.groupBy("key", "part").sum("amount"))
    assert shuffle_bytes < 10_000


def test_row_ids_are_independent_of_input_order(spark):
    ascending_df, descending_df = (
        spark.range(*range_args, numPartitions=1)
        for range_args in [(0, 99, 1), (98, -1, -1)]
    )
    assert_rows(
        *[
            skew.with_row_ids(df.selectExpr("id DIV 3 AS key"), "row")
            for df in (ascending_df, descending_df)
        ]
    )


def test_expand_duplicates_distributes_large_group_across_partitions(skewed):
    expanded_df = skew.expand_duplicates(skew.collapse_duplicates(skewed))
    assert expanded_df.filter("key = 0").count() == N_ROWS / 3
    partition_sizes = get_partition_sizes(expanded_df)
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 5


def test_expand_duplicates_rules_out_skew_without_scanning_materialized_rows(spark):
    counts_df = storage.materialize(
        spark.range(1_000).selectExpr("id", f"1 + id % 3 AS {skew.DUPLICATE_COUNT}")
    )
    expanded_df, rows_read = measure_rows_read(
        spark, lambda: skew.expand_duplicates(counts_df)
    )
    assert rows_read == 0 and expanded_df.count() == 1_999


def test_salted_sort_distributes_duplicates_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    assert max(get_partition_sizes(sort_with_salt(skewed, ["key"]))) < N_ROWS / 5


def test_small_lookup_skips_hot_key_detection(spark, skewed, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    monkeypatch.delattr(skew, "_salts_of_hot_keys")
    lookup_df = storage.materialize(spark.range(5).toDF("key"))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew.salted_lookup_join(skewed, lookup_df, ["key"])
    )


@pytest.mark.parametrize(
    ("n_keys", "join"), [(100, "BroadcastHashJoin"), (5_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, skewed, monkeypatch, n_keys, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 200_000)
    joined_df = skew.materialize_and_join(
        skewed, spark.range(n_keys).toDF("key"), ["key"], hot_keys=False
    )
    assert re.findall(r"\w+Join", get_physical_plan(joined_df)) == [join]


def test_materialized_training_table_stays_partitioned_by_area(spark, sample):
    assert (
        get_shuffle_partitionings(
            features.load_training_table(spark, sample).train().groupBy("area").count()
        )
        == []
    )
    assert not spark.catalog.listTables()


def test_materialize_bucketed_cleans_up_shuffle_files(spark):
    df = spark.range(1_000).groupBy(F.expr("string(id % 50) AS area")).count()
    bucketed_df, leftover_files = find_leftover_shuffle_files(
        spark, lambda: storage.materialize_bucketed(df, "area", 16)
    )
    assert leftover_files == []
    assert_rows(bucketed_df, [(str(area), 20) for area in range(50)])


@pytest.mark.parametrize("chosen", [None, "false", "true"])
def test_overlapping_writes_restore_shuffle_cleanup_config(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if chosen:
        session.conf.set(config_key, chosen)
    first_context = ExitStack()
    first_context.enter_context(freeing_shuffles(session))
    with freeing_shuffles(session):
        first_context.close()
        assert session.conf.get(config_key) == (chosen or "true")
    assert session.conf.get(config_key, None) == chosen


def test_global_label_and_fill_shuffles_less_than_half_the_table(spark):
    key_exprs = (
        "string(id DIV 36) AS area",
        "string(id DIV 9 % 4) AS information",
        "int(2008 + id % 9) AS year",
    )
    value_columns = [PRICE, *(f"figure_{i}" for i in range(10))]
    df = spark.range(72_000).selectExpr(
        *key_exprs,
        *[f"double(xxhash64(id, '{name}')) AS {name}" for name in value_columns],
    )
    df, full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: storage.materialize_bucketed(df.repartition("area"), "area", 16)
    )
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: storage.materialize(compat.label_and_fill(df, value_columns))
    )
    assert shuffle_bytes < full_shuffle_bytes / 2


def test_label_and_fill_matches_global_sort_across_areas(spark):
    key_exprs = (
        "nullif(string(id DIV 4), '0') AS area",
        "'flats' AS information",
        "int(2012 + id % 4 + id DIV 4 % 2) AS year",
    )
    value_exprs = (
        f"IF(id = 4 OR pmod(hash(id), 4) = 0, double(id), NULL) AS {PRICE}",
        "IF(id % 97 = 1, id, NULL) AS rare",
    )
    df = spark.range(400).selectExpr(
        *key_exprs, *value_exprs, f"1 + id % 3 AS {skew.DUPLICATE_COUNT}"
    )
    expected = (
        compat.label_next_row(compat.sort_panel(df))
        .fill_down([PRICE, "rare", "response"])
        .rows
    )
    assert_rows(compat.label_and_fill(df, [PRICE, "rare"]), expected)


def test_label_and_fill_uses_two_full_scans_and_one_join(spark):
    key_exprs = (
        "string(id DIV 90) AS area",
        "string(id DIV 9 % 10) AS information",
        "int(2008 + id % 9) AS year",
    )
    df = storage.materialize(
        spark.range(18_000).selectExpr(*key_exprs, f"double(id) AS {PRICE}")
    )
    filled_df, planning_rows_read = measure_rows_read(
        spark, lambda: compat.label_and_fill(df, [PRICE])
    )
    assert get_physical_plan(filled_df).count("SortMergeJoin") == 1
    _, execution_rows_read = measure_rows_read(spark, filled_df.toArrow)
    assert 18_000 < planning_rows_read + execution_rows_read < 18_000 + 2.2 * 18_000


@pytest.mark.parametrize("n_rows", [0, 1, 3, 6])
def test_label_and_fill_handles_null_keys_duplicates_and_areas_without_prices(
    spark, n_rows
):
    rows = [
        (None, "flats", 2015, 1.0, 2),
        ("", None, None, None, 1),
        ("a", "flats", 2014, None, 3),
        ("b", "flats", None, 4.0, 1),
        ("c", None, 2016, None, 1),
        ("d", "flats", 2010, 6.0, 2),
    ]
    schema = {name: PRICE_COLUMNS[name] for name in (*PANEL_KEY, PRICE)} | {
        skew.DUPLICATE_COUNT: "bigint"
    }
    df = create_df(spark, rows[:n_rows], schema)
    expected = (
        compat.label_next_row(compat.sort_panel(df)).fill_down([PRICE, "response"]).rows
    )
    assert_rows(compat.label_and_fill(df, [PRICE]), expected)


def make_session_stub(master: str, conf: dict[str, str]) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        storage.shared_root(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_root(make_session_stub("yarn", {}))


def test_bucketed_intermediate_tables_are_smaller_than_unbucketed(spark):
    value_exprs = [
        f"pmod(xxhash64(id DIV 3, {i}), 100000) / 10 AS figure_{i}" for i in range(10)
    ]
    df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "string(id DIV 27) AS area", *value_exprs
    )
    tables = storage.materialize_bucketed(df, "area", 1), storage.materialize(df)
    bucketed_bytes, unbucketed_bytes = (
        sum(storage.folder_bytes(spark, path) for path in table.inputFiles())
        for table in tables
    )
    assert_rows(*tables)
    assert bucketed_bytes < 0.9 * unbucketed_bytes


def test_intermediate_tables_are_written_under_shared_root(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        storage.shared_root(spark).removeprefix("file:") in path for path in files
    )
