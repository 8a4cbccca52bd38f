"""Streaming jobs that process price revisions.

Each job stores its table, checkpoint and supporting data under one folder, and resumes when
restarted with the same folder. Revisions can arrive years late, so no job uses a watermark.
Each batch reads only the buckets of the stored panel that contain its areas.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast import storage
from hearthcast.jobs.revisions import PANEL_COLUMNS, BASE_REVISION_ID
from hearthcast.models.linear import LinearModel, fit_linear
from hearthcast.operators.revisions import (
    REVISION_ORDER,
    coverage_changes,
    filter_newer_revisions,
    filter_revised_series,
    init_revision_panel,
    latest_revision_agg,
)
from hearthcast.operators.skew import salted_lookup_join
from hearthcast.operators.training import TrainingTable
from hearthcast.schema import (
    AREA,
    INFORMATION,
    PANEL_KEY,
    MEASURES,
    NATIONAL_AREA,
    PRICE,
    SALES,
    SERIES_KEY,
    YEAR,
)
from hearthcast.settings import DEFAULT_SETTINGS, MIN_PRICES, ForecastSettings
from hearthcast.sources.bucketed import BUCKET, BucketedPanel
from hearthcast.sources.versioned import VersionedTable
from hearthcast.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    start_versioned_sink,
)

_SERIES_COLUMNS = {AREA: "string", INFORMATION: "string"}
_LATEST_COLUMNS = {**PANEL_COLUMNS, "n_revisions": "bigint"}
_TOTALS_COLUMNS = {"n_priced": "bigint", PRICE: "double", SALES: "double"}
_BUCKET_KEY = {BUCKET: "int", YEAR: "int", INFORMATION: "string"}
_NATIONAL_COLUMNS = {YEAR: "int", **_SERIES_COLUMNS, **_TOTALS_COLUMNS}
_COVERAGE_COLUMNS = {
    **_SERIES_COLUMNS,
    "n_before": "bigint",
    "n_after": "bigint",
    "status": "string",
}
_FORECAST_COLUMNS = {
    "revision_id": "bigint",
    **_SERIES_COLUMNS,
    "forecast_price": "double",
}


def start_latest_prices_stream(
    revisions: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the latest values and the distinct revision count for each revised key."""
    table = BucketedPanel.open(
        revisions.sparkSession, f"{folder}/table", _LATEST_COLUMNS
    )

    def merge_batch(batch: DataFrame, _: int) -> DataFrame:
        existing_df = table.read(table.touched_by(batch)).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = existing_df.unionByName(
            batch.withColumns({"n_revisions": F.lit(1), "is_new": F.lit(True)})
        )
        latest_df = combined_df.groupBy(*PANEL_KEY).agg(
            latest_revision_agg().alias("winner"),
            F.sum("n_revisions").alias("n_revisions"),
            F.max("is_new").alias("new"),
        )
        return latest_df.filter("new").select(*PANEL_KEY, "winner.*", "n_revisions")

    return start_versioned_sink(
        deduplicate_stream(revisions),
        table,
        f"{folder}/checkpoint",
        merge_batch,
        interval,
        cache_batch=True,
    )


def _open_panel(prices: DataFrame, folder: str) -> BucketedPanel:
    panel = BucketedPanel.open(prices.sparkSession, f"{folder}/panel", PANEL_COLUMNS)
    panel.commit(init_revision_panel(prices), BASE_REVISION_ID)
    return panel


def _read_revised_rows(panel: BucketedPanel, buckets: list[int]) -> DataFrame:
    """Read the rows in the given buckets that were inserted or updated by a revision."""
    changes = panel.changes_since(BASE_REVISION_ID, buckets)
    if changes is None:
        return panel.read(buckets).dropna("all", subset=REVISION_ORDER)
    return changes


def _upsert_batch(panel: BucketedPanel, batch: DataFrame, version: int) -> list[int]:
    """Upsert a batch into the panel and return the affected buckets."""
    buckets = panel.touched_by(batch)
    panel.commit(
        filter_newer_revisions(_read_revised_rows(panel, buckets), batch), version
    )
    return buckets


def keep_national_rollup(
    revisions: DataFrame, prices: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain national mean prices and sales totals from stored per-bucket partial sums.

    Affected buckets are fully re-aggregated. Subtracting the replaced values would require the same
    scan and would accumulate rounding errors.
    """
    spark = prices.sparkSession
    panel = _open_panel(prices, folder)
    bucket_sums = VersionedTable(
        spark, f"{folder}/sums", _BUCKET_KEY | _TOTALS_COLUMNS, tuple(_BUCKET_KEY)
    )
    table = VersionedTable(
        spark, f"{folder}/table", _NATIONAL_COLUMNS, (YEAR, INFORMATION)
    )

    def refresh_totals(panel_df: DataFrame, version: int) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in _TOTALS_COLUMNS]
        flagged_df = panel_df.withColumn(
            "n_priced", F.col(PRICE).isNotNull().cast("int")
        )
        bucket_sums.commit(
            flagged_df.groupBy(panel.bucket(), YEAR, INFORMATION).agg(*sum_exprs),
            version,
        )
        national_df = bucket_sums.read().groupBy(YEAR, INFORMATION).agg(*sum_exprs)
        return national_df.withColumns(
            {AREA: F.lit(NATIONAL_AREA), PRICE: F.try_divide(PRICE, "n_priced")}
        )

    def process_batch(batch: DataFrame, version: int) -> DataFrame:
        return refresh_totals(panel.read(_upsert_batch(panel, batch, version)), version)

    table.commit(
        refresh_totals(panel.read(as_of=BASE_REVISION_ID), BASE_REVISION_ID),
        BASE_REVISION_ID,
    )
    return start_versioned_sink(
        revisions,
        table,
        f"{folder}/checkpoint",
        process_batch,
        interval,
        cache_batch=True,
    )


def keep_series_coverage(
    revisions: DataFrame,
    prices: DataFrame,
    folder: str,
    min_prices: int = MIN_PRICES,
    interval: str | None = None,
) -> StreamJob:
    """Track whether each revised series has crossed the ``min_prices`` modelling threshold in either direction."""
    panel = _open_panel(prices, folder)
    table = VersionedTable(
        prices.sparkSession, f"{folder}/table", _COVERAGE_COLUMNS, SERIES_KEY
    )

    def update_coverage(batch: DataFrame, version: int) -> DataFrame:
        buckets = _upsert_batch(panel, batch, version)
        changes = coverage_changes(
            panel.read(buckets, BASE_REVISION_ID),
            _read_revised_rows(panel, buckets),
            min_prices,
        )
        return filter_revised_series(changes, batch)

    return start_versioned_sink(
        revisions,
        table,
        f"{folder}/checkpoint",
        update_coverage,
        interval,
        cache_batch=True,
    )


def prepare_scoring(
    prices: DataFrame,
    statistics: DataFrame,
    folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> None:
    """Fit the linear model and save it with its scoring features, unless a previous run has saved both."""
    if storage.latest_snapshot_path(prices.sparkSession, f"{folder}/model"):
        return
    table = TrainingTable.build(prices, statistics, settings).stored()
    model = fit_linear(table.train(), table.features)
    storage.write_table(
        model.effects.attach(table.latest()),
        storage.new_snapshot_path(f"{folder}/features"),
    )
    model.save(storage.new_snapshot_path(f"{folder}/model"))


def start_revision_scoring_stream(
    revisions: DataFrame,
    folder: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamJob:
    """Append a forecast for each revision of the scoring year, using the artifacts from ``prepare_scoring``.

    Measures that are null in the revision fall back to the saved, imputed feature values.
    """
    spark = revisions.sparkSession
    formula = LinearModel.from_terms(
        storage.read_latest_snapshot(spark, f"{folder}/model")
    ).formula()
    features = storage.read_latest_snapshot(spark, f"{folder}/features")

    def score_batch(batch: DataFrame, _: int) -> DataFrame:
        renamed_df = batch.select(
            "revision_id",
            *SERIES_KEY,
            *[F.col(name).alias(f"_revised_{name}") for name in MEASURES],
        )
        joined_df = salted_lookup_join(
            renamed_df, filter_revised_series(features, batch), SERIES_KEY, "left"
        )
        revised_df = joined_df.withColumns(
            {name: F.coalesce(f"_revised_{name}", name) for name in MEASURES}
        )
        return revised_df.withColumn("forecast_price", formula)

    deduplicated_df = deduplicate_stream(
        revisions.filter(F.col(YEAR) == settings.score_year)
    )
    table = VersionedTable(spark, f"{folder}/table", _FORECAST_COLUMNS)
    return start_versioned_sink(
        deduplicated_df,
        table,
        f"{folder}/checkpoint",
        score_batch,
        interval,
        cache_batch=True,
    )
