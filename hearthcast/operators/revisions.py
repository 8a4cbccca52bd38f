"""Applying revisions to published prices.

A revision replaces the whole row, so a null overwrites the old value. The latest revision per key is
chosen by ``released_at``, with ties broken by the highest ``revision_id``. Arrival order has no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.metrics import r2, rmse
from hearthcast.operators import series
from hearthcast.operators.reshape import year_columns
from hearthcast.operators.skew import collect_summary, sum_by_keys
from hearthcast.schema import (
    AREA,
    INFORMATION,
    PANEL_KEY,
    MEASURES,
    PRICE,
    RESPONSE,
    SALES,
    SERIES_KEY,
    YEAR,
)
from hearthcast.settings import MIN_PRICES
from hearthcast.sources.deliveries import LINEAGE_COLUMNS

REVISION_ORDER = ("released_at", "revision_id")
DERIVED_COLUMNS = (RESPONSE, "filled_price", "filled_observations")


def latest_revision_agg() -> Column:
    """Return an aggregate expression that selects the latest revision as a struct."""
    return F.max(F.struct(*REVISION_ORDER, *MEASURES))


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key. Partial aggregation reduces hot keys before the shuffle."""
    return (
        revisions.groupBy(*PANEL_KEY)
        .agg(latest_revision_agg().alias("winner"))
        .select(*PANEL_KEY, "winner.*")
    )


def init_revision_panel(prices: DataFrame) -> DataFrame:
    """Deduplicate the published rows and add null revision metadata columns."""
    null_metadata = {
        "released_at": F.lit(None).cast("timestamp"),
        "revision_id": F.lit(None).cast("bigint"),
    }
    return prices.select(*PANEL_KEY, *MEASURES).distinct().withColumns(null_metadata)


def filter_newer_revisions(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key, unless the panel already has the same or a newer one."""
    applied = panel.filter(F.col("revision_id").isNotNull()).select(
        *PANEL_KEY, F.struct(*REVISION_ORDER).alias("applied")
    )
    candidates = latest_revisions(revisions).join(applied, list(PANEL_KEY), "left")
    return candidates.filter(
        F.col("applied").isNull() | (F.struct(*REVISION_ORDER) > F.col("applied"))
    ).drop("applied")


def merge_price_updates(
    prices: DataFrame, revisions: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Upsert in one shuffle, keeping each key's latest revision, else its last delivered row, else its published row."""
    combined = prices.select(*PANEL_KEY, *MEASURES).unionByName(
        revisions, allowMissingColumns=True
    )
    order_by = REVISION_ORDER
    if deliveries is not None:
        combined = combined.unionByName(deliveries, allowMissingColumns=True)
        order_by = (*REVISION_ORDER, *LINEAGE_COLUMNS)
    # Ordering columns missing from a source are null, which sorts below any non-null value.
    latest = combined.groupBy(*PANEL_KEY).agg(
        F.max(F.struct(*order_by, *MEASURES)).alias("winner")
    )
    return latest.select(*PANEL_KEY, *[f"winner.{name}" for name in MEASURES])


def merge_statistics_updates(wide_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Sum the wide table by indicator and area, then upsert the last delivered value for each year."""
    columns_by_year = year_columns(wide_df)
    years = sorted(
        {
            *columns_by_year,
            *(year for (year,) in collect_summary(deliveries.select(YEAR).distinct())),
        }
    )

    def latest_value_agg(year: int) -> Column:
        return F.max_by(
            "value", F.when(F.col(YEAR) == year, F.struct(*LINEAGE_COLUMNS))
        ).alias(f"_new_{year}")

    def resolve_total(year: int) -> Column:
        return F.coalesce(
            f"_new_{year}",
            *([columns_by_year[year]] if year in columns_by_year else []),
        ).alias(f"y{year}")

    updates = deliveries.groupBy(INFORMATION, AREA).agg(*map(latest_value_agg, years))
    combined = wide_df.select(INFORMATION, AREA, *columns_by_year.values()).unionByName(
        updates, allowMissingColumns=True
    )
    # Each key has at most one update row, so summing leaves the update values unchanged.
    return sum_by_keys(combined, AREA, [INFORMATION, AREA]).select(
        INFORMATION, AREA, *map(resolve_total, years)
    )


def split_by_release_time(revisions: DataFrame, n_periods: int) -> list[DataFrame]:
    """Split the revisions into batches that cover equal intervals of release time."""
    release_micros = F.unix_micros("released_at")
    earliest, latest = revisions.agg(
        F.min(release_micros), F.max(release_micros)
    ).first()
    if earliest is None:
        return []
    boundaries = [
        F.timestamp_micros(F.lit(earliest + (latest + 1 - earliest) * k // n_periods))
        for k in range(n_periods + 1)
    ]
    released_at = F.col("released_at")
    return [
        revisions.filter((released_at >= start) & (released_at < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]


def filter_revised_series(panel: DataFrame, revisions: DataFrame) -> DataFrame:
    """Filter the panel to series that have at least one revision."""
    return panel.join(
        revisions.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )


def label_and_fill(panel: DataFrame) -> DataFrame:
    """Add the derived columns: next year's price, and the forward-filled price and sale count."""
    fill_columns = {"filled_price": F.col(PRICE), "filled_observations": F.col(SALES)}
    return series.fill_forward(
        series.label_next_year(panel).withColumns(fill_columns), list(fill_columns)
    )


def recompute_changed_rows(labelled: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply revisions to a stored ``label_and_fill`` table and return the changed rows with their new values.

    Only revised series are recomputed. ``change_type`` is 'insert' for a new key, 'update' if a
    derived value changed, and null if only the row's measures or revision metadata changed.
    """
    existing = filter_revised_series(labelled, revisions).withColumn(
        "before", F.struct(*DERIVED_COLUMNS)
    )
    # Unrevised rows have a null release time, so any revision takes precedence.
    merged = (
        existing.unionByName(revisions, allowMissingColumns=True)
        .groupBy(*PANEL_KEY)
        .agg(
            latest_revision_agg().alias("winner"),
            F.max("before").alias("before"),
            F.max(F.when(F.col("before").isNotNull(), F.col("revision_id"))).alias(
                "applied_id"
            ),
        )
        .select(*PANEL_KEY, "winner.*", "before", "applied_id")
    )
    change_type = F.when(F.col("before").isNull(), "insert").when(
        F.col("before") != F.struct(*DERIVED_COLUMNS), "update"
    )
    recomputed = label_and_fill(merged).withColumn("change_type", change_type)
    has_changed = F.col("change_type").isNotNull() | ~F.equal_null(
        "revision_id", "applied_id"
    )
    return recomputed.filter(has_changed).drop("before", "applied_id")


def coverage_changes(
    published: DataFrame, revised: DataFrame, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Count each series' prices before and after revisions, and report whether it crossed ``min_prices``.

    A ``revised`` row replaces the published rows with the same key. Counting each revised year separately
    avoids a join, so the published panel is pre-aggregated to one row per series before the shuffle.
    """
    revised_years = [
        year for (year,) in collect_summary(revised.select(YEAR).dropna().distinct())
    ]

    def count_replaced(year: int) -> Column:
        n_published = F.count(F.when(F.col(YEAR) == year, F.col("before")))
        return F.when(F.bool_or(F.col("revised_year") == year), n_published).otherwise(
            0
        )

    prices = published.select(*PANEL_KEY, F.col(PRICE).alias("before")).unionByName(
        revised.select(
            *SERIES_KEY, F.col(YEAR).alias("revised_year"), F.col(PRICE).alias("after")
        ),
        allowMissingColumns=True,
    )
    n_after = (
        F.count("before") - sum(map(count_replaced, revised_years)) + F.count("after")
    )
    counts = prices.groupBy(*SERIES_KEY).agg(
        F.count("before").alias("n_before"), n_after.alias("n_after")
    )
    was_covered = F.col("n_before") >= min_prices
    is_covered = F.col("n_after") >= min_prices
    status = (
        F.when(was_covered & is_covered, "kept")
        .when(is_covered, "gained")
        .when(was_covered, "lost")
        .otherwise("sparse")
    )
    return counts.withColumn("status", status)


def score_against_releases(forecast: DataFrame, revisions: DataFrame) -> DataFrame:
    """Evaluate forecast prices against the latest released prices for the same keys, per dwelling type."""
    actuals = latest_revisions(revisions).select(
        *PANEL_KEY, F.col(PRICE).alias("actual")
    )
    pairs = (
        forecast.select(*PANEL_KEY, F.col(PRICE).alias("forecast"))
        .join(actuals, list(PANEL_KEY))
        .dropna()
    )
    return pairs.groupBy(INFORMATION).agg(
        F.count("*").alias("n_pairs"),
        F.avg("forecast").alias("mean_forecast"),
        F.avg("actual").alias("mean_actual"),
        rmse("actual", "forecast").alias("rmse"),
        r2("actual", "forecast").alias("r2"),
    )
