"""Cleaning, labelling, filling and splitting the series of a price panel.

The window operators expect one row per area, dwelling type and year, as returned by ``deduplicate_rows``.
Each window partition then has at most one row per year, regardless of input skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted, with_expressions
from hearthcast.operators.skew import copies, salted_lookup_join
from hearthcast.schema import PRICE, RESPONSE, SALES, SERIES_KEY, SPLIT, YEAR
from hearthcast.settings import MIN_PRICES, SCORE_YEAR, TEST_YEAR


def deduplicate_rows(
    panel: DataFrame, partition_by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Deduplicate rows and partition them by series, or by area, in one shuffle.

    ``distinct()`` would partition by all columns, forcing another shuffle for the next window.
    ``collect_set`` deduplicates map-side, and each set holds one entry per dwelling type and year.
    """
    other_columns = [quoted(name) for name in panel.columns if name not in partition_by]
    grouped = panel.groupBy(*partition_by).agg(
        F.collect_set(F.struct(*other_columns)).alias("_rows")
    )
    return grouped.select(*partition_by, F.inline("_rows")).select(
        *map(quoted, panel.columns)
    )


def series_counts(panel: DataFrame) -> DataFrame:
    """Count the rows, non-null prices and non-null sale counts per series, including duplicates."""
    return panel.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count(PRICE).alias("n_prices"),
        F.count(SALES).alias("n_observations"),
    )


def series_coverage(panel: DataFrame, min_prices: int = MIN_PRICES) -> DataFrame:
    """Return ``series_counts`` for the series that have enough prices to be modelled."""
    return series_counts(panel).filter(F.col("n_prices") >= min_prices)


def drop_sparse_series(panel: DataFrame, min_prices: int = MIN_PRICES) -> DataFrame:
    """Drop series with fewer than ``min_prices`` prices. Duplicates in the remaining series are preserved."""
    sparse_keys = (
        series_counts(panel).filter(F.col("n_prices") < min_prices).select(*SERIES_KEY)
    )
    return salted_lookup_join(panel, sparse_keys, SERIES_KEY, "left_anti").select(
        *map(quoted, panel.columns)
    )


def filter_covered_series(panel: DataFrame, min_prices: int = MIN_PRICES) -> DataFrame:
    """Filter like ``drop_sparse_series``, but without a join. Duplicates must already be dropped or collapsed."""
    n_prices = F.sum(F.when(F.col(PRICE).isNotNull(), copies(panel)).otherwise(0))
    with_counts = panel.withColumn(
        "_n_prices", n_prices.over(Window.partitionBy(*SERIES_KEY))
    )
    return with_counts.filter(F.col("_n_prices") >= min_prices).drop("_n_prices")


def lead_in_series(column: str) -> Column:
    """Return the column's value from the next row in the series, regardless of gaps between years."""
    return F.lead(column).over(Window.partitionBy(*SERIES_KEY).orderBy(YEAR))


def label_next_year(panel: DataFrame, score_year: int | None = None) -> DataFrame:
    """Add ``response``: the series' price exactly one year later. The label is null in ``score_year``."""
    has_label = lead_in_series(YEAR) - 1 == F.col(YEAR)
    if score_year is not None:
        has_label &= F.col(YEAR) != score_year
    return panel.withColumn(RESPONSE, F.when(has_label, lead_in_series(PRICE)))


def price_pairs(panel: DataFrame) -> DataFrame:
    """Return the rows that have both a price and a next-year price (``response``)."""
    return label_next_year(panel).filter(
        F.col(PRICE).isNotNull() & F.col(RESPONSE).isNotNull()
    )


def _fill(panel: DataFrame, columns: Sequence[str], direction: str) -> DataFrame:
    window_sql = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY {YEAR} {direction} ROWS UNBOUNDED PRECEDING"
    return with_expressions(
        panel,
        {name: f"last({quoted(name)}, true) OVER ({window_sql})" for name in columns},
    )


def fill_forward(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in the given columns within each series."""
    return _fill(panel, columns, "ASC")


def fill_backward(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Backward-fill nulls in the given columns within each series."""
    return _fill(panel, columns, "DESC")


def split_by_year(
    panel: DataFrame, test_year: int = TEST_YEAR, score_year: int = SCORE_YEAR
) -> DataFrame:
    """Add ``split``: 'score' in the year to forecast from, 'test' in the held-out year, else 'train'."""
    year = F.col(YEAR)
    split = (
        F.when(year == score_year, "score")
        .when(year == test_year, "test")
        .otherwise("train")
    )
    return panel.withColumn(SPLIT, split)
