"""Aggregates across all areas: national totals, quantiles and correlations.

These groupings have few, very large groups, so every aggregate is partially computed before its
shuffle, and the only exact order statistic is distributed over range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted
from hearthcast.functions.metrics import correlation
from hearthcast.operators.ordering import BLOCK, POSITION, SortedTable
from hearthcast.operators.reshape import unpivot_years, year_columns
from hearthcast.operators.series import label_next_year
from hearthcast.schema import (
    AREA,
    FAMILY_COUNT,
    FAMILY_SIZE,
    INFORMATION,
    NATIONAL_AREA,
    PRICE,
    RESPONSE,
    SALES,
    YEAR,
)
from hearthcast.storage import materialize

# A KLL sketch of this size is exact up to this many values; beyond that its rank error is about 0.1%.
QUANTILE_SKETCH_SIZE = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def national_rollup(panel: DataFrame, label: str = NATIONAL_AREA) -> DataFrame:
    """Aggregate by year and dwelling type: unweighted means of prices and family sizes, and sums of counts.

    Measures missing from the panel are skipped. ``n_priced`` is the number of non-null prices in the mean.
    """
    agg_functions = {
        PRICE: F.avg,
        SALES: F.sum,
        FAMILY_SIZE: F.avg,
        FAMILY_COUNT: F.sum,
    }
    measures = [name for name in agg_functions if name in panel.columns]
    totals = panel.groupBy(YEAR, INFORMATION).agg(
        *[agg_functions[name](name).alias(name) for name in measures],
        F.count(PRICE).alias("n_priced"),
    )
    return totals.select(
        YEAR, F.lit(label).alias(AREA), INFORMATION, *measures, "n_priced"
    )


def price_index(panel: DataFrame) -> DataFrame:
    """Compute a chained national price index per dwelling type, for every year from its first price to its last.

    The index starts at 100. A plain national mean shifts as cheap or expensive areas enter and leave
    the panel, so ``growth`` compares only the ``n_series`` series with a positive price in both the
    current and previous year, weighted by the previous year's sales. If there are none, ``growth``
    is null and the index is carried forward.
    """
    priced = label_next_year(panel).filter(F.col(PRICE) > 0)
    weight = F.when((F.col(RESPONSE) > 0) & (F.col(SALES) > 0), F.col(SALES))
    ratio = F.sum(F.col(RESPONSE) * weight) / F.sum(F.col(PRICE) * weight)
    next_year_link = F.struct(F.count(weight).alias("n"), ratio.alias("ratio"))
    chain_links = priced.groupBy(INFORMATION, YEAR).agg(next_year_link.alias("to_next"))

    links_by_type = chain_links.groupBy(INFORMATION).agg(
        F.sequence(F.min(YEAR), F.max(YEAR)).alias("years"),
        F.map_from_entries(F.collect_list(F.struct(YEAR, "to_next"))).alias("links"),
    )
    link = F.col("links")[F.col(YEAR) - 1]
    yearly_growth = links_by_type.withColumn(YEAR, F.explode("years")).select(
        INFORMATION,
        YEAR,
        F.coalesce(link["n"], F.lit(0)).alias("n_series"),
        (link["ratio"] - 1).alias("growth"),
    )
    cumulative_ratio = F.product(F.coalesce("growth", F.lit(0)) + 1).over(
        Window.partitionBy(INFORMATION).orderBy(YEAR)
    )
    return yearly_growth.withColumn("price_index", 100 * cumulative_ratio)


def weighted_quantile(
    rows: DataFrame, group_keys: Sequence[str], value: str, weight: str, share: float
) -> DataFrame:
    """Compute each group's ``total_weight`` and exact weighted ``quantile``.

    The quantile is the smallest value whose cumulative weight reaches ``share`` of the total.
    Distinct values are sorted into blocks. Block totals locate the block containing the quantile,
    and the running sum is computed only within that block.
    """
    valid_rows = rows.filter(F.col(value).isNotNull() & (F.col(weight) > 0))
    value_weights = valid_rows.groupBy(*group_keys, value).agg(
        F.sum(weight).alias("weight")
    )
    blocks = SortedTable.of(value_weights, [*group_keys, value]).blocks

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    target_weight = F.col("total_weight") * share
    quantile_blocks = (
        blocks.groupBy(*group_keys, BLOCK)
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "before", F.coalesce(F.sum("weight").over(preceding_window), F.lit(0.0))
        )
        .withColumn("total_weight", F.sum("weight").over(group_window))
        .filter(F.col("before") < target_weight)
        .groupBy(*group_keys, "total_weight")
        .agg(F.max(BLOCK).alias(BLOCK), F.max("before").alias("before"))
    )

    running_window = (
        Window.partitionBy(*group_keys, BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Materializing gives the quantile blocks a known size, so Spark can join them without shuffling all rows.
    candidates = blocks.join(
        materialize(quantile_blocks), [*group_keys, BLOCK]
    ).withColumn(
        "reached",
        F.col("before") + F.sum("weight").over(running_window) >= target_weight,
    )
    # A different summation order may leave the block's last row just below the target due to rounding error.
    quantile = F.coalesce(F.min(F.when(F.col("reached"), F.col(value))), F.max(value))
    return (
        candidates.groupBy(*group_keys, BLOCK, "total_weight")
        .agg(quantile.alias("quantile"))
        .drop(BLOCK)
    )


def _quantile_sketch(column: str) -> Column:
    return F.kll_sketch_agg_double(column, QUANTILE_SKETCH_SIZE)


def _quantile_columns(sketch: str, percentiles: Sequence[int]) -> list[Column]:
    return [
        F.kll_sketch_get_quantile_double(sketch, F.lit(pct / 100)).alias(f"p{pct:02d}")
        for pct in percentiles
    ]


def price_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate price percentiles across areas, per dwelling type and year."""
    grouped = panel.filter(F.col(PRICE).isNotNull()).groupBy(INFORMATION, YEAR)
    sketches = grouped.agg(
        F.count("*").alias("n_prices"), _quantile_sketch(PRICE).alias("bands")
    )
    return sketches.select(
        INFORMATION, YEAR, "n_prices", *_quantile_columns("bands", percentiles)
    )


def indicator_profile(
    wide: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Profile each indicator and year: exact count, min and max, plus approximate distinct areas and quantiles.

    All year columns are aggregated in one pass, and only the small result is unpivoted.
    """

    def profile_column(column: str) -> Column:
        reporting_area = F.when(F.col(column).isNotNull(), F.col("_area_hash"))
        return F.struct(
            F.count(column).alias("n_cells"),
            F.min(column).alias("min_value"),
            F.max(column).alias("max_value"),
            F.hll_sketch_estimate(F.hll_sketch_agg(reporting_area, SKETCH_BITS)).alias(
                "approx_areas"
            ),
            _quantile_sketch(column).alias("bands"),
        ).alias(column)

    hashed = wide.withColumn("_area_hash", F.xxhash64(AREA))
    profiles = hashed.groupBy(INFORMATION).agg(
        *map(profile_column, year_columns(wide).values())
    )
    yearly_profiles = (
        unpivot_years(profiles)
        .select(INFORMATION, YEAR, "value.*")
        .filter(F.col("n_cells") > 0)
    )
    return yearly_profiles.select("*", *_quantile_columns("bands", percentiles)).drop(
        "bands"
    )


def indicator_correlations(history: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Correlate each indicator with the price level and with next year's growth, per dwelling type.

    Only positive prices are used, both for the level and for each year of a growth rate.
    """
    labelled = label_next_year(history.filter(F.col(PRICE) > 0))
    with_growth = labelled.withColumn("_growth", F.col(RESPONSE) / F.col(PRICE) - 1)
    unpivoted = with_growth.unpivot(
        [INFORMATION, PRICE, "_growth"],
        list(map(quoted, indicators)),
        "indicator",
        "value",
    )
    return unpivoted.groupBy(INFORMATION, "indicator").agg(
        F.count("value").alias("n_level"),
        correlation("value", PRICE).alias("level_corr"),
        F.regr_count("value", "_growth").alias("n_growth"),
        correlation("value", "_growth").alias("growth_corr"),
    )
