"""Data quality checks that expose the forecast's implicit assumptions, dropped data and leaked values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.area_keys import area_code, extract_area_name
from hearthcast.operators import compat, series
from hearthcast.operators.reshape import unpivot_years, year_columns
from hearthcast.operators.skew import salted_lookup_join
from hearthcast.schema import (
    AREA,
    DWELLING_TYPES,
    INFORMATION,
    PANEL_KEY,
    PRICE,
    RESPONSE,
    SALES,
    SERIES_KEY,
    YEAR,
)
from hearthcast.settings import FIRST_YEAR, MIN_PRICES, SCORE_YEAR


def find_rule_violations(
    prices: DataFrame, first_year: int = FIRST_YEAR, last_year: int = SCORE_YEAR
) -> DataFrame:
    """Return one row per panel key and violated ``rule``. A null price alone is not a violation."""
    year = F.col(YEAR)
    next_year = series.lead_in_series(YEAR)
    row_rules = {
        "repeated_row": F.count("*") > 1,
        "nonpositive_price": F.bool_or(F.col(PRICE) <= 0),
        "price_without_sales": F.bool_or(
            F.col(PRICE).isNotNull() & (F.coalesce(SALES, F.lit(0)) <= 0)
        ),
    }
    key_rules = {
        "unknown_type": ~F.col(INFORMATION).isin(*DWELLING_TYPES),
        "year_out_of_range": ~year.between(first_year, last_year),
        "year_gap": next_year - 1 > year,
        "ends_early": next_year.isNull() & (year < last_year),
    }
    flags = (
        prices.groupBy(*PANEL_KEY)
        .agg(*[condition.alias(rule) for rule, condition in row_rules.items()])
        .withColumns(key_rules)
    )
    return (
        flags.unpivot(list(PANEL_KEY), [*row_rules, *key_rules], "rule", "broken")
        .filter("broken")
        .drop("broken")
    )


def _non_null_flags_by_year(wide_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Group a wide table and flag whether each group has a non-null value in each year column."""
    return wide_df.groupBy(*group_keys).agg(
        *[
            (F.count(column) > 0).alias(column)
            for column in year_columns(wide_df).values()
        ]
    )


def series_attrition(
    prices: DataFrame,
    statistics: DataFrame,
    indicators: Sequence[str],
    min_prices: int = MIN_PRICES,
    score_year: int = SCORE_YEAR,
) -> DataFrame:
    """Report each series' row counts before and after the indicator join, and whether and why it is dropped."""
    indicator_flags = _non_null_flags_by_year(
        statistics.filter(F.col(INFORMATION).isin(*indicators)), [AREA]
    )
    flag_by_year = F.create_map(
        *[
            item
            for year, name in year_columns(statistics).items()
            for item in (F.lit(year), name)
        ]
    )
    joined = series.deduplicate_rows(prices.select(*PANEL_KEY, PRICE), [AREA]).join(
        indicator_flags, AREA, "left"
    )

    joinable = F.col("joinable")
    counts = (
        joined.withColumn("joinable", flag_by_year[F.col(YEAR)])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(PRICE).alias("n_prices"),
            F.count_if(joinable).alias("n_joinable"),
            F.count_if(joinable & F.col(PRICE).isNotNull()).alias("n_joinable_prices"),
            F.count_if(joinable & (F.col(YEAR) == score_year)).alias("n_latest"),
        )
    )
    outcome = (
        F.when(F.col("n_prices") < min_prices, "sparse")
        .when(F.col("n_joinable") == 0, "no_indicators")
        .when(F.col("n_latest") == 0, f"no_{score_year}_row")
        .otherwise("kept")
    )
    return counts.withColumn("outcome", outcome).drop("n_latest")


def indicator_coverage(prices: DataFrame, statistics: DataFrame) -> DataFrame:
    """For each indicator and year, count the areas with an indicator value, with a price, and with both."""
    years = year_columns(statistics)
    year_flags = [
        F.bool_or(F.col(YEAR) == year).alias(f"priced_{year}") for year in years
    ]
    priced_areas = (
        prices.filter(F.col(PRICE).isNotNull()).groupBy(AREA).agg(*year_flags)
    )
    n_priced = priced_areas.agg(
        F.map_from_arrays(
            F.lit(list(years)), F.array(*[F.count_if(f"priced_{y}") for y in years])
        )
    )

    def count_coverage(year: int, flag_column: str) -> Column:
        is_covered = F.col(flag_column) & F.col(f"priced_{year}")
        return F.struct(
            F.count_if(flag_column).alias("n_reporting"),
            F.count_if(is_covered).alias("n_covered"),
        ).alias(flag_column)

    per_area = _non_null_flags_by_year(statistics, [INFORMATION, AREA]).join(
        priced_areas, AREA, "left"
    )
    per_indicator = per_area.groupBy(INFORMATION).agg(
        *[count_coverage(year, name) for year, name in years.items()]
    )
    yearly = unpivot_years(per_indicator).select(
        F.col(INFORMATION).alias("indicator"),
        YEAR,
        "value.n_reporting",
        F.element_at(n_priced.scalar(), F.col(YEAR)).alias("n_priced"),
        "value.n_covered",
    )
    return yearly.withColumn("coverage", F.try_divide("n_covered", "n_priced"))


def area_key_mismatches(prices: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return the area keys in ``prices`` with no exact match in ``statistics``, along with suggested matches.

    A candidate matches on area code, or on name if either key has no code. Known areas are
    pre-aggregated by match type and value, so the join never produces individual candidate pairs.
    """
    code = area_code(AREA)
    name = extract_area_name(AREA)
    has_code = code.isNotNull()
    lacks_code = code.isNull()

    def unpivot_match_keys(areas: DataFrame, **match_keys: Column) -> DataFrame:
        key_columns = [key.alias(match_type) for match_type, key in match_keys.items()]
        return areas.unpivot(AREA, key_columns, "route", "text").filter(
            F.col("text").isNotNull()
        )

    known_areas = statistics.select(AREA).distinct()
    lookup = (
        unpivot_match_keys(
            known_areas,
            same_code=code,
            uncoded_namesake=F.when(lacks_code, name),
            any_namesake=name,
        )
        .groupBy("route", "text")
        .agg(F.count("*").alias("n"), F.min(AREA).alias("least"))
    )
    unmatched = prices.select(AREA).distinct().join(known_areas, AREA, "left_anti")
    probe_keys = unpivot_match_keys(
        unmatched,
        same_code=code,
        uncoded_namesake=F.when(has_code, name),
        any_namesake=F.when(lacks_code, name),
    )
    return (
        salted_lookup_join(probe_keys, lookup, ["route", "text"], "left")
        .groupBy(AREA)
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_candidates"),
            F.min("least").alias("suggested_area"),
        )
    )


def find_leaks(prices: DataFrame, score_year: int = SCORE_YEAR) -> DataFrame:
    """Return the rows whose label or forward-filled price changes when series boundaries are ignored."""
    labelled = series.label_next_year(
        series.deduplicate_rows(prices.select(*PANEL_KEY, PRICE)), score_year
    )
    per_series = series.fill_forward(
        labelled.withColumn("filled_price", F.col(PRICE)), ["filled_price"]
    )
    comparison = compat.label_and_fill(
        per_series.withColumnRenamed(RESPONSE, "sound_response"), [PRICE], score_year
    )
    values_match = F.equal_null("sound_response", RESPONSE) & F.equal_null(
        "filled_price", PRICE
    )
    return comparison.filter(~values_match).select(
        *PANEL_KEY,
        F.col("sound_response").alias(RESPONSE),
        F.col(RESPONSE).alias("compat_response"),
        "filled_price",
        F.col(PRICE).alias("compat_price"),
    )
