"""Population density and data quality checks for the population table.

In that table, ``county`` is the place name and ``area`` is its land area in square kilometres.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.area_keys import area_code
from hearthcast.operators.skew import salted_lookup_join
from hearthcast.schema import AREA, PANEL_KEY, PRICE, YEAR

LAND_AREA = "area"
RATIO = "population_area_ratio"

# The source rounds densities to two decimals; time values are stored with much higher precision.
RATIO_TOLERANCE = 0.01
CLOCK_TOLERANCE = 0.001


def density() -> Column:
    """Return the population per square kilometre, or null if the land area is null or zero."""
    return F.try_divide("population", LAND_AREA)


def recompute_density(population: DataFrame) -> DataFrame:
    """Replace the stored ratio, which is often corrupt, with the computed density."""
    return population.withColumn(RATIO, density())


def _as_spreadsheet_time(value: Column) -> Column:
    """Reproduce a spreadsheet misparsing a decimal as a time (7.75 as 7 hours 75 minutes), expressed in days."""
    # floor() returns a bigint, which cannot hold every double.
    hours = value - F.pmod(value, F.lit(1.0))
    return (60 * hours + 100 * (value - hours)) / 1440


def audit_ratios(population: DataFrame) -> DataFrame:
    """Validate each stored ratio against the computed density, flagging ratios or land areas misparsed as times."""
    stored, computed = F.col(RATIO), density()
    implied_land_area = F.try_divide("population", RATIO)
    verdict = (
        F.when(stored.isNull() | computed.isNull(), "unknown")
        .when(F.abs(stored - computed) <= RATIO_TOLERANCE, "ok")
        .when(
            F.abs(stored - _as_spreadsheet_time(computed)) <= CLOCK_TOLERANCE,
            "ratio_corrupt",
        )
        .when(
            F.abs(F.col(LAND_AREA) - _as_spreadsheet_time(implied_land_area))
            <= CLOCK_TOLERANCE,
            "area_corrupt",
        )
        .otherwise("other")
    )
    return population.select(
        YEAR,
        "county",
        stored.alias("stored_ratio"),
        computed.alias("density"),
        verdict.alias("verdict"),
    )


def reconcile_totals(population: DataFrame) -> DataFrame:
    """Reconcile reported yearly totals with the sum over municipalities, whose names start with a code and a space."""
    is_municipality = F.col("municipal")
    population_col = F.col("population")
    flagged = population.distinct().withColumn(
        "municipal", F.col("county").rlike(r"\A[0-9]+ ")
    )
    totals = flagged.groupBy(YEAR).agg(
        F.count_if(is_municipality).alias("n_counties"),
        F.count_if(is_municipality & population_col.isNull()).alias("n_missing"),
        F.sum(F.when(is_municipality, population_col)).alias("counted"),
        F.sum(F.when(~is_municipality, population_col)).alias("stated"),
    )
    return totals.withColumn("difference", F.col("stated") - F.col("counted"))


def join_density(prices: DataFrame, population: DataFrame) -> DataFrame:
    """Left-join population, land area and density to the deduplicated prices on area code and year."""
    valid_population = population.filter(
        F.col("population").isNotNull() & (F.col(LAND_AREA) > 0)
    ).distinct()
    totals = (
        valid_population.groupBy(area_code("county").alias("code"), YEAR)
        .agg(
            F.sum("population").alias("population"), F.sum(LAND_AREA).alias("land_area")
        )
        .withColumn("density", F.col("population") / F.col("land_area"))
    )
    # All areas without a code share a null join key, which is salted like any other hot key.
    keyed_prices = prices.select(*PANEL_KEY, PRICE, area_code(AREA).alias("code"))
    joined = salted_lookup_join(
        keyed_prices.distinct(), totals, ["code", YEAR], "left", probe=keyed_prices
    )
    return joined.select(*PANEL_KEY, PRICE, "population", "land_area", "density")
