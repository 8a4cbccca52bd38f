"""Column names, keys and categorical values of the price panel.

A *series* is the yearly rows of one area and dwelling type. The sources overload two column names:
``information`` is the dwelling type in price tables but the indicator name in statistics
tables, and ``area`` is a location everywhere except the population table, where it is land area.
"""

AREA = "area"
INFORMATION = "information"
YEAR = "year"
PRICE = "price_per_square_meter"
SALES = "observations"

RESPONSE = "response"
PREDICTION = "prediction"
SPLIT = "split"
COMPLETE = "complete"

# Columns added during modelling. Indicator names must not collide with these.
RESERVED_NAMES = (RESPONSE, PREDICTION, SPLIT, COMPLETE)

SERIES_KEY = (AREA, INFORMATION)
PANEL_KEY = (AREA, INFORMATION, YEAR)
MEASURES = (PRICE, SALES)

# Dwelling types available in the explorer, and the option that selects all of them.
DWELLING_TYPES = ("block_of_flats", "single_family_houses")
BOTH_TYPES = "both"

# Area name under which national aggregates are published.
NATIONAL_AREA = "000_Finland"

# Measures in the family statistics table.
FAMILY_SIZE = "avg_size_of_family"
FAMILY_COUNT = "num_of_families"
FAMILY_MEASURES = (FAMILY_SIZE, FAMILY_COUNT)

# Regional indicators in the statistics table, sorted by name.
INDICATORS = (
    "avg_age",
    "avg_floor_area",
    "avg_rent",
    "avg_size_of_family",
    "births",
    "building_permits",
    "commuter_share",
    "deaths",
    "debt_per_household",
    "degree_share",
    "employment_rate",
    "enterprises",
    "holiday_homes",
    "jobs",
    "median_income",
    "moves_in",
    "moves_out",
    "net_migration_rate",
    "new_dwellings",
    "num_of_dwellings",
    "num_of_families",
    "num_of_households",
    "over_64_share",
    "pensioners",
    "rental_share",
    "students",
    "tax_rate",
    "under_15_share",
    "unemployment_rate",
    "urban_share",
    "vacancy_rate",
)

PRICE_COLUMNS = {
    AREA: "string",
    INFORMATION: "string",
    YEAR: "int",
    PRICE: "double",
    SALES: "double",
}

POPULATION_COLUMNS = {
    YEAR: "int",
    "county": "string",
    AREA: "double",
    "population": "bigint",
    "population_area_ratio": "double",
}


class SchemaError(ValueError):
    """Raised when an input lacks the columns or value types that a job requires."""
