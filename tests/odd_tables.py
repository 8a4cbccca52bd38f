"""A small dataset of edge-case rows. All names, values and malformed lines are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

from hearthcast.schema import FAMILY_MEASURES, INDICATORS
from tests.support import FLATS, HOUSES

EDGE_CASE_NAMES = [
    "",
    " padded ",
    "NA",
    "#first",
    'a "quoted"; name, too',
    '"',
    "back\\slash\\",
    "two\nlines",
    "return\r\nand\rreturn",
    "M\u00e4ki",
    "Ma\u0308ki",
    # The ligature sorts before the house emoji by code point, but after it by UTF-16 code unit.
    "\ufb01eld",
    "\U0001f3e0",
    FLATS,
]

AREA_NAME_VARIANTS = [
    "7_Seven",
    "007_Seven",
    "10_Ten",
    "10 Ten",
    "Ten",
    "11_Ten",
    "12_",
]
AREAS = [*EDGE_CASE_NAMES, *AREA_NAME_VARIANTS, *[f"2{i}_Plain" for i in range(12)]]
TYPES = [FLATS, HOUSES, "terraced_houses"]

PRICE_FILES = {
    "plain": [
        "area;information;year;price_per_square_meter;observations",
        "a;flats;2010;1.5;2",
        "a;flats;2010;1.5;2",
        '"x;""y""";flats;2011;-3;NA\r',
        " a ;flats;0999;NaN;",
        "",
        "\r",
        " ",
        "area;information;year;price_per_square_meter;observations",
        'a"b;flats;2010;1;1',
        '"a;flats;2010;1;1',
        '"a"b;flats;2010;1;1',
        "a;flats;2010;1",
        "a;flats;2010;1;1;",
        '"";flats;20x0;x;1',
        "a;;2010;1;1",
        "a;flats;2014*;x;1",
        "a;flats;\u0662\u0660\u0661\u0660;1;1",
        "a;flats;2010;1,5;1",
        "a;flats;2010;1e3;1",
        "a;flats;2010;.5;1",
        "a;flats;2010;1;nan",
        "a;flats;2010;1;1\r\r",
    ],
    "reordered": [
        '\ufeff"year";note;observations;area;note;price_per_square_meter;information\r',
        "2012;;4;b;x;5.25;houses",
    ],
    "column_missing": [
        "area;information;year;price_per_square_meter",
        "a;flats;2010;1",
        "",
    ],
    "column_twice": [
        "area;area;information;year;price_per_square_meter;observations",
        "a;a;flats;2010;1;1",
    ],
    "header_only": ["area;information;year;price_per_square_meter;observations"],
}

INDICATOR_FILES = {
    "plain": [
        "information;area;2008;2009",
        "jobs;a;1;-2.5",
        "jobs;a;NA;",
        "jobs;b;1;..",
        ";a;1;2",
        "jobs;a;1",
        "jobs;2008;;0",
    ],
    "reordered": ['\ufeff2017;"area";2016;information\r', '1;"a;b";2;births\r'],
    "year_twice": ["information;area;2008;2008", "jobs;a;1;2"],
    "not_a_year": ["information;area;2008;total", "jobs;a;1;2"],
    "no_years": ["information;area", "jobs;a"],
}

POPULATION_FILES = {
    "plain": [
        "year;county;area;population;population_area_ratio",
        "2017;1 A;10;50;junk",
        "2017;2 B;2,5;50;",
        "2017;3 C;31.25.00;125;",
        "2017;4 D;0;50;",
        "2017;5 E;;;",
        "2017;6 F;31.2.00;1;",
        "2017;7 G;-1;1;",
        "2017;8 H;1;1234567890123456789;",
        "2017;9 I;NA;1;",
        "2017;;1;1;",
        "17;10 J;1;1;",
    ],
    "column_missing": ["year;county;area", "2017;1 A;10"],
}


def files_to_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert files to (file name, line number, line) rows, adding one file with no header."""
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return [*rows, ("headless", 2, "a;flats;2010;1;1")]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table.

    All but the raw line tables are shuffled and include nulls, NaNs, duplicates and one heavily duplicated row.
    """
    rng = random.Random(seed)
    start = datetime(2017, 1, 5, tzinfo=UTC)

    def maybe_missing(value: float, missing_rate: float = 0.15) -> float | None:
        return (
            rng.choice([None, math.nan])
            if rng.random() < missing_rate
            else float(value)
        )

    def random_measures(missing_rate: float = 0.15) -> tuple:
        price = (
            rng.choice([0, -1])
            if rng.random() < 0.03
            else rng.randrange(8000, 30000) / 8
        )
        return maybe_missing(price, missing_rate), maybe_missing(
            rng.randrange(0, 9), missing_rate
        )

    def generate_panel(years: range) -> list[tuple]:
        rows = []
        for area in AREAS:
            for dwelling_type in rng.sample(TYPES, rng.choice([1, 2, 3, 3])):
                missing_rate, end_year = rng.choice(
                    [0.1, 0.1, 0.1, 0.1, 0.7, 1]
                ), rng.choice([2012, 2016, 2016, 2016, 2017])
                rows += [
                    (area, dwelling_type, year, *random_measures(missing_rate))
                    for year in years
                    if year <= end_year and rng.random() < 0.9
                ]
        return rows

    def generate_statistics(names: tuple[str, ...]) -> list[tuple]:
        rows = []
        for area in [
            name for name in AREAS if name not in ("007_Seven", "10 Ten", "Ten")
        ] + ["Seven", "99_Unpriced"]:
            null_year_index = rng.randrange(30)
            for name in [*names, "unlisted"]:
                for _ in range(rng.choice([1, 1, 1, 3])):
                    values = [
                        maybe_missing(rng.randrange(-4, 400) / 4, 0.05 if i else 0.003)
                        for i in range(9)
                    ]
                    if null_year_index < len(values) and name != "unlisted":
                        values[null_year_index] = None
                    rows.append((name, area, *values))
        return rows

    def generate_population_row(year: int, county: str) -> tuple:
        land_area = maybe_missing(rng.choice([0, 0.34375, 12.5, 80, 80]))
        population = rng.choice([None, 0, 620, 620, 1000])
        return (
            year,
            county,
            land_area,
            population,
            maybe_missing(rng.choice([0, 0.34375, 7.75, 80])),
        )

    def random_timestamp() -> datetime:
        return start + timedelta(weeks=rng.randrange(6))

    def random_revision_key() -> tuple:
        return (
            rng.choice([*AREAS[:9], "new"]),
            rng.choice(TYPES),
            rng.randrange(2013, 2018),
        )

    counties = [
        "7 Seven",
        "10 Ten",
        "10 Ten East",
        "11_Ten",
        "ALL AREAS",
        "ALL AREAS",
        *EDGE_CASE_NAMES,
    ]
    explorer_rows = generate_panel(range(2011, 2018))
    type_choices = [FLATS, HOUSES, "both", "both", "Both", "terraced_houses", "", None]
    tables = {
        "housing_prices": generate_panel(range(2007, 2018)),
        "area_indicators": generate_statistics(INDICATORS),
        "family_stats": generate_statistics(FAMILY_MEASURES),
        "area_population": [
            generate_population_row(year, county)
            for year in (2014, 2015, 2016)
            for county in counties
        ],
        "explorer_panel": [
            (
                index,
                *row[:3],
                *random_measures(0.3),
                maybe_missing(rng.randrange(8, 14) / 4, 0.4),
                maybe_missing(rng.randrange(99), 0.4),
            )
            for index, row in enumerate(explorer_rows + explorer_rows[::9])
        ],
        "explorer_selections": [
            (
                i,
                random_timestamp(),
                rng.choice([*AREAS, None, "nowhere"]),
                rng.choice(type_choices),
            )
            for i in range(150)
        ],
        "price_revisions": [
            (i, random_timestamp(), *random_revision_key(), *random_measures(0.4))
            for i in range(300)
        ],
    }
    for rows in tables.values():
        rows += rows[::7] + rows[20:21] * 40
        rng.shuffle(rows)
    files_by_table = {
        "price_lines": PRICE_FILES,
        "indicator_lines": INDICATOR_FILES,
        "population_lines": POPULATION_FILES,
    }
    return tables | {
        name: files_to_line_rows(files) for name, files in files_by_table.items()
    }
