"""Tests for reading and publishing files. All file contents, including malformed ones, are synthetic."""

import csv
import io
import math
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthcast.functions.fields import split_fields
from hearthcast.jobs.quality import ingest, validate_panel
from hearthcast.operators import skew
from hearthcast.plans import explorer
from hearthcast.schema import PRICE_COLUMNS
from hearthcast.sources import deliveries
from hearthcast.sources.tables import TABLE_SCHEMAS
from tests.odd_tables import (
    INDICATOR_FILES,
    POPULATION_FILES,
    PRICE_FILES,
    files_to_line_rows,
)
from tests.support import FLATS, assert_rows, create_df, collect_rows

HEADER = "area;information;year;price_per_square_meter;observations"

# All strings of up to three characters drawn from those a parser might mishandle.
SPECIAL_CHARACTERS = "a;,\"'\\ #\0\t\r\n\u00e4\u2028\ufeff\U0001f3e0"
EDGE_CASE_TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product(SPECIAL_CHARACTERS, repeat=length)
]
EDGE_CASE_PAIRS = list(zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS)))


@pytest.fixture
def file_with(tmp_path):
    def write_file(content: str, name: str = "input.csv") -> str:
        (tmp_path / name).write_bytes(content.encode())
        return str(tmp_path / name)

    return write_file


@pytest.fixture(params=["whole", "split"])
def any_file_size(request, configure):
    if request.param == "split":
        configure({"spark.sql.files.maxPartitionBytes": "100"})


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_split_fields_parses_csv_writer_output(spark, quoting):
    def to_csv_line(fields: tuple[str, ...]) -> str:
        csv.writer(buffer := io.StringIO(), delimiter=";", quoting=quoting).writerow(
            fields
        )
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = create_df(
        spark,
        enumerate(map(to_csv_line, EDGE_CASE_PAIRS)),
        {"number": "int", "line": "string"},
    )
    assert_rows(
        lines_df.select("number", split_fields(F.col("line"))),
        enumerate(EDGE_CASE_PAIRS),
    )


def test_split_fields_parses_very_long_line(spark):
    lines_df = create_df(
        spark, [('"' + 'x""' * 100_000 + '";' + ";" * 100_000,)], {"line": "string"}
    )
    assert collect_rows(lines_df.select(split_fields(F.col("line")))) == [
        (['x"' * 100_000, *[""] * 100_001],)
    ]


@pytest.mark.parametrize("query", [explorer.series_store, explorer.series_store_compat])
def test_series_store_is_globally_sorted_and_overwrites_existing_output(
    spark, odd, tmp_path, as_if_large, query
):
    spark.range(1).write.parquet(f"{tmp_path}/store")
    store = query(spark, odd, f"{tmp_path}/store")

    files = sorted(tmp_path.glob("store/part-*"))
    keys = [row[:3] for file in files for row in collect_rows(pq.read_table(file))]
    assert len(files) > 1 and keys == sorted(row[:3] for row in collect_rows(store))


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, file_with, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    files = {"a.csv": PRICE_FILES["plain"], "b.csv": POPULATION_FILES["plain"]}
    for name, lines in files.items():
        file_with("\n".join(lines) + "\n", name)

    lines = deliveries.read_lines(spark, str(tmp_path)).withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )

    assert_rows(lines, [row for row in files_to_line_rows(files) if row[0] in files])


def run_ingestion(spark, validator, files, output_dir) -> tuple[list, dict]:
    """Ingest files and return the accepted rows and the quarantined line numbers by file and reason."""
    tables = ingest(
        validator(
            create_df(spark, files_to_line_rows(files), TABLE_SCHEMAS["price_lines"])
        ),
        str(output_dir),
    )
    quarantined = {}
    for file_name, line_number, _, reason in sorted(collect_rows(tables.quarantine)):
        quarantined.setdefault((file_name, reason), []).append(line_number)
    return sorted(collect_rows(tables.accepted)), quarantined


@pytest.mark.parametrize(
    "broadcast_bytes", [0, skew.BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_price_lines_are_accepted_or_quarantined_by_first_failed_check(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    accepted, quarantined = run_ingestion(
        spark, deliveries.check_prices, PRICE_FILES, tmp_path
    )
    assert accepted == [
        ("plain", 2, "a", "flats", 2010, 1.5, 2.0),
        ("plain", 3, "a", "flats", 2010, 1.5, 2.0),
        ("plain", 4, 'x;"y"', "flats", 2011, -3.0, None),
        ("plain", 5, " a ", "flats", 999, None, None),
        ("reordered", 2, "b", "houses", 2012, 5.25, 4.0),
    ]
    assert quarantined == {
        ("column_missing", "bad_header"): [2],
        ("column_twice", "bad_header"): [2],
        ("headless", "bad_header"): [2],
        ("plain", "bad_shape"): [8, 10, 11, 12, 13, 14],
        ("plain", "missing_key"): [15, 16],
        ("plain", "bad_year"): [9, 17, 18],
        ("plain", "bad_number"): [19, 20, 21, 22, 23],
    }


def test_indicator_files_support_arbitrary_year_columns(spark, tmp_path):
    accepted, quarantined = run_ingestion(
        spark, deliveries.check_indicators, INDICATOR_FILES, tmp_path
    )
    assert [row[2:] for row in accepted] == [
        ("jobs", "a", 2008, 1.0),
        ("jobs", "a", 2009, -2.5),
        ("jobs", "2008", 2009, 0.0),
        ("births", "a;b", 2016, 2.0),
        ("births", "a;b", 2017, 1.0),
    ]
    assert quarantined == {
        **{
            (name, "bad_header"): [2]
            for name in ("headless", "not_a_year", "year_twice")
        },
        ("plain", "bad_number"): [4],
        ("plain", "missing_key"): [5],
        ("plain", "bad_shape"): [6],
    }


def test_land_areas_are_repaired_and_flagged(spark, tmp_path):
    accepted, quarantined = run_ingestion(
        spark, deliveries.check_population, POPULATION_FILES, tmp_path
    )
    assert [row[3:] for row in accepted] == [
        ("1 A", 10.0, 50, 5.0, False),
        ("2 B", 2.5, 50, 20.0, True),
        ("3 C", 31.25, 125, 4.0, True),
        ("4 D", 0.0, 50, None, False),
        ("5 E", None, None, None, False),
    ]
    assert quarantined["plain", "bad_number"] == [7, 8, 9, 10]


def test_validation_counts_violations_per_rule(spark, tmp_path):
    rows = [
        ("a", FLATS, 2010, 1.0, 1.0),
        ("a", FLATS, 2010, 2.0, 1.0),
        ("a", FLATS, 2012, 0.0, None),
        ("b", "tents", 2016, None, None),
        ("b", "tents", 2017, 1.0, 1.0),
    ]
    counts = validate_panel(
        create_df(spark, rows, PRICE_COLUMNS), f"{tmp_path}/breaches"
    ).counts
    violated_once = [
        "ends_early",
        "nonpositive_price",
        "price_without_sales",
        "repeated_row",
        "year_gap",
        "year_out_of_range",
    ]
    assert counts == {"unknown_type": 2, **dict.fromkeys(violated_once, 1)}
