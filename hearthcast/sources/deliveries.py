"""Line-level validation of raw data deliveries.

A delivery is a table of ``file_name``, ``line_no`` and ``line``. Each file is semicolon-delimited
and has its own header in line 1, so column order and years may differ between files. The
``check_*`` functions return every non-empty data line with its typed values and a rejection
``reason``, which is null if the line is accepted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.fields import (
    is_numeric_or_missing,
    is_year,
    matches,
    split_fields,
    parse_numeric,
)
from hearthcast.operators.ordering import number_sorted_runs
from hearthcast.operators.population import LAND_AREA, RATIO, recompute_density
from hearthcast.operators.skew import broadcast_or_salted_join
from hearthcast.schema import AREA, INFORMATION, PANEL_KEY, MEASURES, PRICE, SALES, YEAR
from hearthcast.storage import materialize

LINEAGE_COLUMNS = ("file_name", "line_no")

# Estimated size of a file's layout row, excluding its file name and years.
_BYTES_PER_HEADER = 96


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a delivery. Line numbers stay correct when a large file is split across tasks."""
    text_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _offset",
        "value AS line",
    )
    return number_sorted_runs(
        text_df, ["file_name", "_offset"], "line_no", start=1, within="file_name"
    ).select(*LINEAGE_COLUMNS, "line")


def _strip_carriage_return() -> Column:
    line = F.col("line")
    return F.when(
        line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)
    ).otherwise(line)


def _parse_headers(lines: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the ``header`` of each file whose first line contains every required column exactly once."""
    column_names = split_fields(
        F.regexp_replace(_strip_carriage_return(), "\\A\ufeff", "")
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", column_names.alias("header")
    )
    matched_columns = F.filter("header", lambda name: name.isin(*required_columns))
    return headers.filter(
        F.sort_array(matched_columns) == F.lit(sorted(required_columns))
    )


def _parse_records(
    lines: DataFrame, headers: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Split data lines into ``fields``, adding the required columns as strings and the header's ``width``."""
    positions = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in required_columns]
    )
    layouts = materialize(
        headers.withColumns({"width": F.size("header"), "places": positions}).drop(
            "header"
        )
    )
    layout_bytes = F.octet_length("file_name") + 4 * F.col("width") + _BYTES_PER_HEADER

    data_lines = lines.filter((F.col("line_no") != 1) & ~F.col("line").isin("", "\r"))
    # Unless there are very many files, the layouts are broadcast and the lines are never shuffled.
    records = broadcast_or_salted_join(
        data_lines,
        layouts,
        ["file_name"],
        layouts.agg(F.sum(layout_bytes)).first()[0] or 0,
    )
    required_fields = {
        name: F.get("fields", F.col("places")[index])
        for index, name in enumerate(required_columns)
    }
    return records.withColumn(
        "fields", split_fields(_strip_carriage_return())
    ).withColumns(required_fields)


def _rejection_reason(rejection_rules: Mapping[str, Column]) -> Column:
    """Return a line's first failed check: file header, field count, then the given rules in order."""
    has_expected_width = F.equal_null(F.array_size("fields"), "width")
    reason = F.when(F.col("width").isNull(), "bad_header").when(
        ~has_expected_width, "bad_shape"
    )
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    return reason.alias("reason")


def _is_series_key_missing() -> Column:
    return (F.col(AREA) == "") | (F.col(INFORMATION) == "")


def check_prices(lines: DataFrame) -> DataFrame:
    """Validate price files. Columns other than the five panel columns are ignored."""
    required_columns = (*PANEL_KEY, *MEASURES)
    rejection_rules = {
        "missing_key": _is_series_key_missing(),
        "bad_year": ~is_year(F.col(YEAR)),
        "bad_number": ~(
            is_numeric_or_missing(F.col(PRICE)) & is_numeric_or_missing(F.col(SALES))
        ),
    }
    typed_columns = [
        F.col(YEAR).try_cast("int").alias(YEAR),
        *[parse_numeric(F.col(name)).alias(name) for name in MEASURES],
    ]
    records = _parse_records(
        lines, _parse_headers(lines, required_columns), required_columns
    )
    return records.select(
        *LINEAGE_COLUMNS,
        "line",
        _rejection_reason(rejection_rules),
        AREA,
        INFORMATION,
        *typed_columns,
    )


def check_indicators(lines: DataFrame) -> DataFrame:
    """Validate wide-format statistics files, whose non-key columns must be distinct four-digit years.

    Each line's values are returned as ``cells``, an array of ``year`` and ``value`` structs that omits missing values.
    """
    required_columns = (INFORMATION, AREA)
    years = F.array_distinct(F.filter("header", is_year))
    headers = _parse_headers(lines, required_columns).filter(
        F.size(years) == F.size("header") - len(required_columns)
    )
    headers = headers.withColumn(
        "years", F.transform("header", lambda name: name.try_cast("int"))
    )

    year_fields = F.filter(
        F.arrays_zip("years", "fields"), lambda cell: cell["years"].isNotNull()
    )
    records = _parse_records(lines, headers, required_columns).withColumn(
        "dated", year_fields
    )
    rejection_rules = {
        "missing_key": _is_series_key_missing(),
        "bad_number": ~F.forall(
            "dated", lambda cell: is_numeric_or_missing(cell["fields"])
        ),
    }
    cells = F.transform(
        "dated",
        lambda cell: F.struct(
            cell["years"].alias(YEAR), parse_numeric(cell["fields"]).alias("value")
        ),
    )
    non_null_cells = F.filter(cells, lambda cell: cell["value"].isNotNull())
    return records.select(
        *LINEAGE_COLUMNS,
        "line",
        _rejection_reason(rejection_rules),
        INFORMATION,
        AREA,
        non_null_cells.alias("cells"),
    )


def check_population(lines: DataFrame) -> DataFrame:
    """Validate population files and recompute the density, ignoring the stored ratio.

    Two land area formatting errors are repaired and flagged: a decimal comma (``31,25``), and the
    seconds that a spreadsheet appends when it interprets the number as a time (``31.25.00``).
    """
    required_columns = (YEAR, "county", LAND_AREA, "population")
    raw_land_area = F.col(LAND_AREA)
    land_area = (
        F.when(matches(raw_land_area, r"(?:[0-9]++(?:\.[0-9]++)?)?"), raw_land_area)
        .when(
            matches(raw_land_area, "[0-9]++,[0-9]++"),
            F.translate(raw_land_area, ",", "."),
        )
        .when(
            matches(raw_land_area, r"[0-9]++\.[0-9]{2}\.00"),
            F.substring_index(raw_land_area, ".", 2),
        )
    )
    rejection_rules = {
        "missing_key": F.col("county") == "",
        "bad_year": ~is_year(F.col(YEAR)),
        "bad_number": F.col("readable").isNull()
        | ~matches(F.col("population"), "[0-9]{0,18}"),
    }
    records = _parse_records(
        lines, _parse_headers(lines, required_columns), required_columns
    ).withColumn("readable", land_area)
    typed_df = records.select(
        *LINEAGE_COLUMNS,
        "line",
        _rejection_reason(rejection_rules),
        F.col(YEAR).try_cast("int").alias(YEAR),
        "county",
        F.col("readable").try_cast("double").alias(LAND_AREA),
        F.col("population").try_cast("bigint").alias("population"),
        F.lit(None).alias(RATIO),
        (F.col("readable") != raw_land_area).alias("repaired"),
    )
    return recompute_density(typed_df)


def accepted(checked_df: DataFrame) -> DataFrame:
    """Return the accepted lines as typed rows. Statistics lines are exploded into one row per cell."""
    valid_df = checked_df.filter(F.col("reason").isNull()).drop("line", "reason")
    return (
        valid_df.select("*", F.inline("cells")).drop("cells")
        if "cells" in valid_df.columns
        else valid_df
    )


def get_rejected_lines(checked_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number and rejection reason."""
    return checked_df.filter(F.col("reason").isNotNull()).select(
        *LINEAGE_COLUMNS, "line", "reason"
    )
