"""Raw file ingestion, and import and export of tables as delimited text."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.jobs.quality import ingest
from hearthcast.operators.population import recompute_density
from hearthcast.sources import deliveries, text_files
from hearthcast.sources.tables import read_table
from hearthcast.storage import resolve_output_folder


def scan_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw price files into a typed table, quarantining invalid lines."""
    validated = deliveries.check_prices(read_table(spark, data_dir, "price_lines"))
    return ingest(validated, resolve_output_folder(spark, output, "prices")).accepted


def price_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw price files and return the quarantined lines with rejection reasons, for the supplier to fix."""
    validated = deliveries.check_prices(read_table(spark, data_dir, "price_lines"))
    return ingest(validated, resolve_output_folder(spark, output, "prices")).quarantine


def scan_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw statistics files as typed yearly values. The year columns may vary by file."""
    validated = deliveries.check_indicators(
        read_table(spark, data_dir, "indicator_lines")
    )
    return ingest(
        validated, resolve_output_folder(spark, output, "indicators")
    ).accepted


def scan_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw population files, repairing land areas and computing the density."""
    validated = deliveries.check_population(
        read_table(spark, data_dir, "population_lines")
    )
    return ingest(
        validated, resolve_output_folder(spark, output, "population")
    ).accepted


def scan_family(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the family statistics as semicolon-delimited text and read them back."""
    folder = resolve_output_folder(spark, output, "family-register")
    text_files.write_statistics(read_table(spark, data_dir, "family_stats"), folder)
    return text_files.read_statistics(spark, folder, multi_line=True)


def population_density(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the population table as semicolon-delimited text, read it back and recompute the density."""
    folder = resolve_output_folder(spark, output, "population")
    text_files.write_text(read_table(spark, data_dir, "area_population"), folder)
    return recompute_density(text_files.read_population(spark, folder, multi_line=True))


def export_explorer_panel(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the explorer panel as a prediction file with an unnamed index column, and return its path."""
    text_files.write_indexed_predictions(
        read_table(spark, data_dir, "explorer_panel"), folder, "row_index"
    )
    return folder


def scan_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the explorer panel as an indexed prediction file and read it back without the index."""
    path = export_explorer_panel(
        spark, data_dir, resolve_output_folder(spark, output, "prediction")
    )
    return text_files.read_predictions(spark, path, multi_line=True)


def sink_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the explorer panel as sorted text, and return its rows numbered in write order."""
    folder = resolve_output_folder(spark, output, "prediction")
    text_files.write_predictions(
        read_table(spark, data_dir, "explorer_panel").drop("row_index"), folder
    )
    return text_files.read_numbered_predictions(spark, folder, multi_line=True)
