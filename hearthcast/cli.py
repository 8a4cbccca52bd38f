"""Command-line interface with one subcommand per batch job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.jobs import explorer
from hearthcast.jobs.forecast import (
    last_known_year,
    publish_forecast,
    report_later_rows,
)
from hearthcast.jobs.quality import ingest
from hearthcast.jobs.scoring import save_models, score_rows
from hearthcast.models.selection import LINEAR, MODEL_NAMES
from hearthcast.operators.explorer import CHOICES
from hearthcast.operators.training import TrainingTable
from hearthcast.schema import AREA, BOTH_TYPES, FAMILY_MEASURES, INFORMATION, YEAR
from hearthcast.session import build_session
from hearthcast.settings import MIN_PRICES, ForecastSettings
from hearthcast.sources import deliveries, text_files

_DELIVERY_VALIDATORS = {
    "prices": deliveries.check_prices,
    "indicators": deliveries.check_indicators,
    "population": deliveries.check_population,
}


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, ForecastSettings]:
    """Read the prices and statistics and build the settings, inferring unspecified years from the data."""
    prices = text_files.read_prices(spark, args.prices, args.separator, args.multi_line)
    statistics = text_files.read_statistics(
        spark, args.statistics, args.separator, args.multi_line
    )
    score_year = (
        last_known_year(prices, statistics)
        if args.score_year is None
        else args.score_year
    )
    test_year = score_year - 1 if args.test_year is None else args.test_year
    indicators = tuple(args.indicators) if args.indicators else None
    return (
        prices,
        statistics,
        ForecastSettings(
            args.min_prices, test_year, score_year, indicators, args.compat
        ),
    )


def _build_training_table(
    spark: SparkSession, args: argparse.Namespace
) -> TrainingTable:
    prices, statistics, settings = _load_inputs(spark, args)
    report_later_rows(prices, statistics, settings.score_year)
    return TrainingTable.build(prices, statistics, settings)


def _publish_all_charts(
    predictions: DataFrame, output_path: str, forecast_year: int
) -> None:
    explorer.publish_charts(predictions, output_path, forecast_year)
    if set(FAMILY_MEASURES) <= set(predictions.columns):
        explorer.publish_family_chart(predictions, output_path)


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    prices, statistics, settings = _load_inputs(spark, args)
    publish_forecast(
        prices, statistics, args.output, settings, args.models
    ).scores.show(truncate=False)


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> None:
    save_models(_build_training_table(spark, args).stored(), args.output, args.models)


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{score_rows(_build_training_table(spark, args).latest(), args.saved, args.output).count()} rows scored"
    )


def _run_explorer(spark: SparkSession, args: argparse.Namespace) -> None:
    predictions = text_files.read_predictions(
        spark, args.predictions, multi_line=args.multi_line
    )
    forecast_year = (
        predictions.agg(F.max(YEAR)).first()[0]
        if args.forecast_year is None
        else args.forecast_year
    )
    explorer.publish_series_store(
        predictions, f"{args.output}/series", forecast_year, args.compat
    )
    _publish_all_charts(predictions, args.output, forecast_year)


def _run_release(spark: SparkSession, args: argparse.Namespace) -> None:
    prices, statistics, settings = _load_inputs(spark, args)
    explorer.publish_forecast_and_series(prices, statistics, args.output, settings)
    predictions = text_files.read_predictions(
        spark, f"{args.output}/prediction", multi_line=True
    )
    _publish_all_charts(predictions, args.output, settings.score_year + 1)


def _run_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.family:
        points = explorer.read_charts(
            spark, args.explorer, args.area, explorer.FAMILY_CHART
        )
        sort_keys = ["measure", YEAR]
    else:
        filtered_df = explorer.read_charts(spark, args.explorer, args.area).where(
            F.col("house_type") == args.house_type
        )
        points = filtered_df.drop("house_type")
        sort_keys = ["chart", INFORMATION, YEAR]
    points_pdf = points.drop(AREA).toArrow().to_pandas().sort_values(sort_keys)
    print(
        f"no data for {args.area}"
        if points_pdf.empty
        else points_pdf.to_string(index=False, na_rep="")
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    result = ingest(
        _DELIVERY_VALIDATORS[args.kind](deliveries.read_lines(spark, args.files)),
        args.output,
    )
    print(f"{result.accepted.count()} rows accepted")
    for reason, count in sorted(result.quarantine.groupBy("reason").count().collect()):
        print(f"{count} lines quarantined as {reason}")


def _build_parser() -> argparse.ArgumentParser:
    text_options = argparse.ArgumentParser(add_help=False)
    text_options.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted fields may span lines; files are not split",
    )

    input_options = argparse.ArgumentParser(add_help=False, parents=[text_options])
    input_options.add_argument(
        "--prices", required=True, help="the price panel, as delimited text"
    )
    input_options.add_argument(
        "--statistics",
        required=True,
        help="the indicators, as delimited text with a column per year",
    )
    input_options.add_argument(
        "--separator", default=text_files.SOURCE_SEPARATOR, help="default: %(default)s"
    )
    input_options.add_argument(
        "--min-prices",
        type=int,
        default=MIN_PRICES,
        help="per series; default: %(default)s",
    )
    input_options.add_argument(
        "--score-year",
        type=int,
        help="year to forecast from; default: the last in both files",
    )
    input_options.add_argument(
        "--test-year",
        type=int,
        help="held-out year; default: the one before the score year",
    )
    input_options.add_argument(
        "--indicators", nargs="+", metavar="NAME", help="default: all that have a value"
    )
    input_options.add_argument(
        "--compat", action="store_true", help="label and fill down the whole table"
    )

    parser = argparse.ArgumentParser(
        prog="hearthcast", description="Forecast yearly dwelling prices with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    command = subparsers.add_parser(
        "forecast", parents=[input_options], help="write the prediction file"
    )
    command.add_argument(
        "--output", required=True, help="folder of the prediction file"
    )
    command.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_NAMES,
        default=[LINEAR],
        help="all are scored; the first forecasts",
    )
    command.set_defaults(run=_run_forecast)

    command = subparsers.add_parser(
        "fit", parents=[input_options], help="fit models and save them"
    )
    command.add_argument("--output", required=True, help="a new folder")
    command.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_NAMES,
        default=MODEL_NAMES,
        help="default: all",
    )
    command.set_defaults(run=_run_fit)

    command = subparsers.add_parser(
        "score",
        parents=[input_options],
        help="forecast with saved models, without refitting",
    )
    command.add_argument(
        "--saved", required=True, help="output folder of the fit command"
    )
    command.add_argument("--output", required=True)
    command.set_defaults(run=_run_score)

    command = subparsers.add_parser(
        "explorer",
        parents=[text_options],
        help="prepare the explorer's data from a prediction file",
    )
    command.add_argument("--predictions", required=True)
    command.add_argument("--output", required=True)
    command.add_argument(
        "--forecast-year", type=int, help="default: the file's last year"
    )
    command.add_argument(
        "--compat",
        action="store_true",
        help="store series as a full grid with zeros for gaps",
    )
    command.set_defaults(run=_run_explorer)

    command = subparsers.add_parser(
        "release",
        parents=[input_options],
        help="forecast, then explorer; resumes after a stop",
    )
    command.add_argument("--output", required=True, help="folder of this release")
    command.set_defaults(run=_run_release)

    command = subparsers.add_parser("charts", help="print one area's chart points")
    command.add_argument(
        "--explorer",
        required=True,
        help="output folder of the explorer or release command",
    )
    command.add_argument("--area", required=True)
    command.add_argument("--house-type", choices=CHOICES, default=BOTH_TYPES)
    command.add_argument(
        "--family",
        action="store_true",
        help="the family chart instead of prices and sales",
    )
    command.set_defaults(run=_run_charts)

    command = subparsers.add_parser(
        "ingest", help="check raw files and quarantine their bad lines"
    )
    command.add_argument("kind", choices=_DELIVERY_VALIDATORS)
    command.add_argument("--files", required=True, help="a file, a folder or a pattern")
    command.add_argument("--output", required=True, help="a new folder")
    command.set_defaults(run=_run_ingest)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid arguments or inputs, exit with an error message instead of a traceback."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
