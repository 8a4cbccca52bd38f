"""End-to-end CLI tests, from source files to charts, using prices that rise by exactly 40 per year."""

from itertools import product
from pathlib import Path

import pytest

from hearthcast.cli import main
from hearthcast.jobs.explorer import read_areas, read_charts
from hearthcast.schema import NATIONAL_AREA
from hearthcast.storage import read_latest_snapshot
from tests.support import FLATS, HOUSES, assert_rows, get_physical_plan, read_text_rows

AREAS = [f"{i:03d}_Place" for i in range(20)]
YEARS = range(2010, 2021)


def price(area: str, dwelling_type: str, year: int) -> int:
    return (
        1000
        + 50 * AREAS.index(area)
        + 300 * (dwelling_type == HOUSES)
        + 40 * (year - YEARS[0])
    )


@pytest.fixture
def sources(spark, tmp_path: Path) -> list[str]:
    prices = [
        ["area", "information", "year", "price_per_square_meter", "observations"],
        *[[*key, price(*key), 5] for key in product(AREAS, (FLATS, HOUSES), YEARS)],
    ]
    statistics = [
        ["information", "area", *YEARS],
        *[
            ["Tax rate, % (est.)", area, *[i * year % 7 for year in YEARS]]
            for i, area in enumerate(AREAS)
        ],
    ]
    for name, rows in (("prices.csv", prices), ("statistics.csv", statistics)):
        (tmp_path / name).write_text("\n".join(";".join(map(str, row)) for row in rows))
    return [
        "--prices",
        f"{tmp_path}/prices.csv",
        "--statistics",
        f"{tmp_path}/statistics.csv",
    ]


def test_forecast_extrapolates_trend_from_default_or_explicit_score_year(
    sources, tmp_path, capsys, caplog
):
    for score_year, year_args in ((2020, []), (2018, ["--score-year", "2018"])):
        main(["forecast", *sources, *year_args, "--output", f"{tmp_path}/prediction"])

        assert ("80 price rows lie after the score year 2018" in caplog.text) == bool(
            year_args
        )
        rows = read_text_rows(tmp_path / "prediction")
        assert len(rows) == 2 * len(AREAS) * (score_year + 2 - YEARS[0])
        assert list(rows[0])[-1] == "Tax rate, % (est.)"
        for row in rows:
            year = int(row["year"])
            assert float(row["price_per_square_meter"]) == pytest.approx(
                price(row["area"], row["information"], year)
            )
            assert row["observations"] == ("" if year > score_year else "5.0")
        assert "linear" in capsys.readouterr().out


def test_release_supports_single_area_reads_with_partition_pruning(
    spark, sources, tmp_path, capsys
):
    release_dir = f"{tmp_path}/release"
    rebuilt_dir = f"{tmp_path}/again"
    main(["release", *sources, "--output", release_dir])
    main(
        [
            "explorer",
            "--predictions",
            f"{release_dir}/prediction",
            "--output",
            rebuilt_dir,
        ]
    )
    main(
        ["charts", "--explorer", release_dir, "--area", AREAS[3], "--house-type", FLATS]
    )

    assert f"2021 {price(AREAS[3], FLATS, 2021)}.0 True" in " ".join(
        capsys.readouterr().out.split()
    )
    assert_rows(
        read_areas(spark, release_dir),
        [(area, ordinal) for ordinal, area in enumerate([NATIONAL_AREA, *AREAS])],
    )
    assert_rows(
        spark.read.parquet(f"{rebuilt_dir}/series"),
        spark.read.parquet(f"{release_dir}/series"),
    )
    points_df = read_charts(spark, release_dir, AREAS[7])
    assert (
        points_df.count() * (len(AREAS) + 1)
        == read_latest_snapshot(spark, f"{release_dir}/charts").count()
    )
    assert (
        "bucket"
        in get_physical_plan(points_df).split("PartitionFilters: ")[1].split("]")[0]
    )

    main(
        [
            "charts",
            "--explorer",
            rebuilt_dir,
            "--area",
            NATIONAL_AREA,
            "--house-type",
            FLATS,
        ]
    )
    assert "2021 1915.0 True" in " ".join(capsys.readouterr().out.split())
    with pytest.raises(SystemExit):
        main(["release", *sources, "--score-year", "2018", "--output", release_dir])
    assert "choose a new folder" in capsys.readouterr().err


def test_score_uses_model_saved_by_fit(spark, sources, tmp_path):
    main(["fit", *sources, "--models", "linear", "--output", f"{tmp_path}/models"])
    main(
        [
            "score",
            *sources,
            "--saved",
            f"{tmp_path}/models",
            "--output",
            f"{tmp_path}/scored",
        ]
    )
    scored_df = read_latest_snapshot(spark, f"{tmp_path}/scored").select(
        "area", "information", "linear_prediction"
    )
    assert_rows(
        scored_df,
        [(*key, float(price(*key, 2021))) for key in product(AREAS, (FLATS, HOUSES))],
    )


def test_ingest_reports_accepted_and_quarantined_counts(sources, tmp_path, capsys):
    with (tmp_path / "prices.csv").open("a") as file:
        # Append a synthetic footnote.
        file.write("\nSource: none")
    main(
        [
            "ingest",
            "prices",
            "--files",
            f"{tmp_path}/prices.csv",
            "--output",
            f"{tmp_path}/loaded",
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        "440 rows accepted",
        "1 lines quarantined as bad_shape",
    ]


def test_swapped_input_files_exit_with_missing_columns_error(sources, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "forecast",
                "--prices",
                sources[3],
                "--statistics",
                sources[1],
                "--output",
                f"{tmp_path}/prediction",
            ]
        )
    assert exc_info.value.code == 1 and "lacks the columns" in capsys.readouterr().err
    assert not (tmp_path / "prediction").exists()
