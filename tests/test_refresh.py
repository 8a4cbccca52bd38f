"""Test forecast refresh and saved-model scoring on synthetic prices that rise by exactly 40 a year."""

from datetime import UTC, datetime

import pytest

from hearthcast import storage
from hearthcast.jobs import scoring
from hearthcast.plans import features, models
from hearthcast.schema import INDICATORS, PANEL_KEY, SchemaError
from hearthcast.storage import read_latest_snapshot
from tests.odd_tables import files_to_line_rows
from tests.support import FLATS, assert_rows, find_leftover_shuffle_files, write_tables

HEADER = "area;information;year;price_per_square_meter;observations"
PRICE_LEVELS = {"a": 1000, "b": 2000, "c": 3000}
AREAS = [*PRICE_LEVELS, "thin", "new", "late"]


def make_revision(revision_id: int, area: str, year: int, price: float | None) -> tuple:
    return (
        revision_id,
        datetime(2017, 1, revision_id, tzinfo=UTC),
        area,
        FLATS,
        year,
        price,
        5.0,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    prices = [
        (area, FLATS, 2008 + offset, base_price + 40.0 * offset, 5.0)
        for area, base_price in PRICE_LEVELS.items()
        for offset in range(9)
    ]
    late_revisions = [
        make_revision(year - 2000, "late", year, 700.0) for year in (2012, 2014, 2016)
    ]
    price_files = {
        "1.csv": [
            HEADER,
            f"new;{FLATS};2012;1;5",
            f"new;{FLATS};2015;2;5",
            f"new;{FLATS};2016;3;5",
            "a cut line",
        ],
        "2.csv": [HEADER, f"new;{FLATS};2015;4;5", f"new;{FLATS};2015;540;"],
    }
    return write_tables(
        tmp_path_factory.mktemp("rising"),
        housing_prices=prices
        + [("thin", FLATS, year, 500.0, None) for year in (2014, 2015, 2016)],
        area_indicators=[
            (name, area, *[1.0] * 9) for name in INDICATORS for area in AREAS
        ]
        * 2,
        price_lines=files_to_line_rows(price_files),
        indicator_lines=files_to_line_rows(
            {"1.csv": ["information;area;2016;2017", "jobs;a;7;8", "jobs;a;9;"]}
        ),
        price_revisions=[
            make_revision(1, "thin", 2014, None),
            make_revision(2, "new", 2016, 580.0),
            *late_revisions,
        ],
    )


def test_saved_models_score_revised_and_published_panels_consistently(
    spark, data_dir, tmp_path, monkeypatch
):
    scored_df = models.saved_model_scoring(spark, data_dir, str(tmp_path))
    expected = [
        (area, 2008 + offset, base_price + 40.0 * (offset + 1))
        for area, base_price in PRICE_LEVELS.items()
        for offset in (7, 8)
    ]
    assert_rows(
        scored_df.filter("known_area").select("area", "year", "linear_prediction"),
        expected,
    )
    range_checks = [
        f"{name}_prediction BETWEEN 1040 AND 3280" for name in ("forest", "adaboost")
    ]
    assert_rows(
        scored_df.filter("NOT known_area").selectExpr("area", *range_checks),
        [("late", True, True)],
    )

    monkeypatch.delattr(scoring, "fit_models")
    model_dir = str(max(tmp_path.glob("models/*")))
    features_df = features.load_training_table(spark, data_dir).latest()
    baseline_df = scoring.score_rows(features_df, model_dir, f"{tmp_path}/before")
    assert_rows(
        baseline_df.filter("known_area"), scored_df.filter("known_area AND year = 2016")
    )
    assert_rows(
        baseline_df.filter("NOT known_area").drop(*PANEL_KEY),
        [("score", None, False, None, None, None)],
    )
    with pytest.raises(SchemaError, match="jobs"):
        scoring.score_rows(features_df.drop("jobs"), model_dir, f"{tmp_path}/refused")


def test_scoring_retains_only_intermediate_data_needed_downstream(
    spark, data_dir, tmp_path, monkeypatch
):
    def count_years_per_scratch_table(*_) -> list[int]:
        tables = [
            spark.read.parquet(str(path))
            for path in tmp_path.glob("shared/hearthcast/scratch-*/rows")
        ]
        return sorted(len({row.year for row in table.collect()}) for table in tables)

    fit_year_counts = []
    monkeypatch.setattr(storage, "shared_root", lambda _: str(tmp_path / "shared"))
    monkeypatch.setattr(
        models,
        "save_models",
        lambda *_: fit_year_counts.extend(count_years_per_scratch_table()),
    )
    monkeypatch.setattr(models, "run_scoring", count_years_per_scratch_table)
    score_year_counts, leftover_files = find_leftover_shuffle_files(
        spark, lambda: models.saved_model_scoring(spark, data_dir, str(tmp_path))
    )
    assert (fit_year_counts, score_year_counts, leftover_files) == ([2, 9], [2], [])
