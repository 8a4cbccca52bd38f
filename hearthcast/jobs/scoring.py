"""Save fitted models and use them for batch scoring in a later run."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.columns import nan_to_null, require_columns
from hearthcast.models.ensemble import TreeEnsemble
from hearthcast.models.linear import LinearModel
from hearthcast.models.selection import (
    BOOSTING,
    FOREST,
    LINEAR,
    MODEL_NAMES,
    Model,
    fit_models,
)
from hearthcast.operators.training import TrainingTable
from hearthcast.schema import AREA, PANEL_KEY, PREDICTION, RESPONSE, SPLIT
from hearthcast.session import run_concurrently
from hearthcast.storage import glob, new_snapshot_path, write_table

PREDICTION_COLUMNS = {
    LINEAR: "linear_prediction",
    FOREST: "forest_prediction",
    BOOSTING: "adaboost_prediction",
}


def save_models(
    table: TrainingTable, models_path: str, names: Sequence[str] = MODEL_NAMES
) -> None:
    """Fit the named models on the training years, and save each with its features and categories to a new directory."""
    spark = table.rows.sparkSession
    if glob(spark, f"{models_path}/*"):
        raise FileExistsError(f"{models_path} is not empty")
    models = fit_models(table.train(), table.features, names)
    run_concurrently(
        spark,
        *[
            partial(model.save, f"{models_path}/{name}")
            for name, model in models.items()
        ],
    )


def load_models(spark: SparkSession, models_path: str) -> dict[str, Model]:
    """Load the models written by ``save_models``, keyed by name."""
    names = [name for name in MODEL_NAMES if glob(spark, f"{models_path}/{name}")]
    if not names:
        raise FileNotFoundError(f"{models_path} holds no saved model")

    def load_model(name: str) -> Model:
        return (LinearModel if name == LINEAR else TreeEnsemble).load(
            spark, f"{models_path}/{name}"
        )

    return dict(
        zip(
            names,
            run_concurrently(spark, *[partial(load_model, name) for name in names]),
        )
    )


def score_rows(rows: DataFrame, models_path: str, output_path: str) -> DataFrame:
    """Score imputed panel rows with every saved model, without refitting, and write a new output snapshot.

    ``known_area`` indicates whether the row's area was seen in training. Raises SchemaError if a
    feature column is missing.
    """
    models = load_models(rows.sparkSession, models_path)
    for name, model in models.items():
        require_columns(
            rows.columns,
            (*PANEL_KEY, *model.features),
            f"the input of the {name} model",
        )

    known_areas = next(iter(models.values())).effects.areas.select(
        AREA, F.lit(True).alias("known_area")
    )
    scored_df = (
        nan_to_null(rows).join(known_areas, AREA, "left").fillna(False, ["known_area"])
    )
    for name, model in models.items():
        scored_df = model.predict(scored_df).withColumnRenamed(
            PREDICTION, PREDICTION_COLUMNS[name]
        )
    passthrough_columns = [name for name in (SPLIT, RESPONSE) if name in rows.columns]
    result = scored_df.select(
        *PANEL_KEY,
        *passthrough_columns,
        "known_area",
        *map(PREDICTION_COLUMNS.get, models),
    )
    return write_table(result, new_snapshot_path(output_path))


def run_scoring(
    spark: SparkSession, models_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Read a Parquet table and score it with ``score_rows``."""
    return score_rows(spark.read.parquet(input_path), models_path, output_path)
