"""Fit models by name and evaluate them on held-out years."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.metrics import r2, regression_scores, rmse
from hearthcast.models.binning import binned_rows
from hearthcast.models.boosting import fit_boosting
from hearthcast.models.ensemble import TreeEnsemble
from hearthcast.models.forest import fit_forest
from hearthcast.models.linear import LeastSquares, LinearModel, fit_linear
from hearthcast.operators.skew import copies, expand_duplicates
from hearthcast.operators.training import TrainingTable
from hearthcast.schema import PREDICTION, PRICE, RESPONSE, SERIES_KEY, YEAR
from hearthcast.session import run_concurrently

Model = LinearModel | TreeEnsemble

LINEAR = "linear"
FOREST = "random_forest"
BOOSTING = "adaboost"
MODEL_NAMES = (LINEAR, FOREST, BOOSTING)

_TREE_LEARNERS = {FOREST: fit_forest, BOOSTING: lambda rows: fit_boosting(rows).model}


def fit_models(
    examples: DataFrame, features: Sequence[str], names: Sequence[str] = MODEL_NAMES
) -> dict[str, Model]:
    """Fit the named models concurrently on the same rows. The tree models share one binned dataset."""
    unknown = [name for name in names if name not in MODEL_NAMES]
    if unknown:
        raise ValueError(f"unknown models {unknown}; choose from {MODEL_NAMES}")
    spark = examples.sparkSession

    def fit_linear_model() -> dict[str, Model]:
        return {LINEAR: fit_linear(examples, features)} if LINEAR in names else {}

    def fit_tree_models() -> dict[str, Model]:
        requested = [name for name in _TREE_LEARNERS if name in names]
        if not requested:
            return {}
        with binned_rows(examples, features) as rows:
            return dict(
                zip(
                    requested,
                    run_concurrently(
                        spark,
                        *[partial(_TREE_LEARNERS[name], rows) for name in requested],
                    ),
                )
            )

    models = reduce(
        dict.__or__, run_concurrently(spark, fit_linear_model, fit_tree_models)
    )
    return {name: models[name] for name in names}


def fit_model(examples: DataFrame, features: Sequence[str], name: str) -> Model:
    """Fit one model by name."""
    return fit_models(examples, features, [name])[name]


def _count(rows: DataFrame) -> int:
    return rows.agg(F.sum(copies(rows))).first()[0] or 0


def score_models(models: Mapping[str, Model], table: TrainingTable) -> DataFrame:
    """Return one row per model with its RMSE and R2 on the test year."""
    n_train = F.lit(_count(table.train())).cast("bigint").alias("n_train")

    def score_model(name: str, model: Model) -> DataFrame:
        return expand_duplicates(model.predict(table.test())).agg(
            F.lit(name).alias("model"),
            n_train,
            F.count("*").alias("n_test"),
            *regression_scores(RESPONSE, PREDICTION),
        )

    return reduce(
        DataFrame.unionByName,
        [score_model(name, model) for name, model in models.items()],
    )


def compare_models(table: TrainingTable) -> DataFrame:
    """Fit all models on the training years and score them on the test year."""
    return score_models(fit_models(table.train(), table.features), table)


def refit_best(table: TrainingTable) -> tuple[str, Model, dict[str, float | None]]:
    """Select the model with the lowest test RMSE and refit it with the test year included.

    Returns its name, the refitted model and every model's RMSE. Ties go to the simpler model.
    """
    rmse_by_model = dict(compare_models(table).select("model", "rmse").collect())
    best_name = min(
        (name for name in MODEL_NAMES if rmse_by_model[name] is not None),
        key=rmse_by_model.get,
        default=LINEAR,
    )
    refit_df = table.examples().filter(F.col(YEAR) <= table.settings.test_year)
    return best_name, fit_model(refit_df, table.features, best_name), rmse_by_model


def get_largest_errors(predictions_df: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` predictions with the largest absolute residuals."""
    residuals_df = predictions_df.select(
        *SERIES_KEY,
        RESPONSE,
        PREDICTION,
        (F.col(RESPONSE) - F.col(PREDICTION)).alias("residual"),
    )
    return (
        residuals_df.filter(F.col("residual").isNotNull())
        .orderBy(F.abs("residual").desc(), *SERIES_KEY)
        .limit(n_rows)
    )


def backtest(table: TrainingTable, test_years: Sequence[int]) -> DataFrame:
    """For each test year, fit the linear model on earlier years and compare it with a no-change baseline."""
    examples = table.examples()
    least_squares = LeastSquares(
        examples.filter(F.col(YEAR) < max(test_years)), table.features
    )

    def score_year(year: int) -> DataFrame:
        predictions_df = least_squares.fit(before=year).predict(
            examples.filter(F.col(YEAR) == year)
        )
        n_train = F.lit(least_squares.n_rows(before=year)).cast("bigint")
        return expand_duplicates(predictions_df).agg(
            F.lit(year).alias("test_year"),
            n_train.alias("n_train"),
            F.count("*").alias("n_test"),
            rmse(RESPONSE, PREDICTION).alias("rmse"),
            r2(RESPONSE, PREDICTION).alias("r2"),
            F.when(n_train > 0, rmse(RESPONSE, PRICE)).alias("baseline_rmse"),
        )

    fold_scores = run_concurrently(
        examples.sparkSession, *[partial(score_year, year) for year in test_years]
    )
    return reduce(DataFrame.unionByName, fold_scores)


def search_forest_depth(table: TrainingTable, depths: Sequence[int]) -> DataFrame:
    """Validate each maximum depth on the year before the test year, keeping the test year held out.

    Only the deepest forest is trained; the shallower ones are obtained by pruning it.
    """
    validation_year = table.settings.test_year - 1
    with binned_rows(
        table.examples().filter(F.col(YEAR) < validation_year), table.features
    ) as rows:
        forest = fit_forest(rows, max_depth=max(depths))
    validation_df = forest.effects.attach(
        table.examples().filter(F.col(YEAR) == validation_year)
    )
    prediction_cols = {
        f"_depth_{depth}": forest.pruned(depth).formula() for depth in depths
    }
    predictions_df = expand_duplicates(validation_df.withColumns(prediction_cols))
    n_valid, *errors = predictions_df.agg(
        F.count("*"), *[rmse(RESPONSE, name) for name in prediction_cols]
    ).first()
    best = min(
        ((error, depth) for error, depth in zip(errors, depths) if error is not None),
        default=None,
    )
    return validation_df.sparkSession.createDataFrame(
        [
            (depth, rows.n_rows, n_valid, error, (error, depth) == best)
            for error, depth in zip(errors, depths)
        ],
        "max_depth int, n_train bigint, n_valid bigint, rmse double, is_best boolean",
    )
