"""Exact least squares with area and dwelling type fixed effects.

One-hot encoding would add a design matrix column for every area. By the Frisch-Waugh-Lovell
theorem the same slopes can be estimated from the variation *within* areas, which needs only a
few dozen columns regardless of the number of areas:

1. each task removes the area fixed effects from its rows;
2. each task reduces its rows to a small triangular QR factor, and the factors are merged;
3. the slopes are solved from the merged factor;
4. each area's effect is computed as its mean residual in a single aggregation.

QR is used instead of the normal equations because the indicators are nearly collinear.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.columns import double_literal, quoted
from hearthcast.models.effects import (
    AREA_EFFECT,
    TYPE_EFFECT,
    CategoryEffects,
    collect_coefficients,
    build_terms_table,
    type_effect,
)
from hearthcast.operators.skew import DUPLICATE_COUNT, collect_summary, copies
from hearthcast.schema import (
    AREA,
    INFORMATION,
    PREDICTION,
    PRICE,
    RESPONSE,
    SERIES_KEY,
    YEAR,
)
from hearthcast.storage import materialize, write_table

# Singular values up to this tolerance, after scaling by column norms, are discarded as rounding error.
RANK_TOLERANCE = 1e-11


def _dot(slopes: dict[str, float]) -> Column:
    products = [
        f"{double_literal(slope)} * {quoted(name)}" for name, slope in slopes.items()
    ]
    return F.expr(" + ".join(products) or "0D")


@dataclass(frozen=True)
class LinearModel:
    """A model of next year's price as intercept + slopes * features + area effect + dwelling type effect.

    Each set of effects sums to zero, so the default of 0 for an unseen area or type equals the
    mean effect. The intercept is None if the training set was empty.
    """

    intercept: float | None
    slopes: dict[str, float]
    effects: CategoryEffects

    @property
    def features(self) -> tuple[str, ...]:
        """The required numeric feature columns."""
        return tuple(self.slopes)

    def formula(self) -> Column:
        """Return the prediction expression for rows with effects attached; null if any feature is null."""
        return (
            F.lit(self.intercept).cast("double")
            + _dot(self.slopes)
            + F.col(AREA_EFFECT)
            + F.col(TYPE_EFFECT)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to panel rows."""
        return (
            self.effects.attach(df)
            .withColumn(PREDICTION, self.formula())
            .drop(AREA_EFFECT, TYPE_EFFECT)
        )

    def project(self, df: DataFrame, n_years: int) -> DataFrame:
        """Forecast ``n_years`` recursively from each predicted price, holding the other features constant.

        Only the year and price change between steps, so each step is computed as an offset from the first.
        """
        first_prediction = F.col(PREDICTION)
        year_slope = self.slopes.get(YEAR, 0.0)
        price_slope = self.slopes.get(PRICE, 0.0)
        prices = [first_prediction]
        for step in range(1, n_years):
            prices.append(
                first_prediction
                + year_slope * step
                + price_slope * (prices[-1] - F.col(PRICE))
            )
        predictions_df = self.predict(df).filter(first_prediction.isNotNull())
        steps_df = predictions_df.select(
            *SERIES_KEY,
            YEAR,
            F.posexplode(F.array(*prices)).alias("step", "forecast_price"),
        )
        return steps_df.select(
            *SERIES_KEY, (F.col(YEAR) + F.col("step") + 1).alias(YEAR), "forecast_price"
        )

    def explain(self, df: DataFrame, train_df: DataFrame) -> DataFrame:
        """Decompose each prediction into ``base_price`` (the mean response of ``train_df``) and feature contributions.

        The contribution of a ``feature`` is its term minus that term's mean over the training rows.
        Rows with a null prediction are dropped.
        """
        coefficients = self.slopes | {AREA_EFFECT: 1.0, TYPE_EFFECT: 1.0}
        weight = copies(train_df)
        mean_exprs = [
            F.sum(F.col(quoted(name)) * weight) / F.sum(weight)
            for name in (RESPONSE, *coefficients)
        ]
        base_price, *means = (
            mean or 0.0
            for mean in self.effects.attach(train_df).agg(*mean_exprs).first()
        )
        contributions = [
            slope * (F.col(quoted(name)) - mean)
            for (name, slope), mean in zip(coefficients.items(), means)
        ]
        contribution_map = F.map_from_arrays(
            F.lit([*self.slopes, AREA, INFORMATION]), F.array(*contributions)
        )
        predictions_df = self.effects.attach(df).withColumn(
            "forecast_price", self.formula()
        )
        return predictions_df.filter(F.col("forecast_price").isNotNull()).select(
            *SERIES_KEY,
            F.explode(contribution_map).alias("feature", "contribution"),
            F.lit(base_price).alias("base_price"),
            "forecast_price",
        )

    def terms(self) -> DataFrame:
        """Return all coefficients as a DataFrame of ``kind``, ``term`` and ``coefficient``."""
        intercept = {} if self.intercept is None else {"intercept": self.intercept}
        global_terms_df = build_terms_table(
            self.effects.spark, {"intercept": intercept, "slope": self.slopes}
        )
        return global_terms_df.unionByName(self.effects.terms())

    def save(self, path: str) -> DataFrame:
        """Write the terms as a Parquet table in a new directory and return that table."""
        return write_table(self.terms(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls.from_terms(spark.read.parquet(path))

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> Self:
        """Reconstruct the model from the output of ``terms``."""
        intercept = collect_coefficients(terms_df, "intercept").get("intercept")
        return cls(
            intercept,
            collect_coefficients(terms_df, "slope"),
            CategoryEffects.from_terms(terms_df),
        )


def _compute_yearly_factors(
    df: DataFrame, features: Sequence[str], dwelling_types: Sequence[str]
) -> dict[int, list[list[float]]]:
    """Reduce each year's within-area variation to a triangular QR factor with the same cross products.

    The columns are the features, the one-hot encoded dwelling type and the response. Each row is
    centred on the mean of the preceding rows in its area. Scaled as Helmert contrasts, these
    deviations have the same cross products as deviations from the area's overall mean, but never
    depend on later years, so a single pass supports fitting at any cut-off year.
    """
    n_features = len(features)
    known_types = pa.array(dwelling_types, pa.string())

    def align_batches_by_area(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_area_start = batch[AREA].index(batch[AREA][-1]).as_py()
            pending = [batch[last_area_start:]]
            if last_area_start:
                yield batch[:last_area_start]
        yield from pending

    def compute_contrasts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        numeric_values = batch["row"].flatten().to_numpy().reshape(len(batch), -1)
        type_one_hot = pc.index_in(batch[INFORMATION], known_types).to_numpy()[
            :, None
        ] == np.arange(len(known_types))
        values = np.hstack(
            [
                numeric_values[:, :n_features],
                type_one_hot,
                numeric_values[:, n_features:],
            ]
        )
        area_ids = batch[AREA].dictionary_encode().indices.to_numpy()
        area_starts = area_ids.searchsorted(area_ids)
        weights = batch[DUPLICATE_COUNT].to_numpy()[:, None].astype(float)
        # Subtract each area's first row to keep large offsets out of the cumulative sums.
        values -= values[area_starts]
        n_preceding, prefix_sums = (
            np.cumsum(array, axis=0) - array for array in (weights, weights * values)
        )
        contrast_idx = np.flatnonzero(area_starts < np.arange(len(batch)))
        n_preceding, prefix_sums = (
            array[contrast_idx] - array[area_starts[contrast_idx]]
            for array in (n_preceding, prefix_sums)
        )
        scale = np.sqrt(n_preceding / (n_preceding / weights[contrast_idx] + 1))
        return batch[YEAR].to_numpy()[contrast_idx], scale * (
            values[contrast_idx] - prefix_sums / n_preceding
        )

    def compute_qr_factors(
        chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        factors = {}
        for years, matrix in chunks:
            for year in np.unique(years):
                factors[year] = np.linalg.qr(
                    np.vstack([*factors.get(year, ()), matrix[years == year]]), mode="r"
                )
        for year, factor in factors.items():
            yield pa.record_batch(
                {YEAR: np.full(len(factor), year, np.int32), "row": factor.tolist()}
            )

    def unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch[YEAR].to_numpy(), batch["row"].flatten().to_numpy().reshape(
            len(batch), -1
        )

    row = f"array({', '.join(f'double({quoted(name)})' for name in (*features, RESPONSE))}) AS row"
    # The window co-locates and sorts each area's rows. Unlike repartitioning, it avoids a shuffle on a bucketed table.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {AREA} ORDER BY {YEAR}) AS place"
    )
    sorted_df = df.selectExpr(*SERIES_KEY, YEAR, DUPLICATE_COUNT, row, row_number_expr)
    schema = f"{YEAR} int, row array<double>"
    partial_factors_df = sorted_df.mapInArrow(
        lambda batches: compute_qr_factors(
            map(compute_contrasts, align_batches_by_area(batches))
        ),
        schema,
    )
    # A QR factor preserves the cross products of its input rows, so the same reduction merges the partial factors.
    merged_factors_df = partial_factors_df.repartition(YEAR).mapInArrow(
        lambda batches: compute_qr_factors(map(unpack_batch, batches)), schema
    )
    factors_by_year = {}
    for year, row in merged_factors_df.collect():
        factors_by_year.setdefault(year, []).append(row)
    return factors_by_year


class LeastSquares:
    """Summary statistics of labelled rows for fitting the model on all years or on those before a cut-off."""

    def __init__(self, examples: DataFrame, features: Sequence[str]) -> None:
        self._rows = examples.withColumn(DUPLICATE_COUNT, copies(examples))
        self._features = list(features)

        sum_squares_sql = ", ".join(
            f"sum(double({quoted(name)}) * {quoted(name)} * {DUPLICATE_COUNT})"
            for name in features
        )
        stats_df = self._rows.groupBy(INFORMATION, YEAR).agg(
            F.sum(DUPLICATE_COUNT).alias("n"),
            F.expr(f"array({sum_squares_sql}) squares"),
        )
        self._cells = collect_summary(stats_df)
        self._types = sorted({row[INFORMATION] for row in self._cells})
        self._factors = _compute_yearly_factors(self._rows, features, self._types)

    def n_rows(self, before: float = math.inf) -> int:
        """Return the row count for years earlier than ``before``."""
        return sum(row["n"] for row in self._cells if row[YEAR] < before)

    def _solve(self, before: float) -> tuple[dict[str, float], dict[str, float]]:
        """Solve for the slopes and centred type effects, using the minimum-norm solution if rank deficient."""
        stats = [row for row in self._cells if row[YEAR] < before]
        if not stats:
            return {}, {}
        counts_by_type = Counter()
        for row in stats:
            counts_by_type[row[INFORMATION]] += row["n"]
        type_counts = [counts_by_type[name] for name in self._types]
        column_norms = np.sqrt(
            [*np.sum([row["squares"] for row in stats], axis=0), *type_counts]
        )
        column_norms[column_norms == 0] = 1

        factors = [factor for year, factor in self._factors.items() if year < before]
        system = np.vstack([np.zeros(len(column_norms) + 1), *factors])
        u, singular_values, vt = np.linalg.svd(
            system[:, :-1] / column_norms, full_matrices=False
        )
        rank_mask = singular_values > RANK_TOLERANCE
        solution = (
            vt[rank_mask].T
            @ (u[:, rank_mask].T @ system[:, -1] / singular_values[rank_mask])
            / column_norms
        ).tolist()

        type_effects = {
            name: value
            for name, value, n in zip(
                self._types, solution[len(self._features) :], type_counts
            )
            if n
        }
        mean_effect = math.fsum(type_effects.values()) / len(type_effects)
        return dict(zip(self._features, solution)), {
            name: value - mean_effect for name, value in type_effects.items()
        }

    def fit(self, before: float = math.inf) -> LinearModel:
        """Fit the model on years earlier than ``before``."""
        slopes, type_effects = self._solve(before)
        residual = F.col(RESPONSE) - _dot(slopes) - type_effect(type_effects)
        mean_residual = F.sum(residual * F.col(DUPLICATE_COUNT)) / F.sum(
            DUPLICATE_COUNT
        )
        area_intercepts_df = materialize(
            self._rows.filter(F.col(YEAR) < before)
            .groupBy(AREA)
            .agg(mean_residual.alias("level"))
        )
        intercept = area_intercepts_df.agg(F.avg("level")).first()[0]
        area_effects_df = area_intercepts_df.select(
            AREA, (F.col("level") - F.lit(intercept)).alias(AREA_EFFECT)
        )
        return LinearModel(
            intercept, slopes, CategoryEffects(area_effects_df, type_effects)
        )


def fit_linear(examples: DataFrame, features: Sequence[str]) -> LinearModel:
    """Fit ordinary least squares to panel rows, which must have a non-null response and features."""
    return LeastSquares(examples, features).fit()
