"""Brute-force reference implementations for verifying the distributed models."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from hearthcast.schema import SERIES_KEY


class DenseLeastSquares:
    """Least squares on a design matrix that has a one-hot column for every area and dwelling type."""

    def __init__(self, train_df: pd.DataFrame, features: Sequence[str]) -> None:
        self.features = list(features)
        levels = {name: sorted(set(train_df[name])) for name in SERIES_KEY}
        feature_matrix = train_df[self.features].to_numpy(float)
        mean = feature_matrix.mean(axis=0)
        std = feature_matrix.std(axis=0)
        std[std == 0] = 1
        one_hot = [
            train_df[name].to_numpy()[:, None] == np.array(levels[name], object)
            for name in SERIES_KEY
        ]
        design_matrix = np.hstack([(feature_matrix - mean) / std, *one_hot])
        coefficients = np.linalg.lstsq(
            design_matrix, train_df["response"].to_numpy(), rcond=1e-12
        )[0]

        slopes, *effects = np.split(
            coefficients, np.cumsum([len(features), len(levels[SERIES_KEY[0]])])
        )
        self.slopes = slopes / std
        self.intercept = sum(effect.mean() for effect in effects) - mean @ self.slopes
        self.effects = {
            name: dict(zip(levels[name], effect - effect.mean()))
            for name, effect in zip(SERIES_KEY, effects)
        }

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        effects = sum(
            np.array([self.effects[name].get(value, 0.0) for value in df[name]])
            for name in SERIES_KEY
        )
        return (
            self.intercept + df[self.features].to_numpy(float) @ self.slopes + effects
        )


def scores(
    y_true: Sequence[float], y_pred: Sequence[float]
) -> tuple[float, float, float]:
    """Return RMSE, R2, and R2 with its arguments swapped."""
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    mse = float(np.mean((y_true - y_pred) ** 2))
    return mse**0.5, *[
        1 - mse / float(values.var()) if np.ptp(values) else None
        for values in (y_true, y_pred)
    ]


def max_split_gain(feature_values: np.ndarray, labels: np.ndarray) -> float:
    """Return the largest squared error reduction over all splits. ``feature_values`` has one row per feature."""

    def sum_squared_errors(node_labels: np.ndarray) -> float:
        return float(((node_labels - node_labels.mean()) ** 2).sum())

    split_masks = [
        feature <= threshold
        for feature in feature_values
        for threshold in np.unique(feature)[:-1]
    ]
    return max(
        (
            sum_squared_errors(labels)
            - sum_squared_errors(labels[left])
            - sum_squared_errors(labels[~left])
            for left in split_masks
        ),
        default=0.0,
    )


def build_tree_predictor(nodes: pd.DataFrame) -> Callable[[dict], list[float]]:
    """Build a function that traverses an exported node table and returns each tree's prediction for a row."""
    nodes_by_id = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def predict_tree(tree_no: int, row: dict) -> float:
        node = nodes_by_id[tree_no, 1]
        while node.feature is not None:
            node = nodes_by_id[
                tree_no, 2 * node.node_no + (row[node.feature] > node.threshold)
            ]
        return node.prediction

    return lambda row: [
        predict_tree(tree_no, row) for tree_no in range(nodes["tree_no"].max() + 1)
    ]


def to_records(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Convert rows to tuples of Python values, replacing missing values with None."""
    selected_df = df[list(columns)].astype(object)
    return list(
        selected_df.where(selected_df.notna(), None).itertuples(index=False, name=None)
    )
