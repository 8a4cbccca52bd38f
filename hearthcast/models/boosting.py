"""AdaBoost.R2 with linear loss (Drucker, Improving Regressors using Boosting Techniques, 1997).

Each boosting round fits a shallow tree to a weighted resample. A row's loss is its absolute error
divided by the maximum error, and rows with the lowest loss are downweighted the most. The model
predicts the weighted median of its trees.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.models.ensemble import TreeEnsemble
from hearthcast.models.tree_arrays import NOISE_TOLERANCE, Block, empty_trees, predict
from hearthcast.models.tree_growth import BinnedRows, Seed, cache_unbatched
from hearthcast.storage import checkpoint, materialize

N_ROUNDS = 50
LEARNING_RATE = 0.001
MAX_DEPTH = 3

# Early stopping threshold: a tree whose mean loss reaches this is no better than chance.
MAX_LOSS = 0.5

_ROUNDS_PER_CHECKPOINT = 10

# Up to this size, job startup dominates the cost of a pass, and one round's splits predict the next round's poorly.
_SMALL_DATASET_ROWS = 1_000_000


def _beta(avg_loss: float) -> float | None:
    return avg_loss / (1 - avg_loss) if avg_loss < MAX_LOSS else None


def _tree_weight(avg_loss: float, learning_rate: float) -> float:
    if avg_loss >= MAX_LOSS:
        return 0.0
    return -learning_rate * math.log(_beta(avg_loss)) if avg_loss > 0 else 1.0


@dataclass(frozen=True)
class BoostingRun:
    """A boosted model with its training row count and the mean loss of each retained tree."""

    model: TreeEnsemble
    n_train: int
    losses: list[float]

    def report(self) -> DataFrame:
        """Return training metrics with one row per retained tree."""
        columns = {
            "round_no": pa.array(range(1, len(self.losses) + 1), pa.int32()),
            "n_train": pa.array([self.n_train] * len(self.losses), pa.int64()),
            "avg_loss": pa.array(self.losses, pa.float64()),
            "beta": pa.array(map(_beta, self.losses), pa.float64()),
            "tree_weight": pa.array(self.model.weights, pa.float64()),
        }
        return self.model.effects.spark.createDataFrame(pa.table(columns))


def _compute_error_stats(blocks: RDD, tree: np.ndarray) -> tuple[float, float, float]:
    """Return the tree's maximum absolute error, weighted error sum and the total weight over all rows."""

    def compute_block_stats(block: tuple) -> tuple[float, float, float]:
        bins, labels, weights, _ = block
        errors = np.abs(predict(tree, bins) - labels)
        return float(errors.max()), float(errors @ weights), float(weights.sum())

    return blocks.map(compute_block_stats).reduce(
        lambda a, b: (max(a[0], b[0]), a[1] + b[1], a[2] + b[2])
    )


def _reweight(
    blocks: RDD, tree: np.ndarray, max_error: float, decay: float, scale: float
) -> RDD:
    """Return a cached RDD of each block's weights multiplied by ``scale * decay ** (1 - loss)``."""

    def reweight_block(block: tuple) -> np.ndarray:
        bins, labels, weights, _ = block
        loss = np.abs(predict(tree, bins) - labels) / max_error
        return weights * scale * decay ** (1 - loss)

    return cache_unbatched(blocks.map(reweight_block))


def _with_weights(blocks: RDD, weights: RDD) -> RDD:
    """Zip blocks with updated weights. Features are cached once; only the weights change and are checkpointed."""
    return blocks.zip(weights).map(
        lambda pair: tuple(Block(*pair[0])._replace(weights=pair[1]))
    )


def _grow_speculative_trees(
    dataset: BinnedRows, seeds: list[Seed], max_depth: int
) -> np.ndarray:
    """Precompute each round's upper tree levels assuming fixed weights. This saves passes without changing results."""
    trees = empty_trees(
        len(seeds) if dataset.n_rows <= _SMALL_DATASET_ROWS and max_depth > 1 else 0,
        max_depth,
    )
    if dataset.n_rows and len(trees):
        trees[:, : 2**max_depth] = dataset.grow(seeds, max_depth - 1, branch_rows=0)
    return trees


def fit_boosting(
    dataset: BinnedRows,
    n_rounds: int = N_ROUNDS,
    learning_rate: float = LEARNING_RATE,
    max_depth: int = MAX_DEPTH,
    seed: int = 0,
) -> BoostingRun:
    """Boost for up to ``n_rounds``, stopping early if a tree's mean loss is 0 or reaches ``MAX_LOSS``.

    A tree that reaches ``MAX_LOSS`` is retained only in the first round, as the sole predictor with weight 0.
    """
    trees, losses = [empty_trees(0, max_depth)], []
    error_tolerance = NOISE_TOLERANCE * max(map(abs, dataset.labels))
    current_tree = empty_trees(1, max_depth)
    blocks = dataset.blocks
    weight_rdds = []
    seeds = [(seed, round_no) for round_no in range(n_rounds)]
    speculative_trees = iter(
        _grow_speculative_trees(dataset, seeds, max_depth)[:, None]
    )
    try:
        while dataset.n_rows and len(losses) < n_rounds:
            current_tree = replace(dataset, blocks=blocks).regrow(
                next(speculative_trees, current_tree), seeds[len(losses)]
            )
            while len(weight_rdds) > 1:
                weight_rdds.pop(0).unpersist()

            max_error, weighted_error_sum, total_weight = _compute_error_stats(
                blocks, current_tree[0]
            )
            avg_loss = (
                weighted_error_sum / total_weight / max_error
                if max_error > error_tolerance
                else 0.0
            )
            if avg_loss < MAX_LOSS or not losses:
                trees.append(current_tree)
                losses.append(avg_loss)
            if not 0 < avg_loss < MAX_LOSS or len(losses) == n_rounds:
                break

            # The loss depends only on relative weights, but their sum sets the next resample size.
            # Estimate the sum to keep it near the row count without an extra pass over the data.
            decay = _beta(avg_loss) ** learning_rate
            scale = dataset.n_rows / (total_weight * decay ** (1 - avg_loss))
            weight_rdds.append(
                _reweight(blocks, current_tree[0], max_error, decay, scale)
            )
            if len(losses) % _ROUNDS_PER_CHECKPOINT == 0:
                checkpoint(dataset.effects.spark, weight_rdds[-1])
            blocks = _with_weights(dataset.blocks, weight_rdds[-1])
    finally:
        for rdd in weight_rdds:
            rdd.unpersist()
    tree_weights = [_tree_weight(loss, learning_rate) for loss in losses]
    return BoostingRun(
        dataset.to_model(np.concatenate(trees), tree_weights), dataset.n_rows, losses
    )


def reweight_once(
    df: DataFrame, error_col: str, learning_rate: float = LEARNING_RATE
) -> DataFrame:
    """Apply one boosting update from uniform weights, given a forecast's absolute errors in ``error_col``.

    Adds ``loss``, ``row_weight`` (summing to 1) and the forecast's ``tree_weight``, which is null if the
    mean loss reaches ``MAX_LOSS``. Row weights stay uniform in that case and when the mean loss is 0.
    """
    df = materialize(df)
    max_error, mean_error = df.agg(F.max(error_col), F.avg(error_col)).first()
    avg_loss = mean_error / max_error if max_error else 0.0
    loss = F.col(error_col) / (max_error or 1.0)
    beta = _beta(avg_loss) if 0 < avg_loss < MAX_LOSS else 1.0
    weight = F.pow(F.lit(beta), learning_rate * (1 - loss))
    tree_weight = _tree_weight(avg_loss, learning_rate) if avg_loss < MAX_LOSS else None
    return df.withColumns(
        {
            "loss": loss,
            "row_weight": weight / df.agg(F.sum(weight)).scalar(),
            "tree_weight": F.lit(tree_weight).cast("double"),
        }
    )
