"""Random forest regression: average deep trees, each trained on a bootstrap sample with all features."""

from hearthcast.models.ensemble import TreeEnsemble
from hearthcast.models.tree_growth import BinnedRows

N_TREES = 50
MAX_DEPTH = 11


def fit_forest(
    rows: BinnedRows, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = 0
) -> TreeEnsemble:
    """Train all trees together, so the forest needs no more passes over the data than a single tree."""
    return rows.to_model(
        rows.grow([(seed, tree_no) for tree_no in range(n_trees)], max_depth)
    )
