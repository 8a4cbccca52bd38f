"""NumPy routines that each task runs on its partition during tree training and prediction.

A tree is an array of ``NODE_DTYPE`` in heap order: the root is 1, and node n has the children 2n and
2n + 1. Rows go to the right child if their feature value exceeds the threshold.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node exists if n_rows > 0 and is split if gain > 0. Gain is the split's reduction in squared error.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i2"),
        ("threshold", "f8"),
        ("n_rows", "i8"),
        ("prediction", "f8"),
        ("gain", "f8"),
    ]
)

# Relative differences below this are treated as rounding error and cannot cause a split or break a tie.
NOISE_TOLERANCE = 1e-9

# Above this mean, Poisson counts are sampled using the normal approximation.
_NORMAL_APPROX_THRESHOLD = 50
# Counts up to this are computed for all rows at once; the few larger ones are resolved iteratively.
_COMMON_COUNTS = 4

# Trees whose split node IDs are all below this are evaluated one split at a time, on whole columns.
_SHALLOW_NODES = 64

# Minimum rows for a node's histogram to be computed as its parent's minus its sibling's. In smaller
# nodes, the rounding error from the subtraction could break a tie.
HISTOGRAM_SUBTRACTION_THRESHOLD = 1_000


class Block(NamedTuple):
    """A batch of training rows. ``bins`` has a row per feature, and ``keys`` holds a hash of each row's key."""

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    keys: np.ndarray


def to_feature_major(batches: Iterable[pa.Array]) -> np.ndarray:
    """Convert Arrow batches with one list per row into a contiguous (features, rows) matrix."""
    matrices = [
        batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        for batch in batches
    ]
    return np.hstack([matrix.T.copy() for matrix in matrices])


def take(block: Block, indices: np.ndarray) -> Block:
    """Select the block's rows at the given indices."""
    return Block(*(array.take(indices, axis=-1) for array in block))


def concat_blocks(blocks: Iterable[tuple]) -> Block:
    """Concatenate the rows of several blocks into one block."""
    return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))


def draw_poisson_weights(
    block: Block, seeds: Iterable[Sequence[int]]
) -> Iterator[Block]:
    """Yield one block per seed, replacing each weight with a Poisson count that has the weight as its mean.

    A row's count depends only on its key, its weight and the seed, regardless of which block it is in.
    """
    means = block.weights
    is_large = block.weights > _NORMAL_APPROX_THRESHOLD
    last_pmf = np.exp(-means)
    cdf = [last_pmf]
    for count in range(1, _COMMON_COUNTS):
        last_pmf = last_pmf * means / count
        cdf.append(cdf[-1] + last_pmf)

    for seed in seeds:
        hashes = block.keys.copy()
        for factor in np.random.SeedSequence(seed).generate_state(3, np.uint64) | 1:
            hashes ^= hashes >> 32
            hashes *= factor
        uniform = ((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52

        counts = sum((uniform > bound).view(np.uint8) for bound in cdf).astype(float)
        rows = np.flatnonzero((counts == _COMMON_COUNTS) & ~is_large)
        count = _COMMON_COUNTS
        remainder = uniform[rows] - cdf[-1][rows]
        pmf = last_pmf[rows] * means[rows] / count
        while len(active := np.flatnonzero((remainder > pmf) & (pmf > 0))):
            count = count + 1
            rows = rows[active]
            remainder = (remainder - pmf)[active]
            counts[rows], pmf = count, pmf[active] * means[rows] / count
        for row in np.flatnonzero(is_large):
            counts[row] = max(
                round(NormalDist(means[row], means[row] ** 0.5).inv_cdf(uniform[row])),
                0,
            )
        yield block._replace(weights=counts)


def resample(block: Block, seed: Sequence[int]) -> Block:
    """Return a bootstrap sample: the rows drawn at least once, weighted by their counts."""
    (sample,) = draw_poisson_weights(block, [seed])
    return take(sample, np.flatnonzero(sample.weights > 0))


def depth_limit(trees: np.ndarray) -> int:
    """Return the maximum depth that the tree arrays can hold."""
    return trees.shape[1].bit_length() - 2


def empty_trees(n_trees: int, max_depth: int) -> np.ndarray:
    """Allocate zeroed node arrays for full trees of the given depth."""
    return np.zeros((n_trees, 2 ** (max_depth + 1)), NODE_DTYPE)


def pruned(trees: np.ndarray, max_depth: int) -> np.ndarray:
    """Return the trees truncated to ``max_depth``, which is equivalent to training with that limit."""
    truncated = trees[:, : 2 ** (max_depth + 1)].copy()
    for field in ("feature", "threshold", "gain"):
        truncated[field][:, 2**max_depth :] = 0
    return truncated


def same_splits(trees: np.ndarray, others: np.ndarray) -> bool:
    """Return whether two sets of trees have identical splits."""
    fields = ["feature", "threshold"]
    return np.array_equal(trees["gain"] > 0, others["gain"] > 0) and np.array_equal(
        trees[fields], others[fields]
    )


def find_leaves(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the ID of the leaf that each row reaches."""
    is_split = tree["gain"] > 0
    if not is_split[_SHALLOW_NODES:].any():
        nodes = np.ones(values.shape[1], np.uint8)
        for node in np.flatnonzero(is_split).tolist():
            goes_right = values[tree["feature"][node]] > values.dtype.type(
                tree["threshold"][node]
            )
            nodes += (nodes == node).view(np.uint8) * (goes_right.view(np.uint8) + node)
        return nodes.astype(np.intp)
    rows = np.arange(values.shape[1])
    nodes = np.ones_like(rows)
    while (is_active := is_split[nodes]).any():
        goes_right = values[tree["feature"][nodes], rows] > tree["threshold"][nodes]
        nodes = np.where(is_active, 2 * nodes + goes_right, nodes)
    return nodes


def find_node_rows(
    tree: np.ndarray, block: Block, nodes: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each non-empty target node to its positive-weight row indices, traversing only paths to ``nodes``."""
    targets = set(nodes.tolist())
    on_path = np.zeros(len(tree), bool)
    while nodes.any():
        on_path[nodes], nodes = True, nodes // 2
    rows_by_node = {}
    stack = [(1, np.flatnonzero(block.weights > 0))]
    while stack:
        node, rows = stack.pop()
        if len(rows) and node in targets:
            rows_by_node[node] = rows
        elif len(rows):
            goes_right = block.bins[tree["feature"][node]].take(rows) > int(
                tree["threshold"][node]
            )
            children = (2 * node + 1, goes_right), (2 * node, ~goes_right)
            stack += [
                (child, rows.compress(mask))
                for child, mask in children
                if on_path[child]
            ]
    return rows_by_node


def gather_node_rows(
    block: Block, rows_by_node: dict[int, np.ndarray]
) -> tuple[Block, np.ndarray]:
    """Return the rows selected by ``find_node_rows`` and the node ID of each row."""
    return take(block, np.concatenate(list(rows_by_node.values()))), np.repeat(
        list(rows_by_node), list(map(len, rows_by_node.values()))
    )


def predict(tree: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a single tree's prediction for each row."""
    return tree["prediction"][find_leaves(tree, values)]


def cumulative_histograms(
    block: Block, slots: np.ndarray, n_slots: int, widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each feature's cumulative weights and weighted label sums over bins, shaped (2, bins, nodes).

    ``slots`` holds each row's zero-based node index. Histograms from different blocks can be summed.
    """
    stats = block.weights, block.weights * block.labels
    for bins, width in zip(block.bins, widths):
        flat_indices = bins.astype(np.intp)
        if n_slots > 1:
            flat_indices *= n_slots
            flat_indices += slots
        totals = np.stack(
            [np.bincount(flat_indices, stat, width * n_slots) for stat in stats]
        )
        yield totals.reshape(2, width, n_slots).cumsum(axis=1, dtype=float)


def concat_histograms(
    block: Block, slots: np.ndarray, n_slots: int, widths: Sequence[int]
) -> np.ndarray:
    """Concatenate the ``cumulative_histograms`` of all features along the bin axis."""
    return np.concatenate(
        list(cumulative_histograms(block, slots, n_slots, widths)), axis=1
    )


def mark_larger_siblings(nodes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Flag nodes eligible for histogram subtraction: large nodes whose smaller sibling is also in ``nodes``."""
    node_sizes = sizes[nodes]
    sibling_sizes = sizes[nodes ^ 1]
    return (
        (node_sizes >= HISTOGRAM_SUBTRACTION_THRESHOLD)
        & (node_sizes + nodes % 2 > sibling_sizes)
        & np.isin(nodes ^ 1, nodes)
    )


def find_best_splits(histograms: Iterable[np.ndarray], n_slots: int) -> np.ndarray:
    """Return each node's (parent, left, right) records for the split that most reduces squared error."""
    splits = np.zeros((n_slots, 3), NODE_DTYPE)
    parent, left, right = splits.T
    for feature, (cum_count, cum_sum) in enumerate(histograms):
        n, total = cum_count[-1], cum_sum[-1]
        mean = total / np.maximum(n, 1)
        parent["n_rows"], parent["prediction"] = n, mean

        size_product = cum_count * (n - cum_count)
        gains = np.divide(
            (cum_sum - cum_count * mean) ** 2,
            size_product,
            out=np.zeros_like(size_product),
            where=size_product > 0,
        )
        gain = gains.max(axis=0) * n
        improved = np.flatnonzero(
            gain
            > np.maximum(
                parent["gain"] * (1 + NOISE_TOLERANCE),
                n * (NOISE_TOLERANCE * mean) ** 2,
            )
        )
        if not len(improved):
            continue

        best_bin = gains[:, improved].argmax(axis=0)
        n_left = cum_count[best_bin, improved]
        sum_left = cum_sum[best_bin, improved]
        # Place the threshold in the middle of the empty bins between the two children.
        is_tied = cum_count[:, improved] == n_left
        parent["feature"][improved], parent["threshold"][improved] = (
            feature,
            is_tied.argmax(axis=0) + (is_tied.sum(axis=0) - 1) // 2,
        )
        parent["gain"][improved] = gain[improved]
        for child, n_rows, label_sum in (
            (left, n_left, sum_left),
            (right, n[improved] - n_left, total[improved] - sum_left),
        ):
            child["n_rows"][improved], child["prediction"][improved] = (
                n_rows,
                label_sum / n_rows,
            )
    return splits


def split_totals(totals: np.ndarray, widths: Sequence[int]) -> np.ndarray:
    """Run ``find_best_splits`` on feature histograms concatenated along the bin axis."""
    return find_best_splits(
        np.split(totals, np.cumsum(widths)[:-1], axis=1), totals.shape[-1]
    )


def record_splits(tree: np.ndarray, nodes: np.ndarray, splits: np.ndarray) -> None:
    """Write ``find_best_splits`` output to a tree. A node's record as a parent overrides its record as a child."""
    parents, left, right = splits.T
    tree[2 * nodes], tree[2 * nodes + 1] = left, right
    tree[nodes] = parents


def grow_branches(
    block: Block,
    nodes: np.ndarray,
    max_depth: int,
    widths: Sequence[int],
    subtract: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow subtrees locally and return their node IDs and node records.

    ``nodes`` gives each row's starting node, and ``block`` must contain all rows of those nodes.
    With ``subtract``, nodes flagged by ``mark_larger_siblings`` use histogram subtraction, which is
    faster but rounds the sums differently.
    """
    (tree,) = empty_trees(1, max_depth)
    rows, parents, parent_totals = (
        np.arange(len(nodes)),
        nodes[:0],
        [np.zeros((2, width, 0)) for width in widths],
    )

    def fill_derived(
        histograms: Iterable[np.ndarray],
        level: np.ndarray,
        derived: np.ndarray,
        is_large: np.ndarray,
    ):
        derived_slots, sibling_slots = level.searchsorted([derived, derived ^ 1])
        parent_slots = parents.searchsorted(derived // 2)
        for feature, totals in enumerate(histograms):
            totals[..., derived_slots] = (
                parent_totals[feature][..., parent_slots] - totals[..., sibling_slots]
            )
            parent_totals[feature] = totals[..., is_large]
            yield totals

    while len(rows):
        sizes = np.bincount(nodes, minlength=len(tree))
        level, slots = np.flatnonzero(sizes), (np.cumsum(sizes > 0) - 1)[nodes]
        is_derived = mark_larger_siblings(level, sizes) & np.isin(level // 2, parents)
        to_count, is_large = np.flatnonzero(~is_derived[slots]), subtract & (
            sizes[level] >= HISTOGRAM_SUBTRACTION_THRESHOLD
        )
        histograms = cumulative_histograms(
            take(block, rows[to_count]), slots[to_count], len(level), widths
        )
        record_splits(
            tree,
            level,
            find_best_splits(
                fill_derived(histograms, level, level[is_derived], is_large), len(level)
            ),
        )

        children = 2 * nodes + (
            block.bins[tree["feature"][nodes], rows] > tree["threshold"][nodes]
        )
        is_active = (
            (tree["gain"][nodes] > 0)
            & (children < 2**max_depth)
            & (np.bincount(children)[children] > 1)
        )
        rows, nodes, parents = rows[is_active], children[is_active], level[is_large]
    node_ids = np.flatnonzero(tree["n_rows"])
    return node_ids, tree[node_ids]


def add_totals(
    one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]
) -> tuple:
    """Sum two (node IDs, histograms) pairs by node. Node IDs are in ascending order."""
    nodes = np.union1d(one[0], other[0])
    totals = np.zeros((*one[1].shape[:-1], len(nodes)))
    for node_ids, histograms in (one, other):
        totals[..., nodes.searchsorted(node_ids)] += histograms
    return nodes, totals


def weighted_median(predictions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each column's smallest prediction whose cumulative tree weight reaches half of the total."""
    order = predictions.argsort(axis=0)
    cum_weights = weights[order].cumsum(axis=0)
    median_rank = (2 * cum_weights >= cum_weights[-1]).argmax(axis=0)
    rows = np.arange(predictions.shape[1])
    return predictions[order[median_rank, rows], rows]
