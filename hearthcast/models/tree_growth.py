"""Distributed regression tree training on Spark (based on Panda et al., PLANET, VLDB 2009).

The rows are binned once and cached. Each level of all trees is then one aggregation: tasks build
histograms for the open nodes, and their sums determine the splits. Once a node is small, one task
grows its whole subtree, which is far cheaper than aggregating thousands of nearly empty histograms.

Shuffling rows to each subtree would copy a large table up to once per tree. Instead, large tables are
repartitioned once after the upper levels, to colocate similar rows. Each task then finishes the nodes
contained in its partition, and only nodes that span partitions shuffle rows or histograms.

Spark ML's tree learners are several times slower here: they bin the data again for every fit,
which boosting would repeat fifty times, and they shuffle dense histograms down to the last level. The
cache is an RDD because its elements are arrays that many short jobs read without query planning.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, groupby
from operator import add

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer

from hearthcast.models.effects import CategoryEffects
from hearthcast.models.ensemble import TreeEnsemble
from hearthcast.models.tree_arrays import (
    HISTOGRAM_SUBTRACTION_THRESHOLD,
    Block,
    add_totals,
    depth_limit,
    find_leaves,
    draw_poisson_weights,
    empty_trees,
    gather_node_rows,
    grow_branches,
    concat_blocks,
    mark_larger_siblings,
    find_node_rows,
    concat_histograms,
    pruned,
    record_splits,
    same_splits,
    split_totals,
    take,
)

# A node with at most this many rows has its subtree grown by a single task.
MAX_SUBTREE_ROWS = 50_000

# Trees are stored as full heaps, so their size doubles with each level.
MAX_DEPTH = 16
# Regrowing holds the histograms of all levels in memory at once.
MAX_REGROW_DEPTH = 10

_MIN_TASKS = 6
_ROWS_PER_TASK = 1_500_000
_SUBTREE_ROWS_PER_TASK = 2_000_000
# Histogram memory limits: per task, and for aggregating on the driver without a shuffle.
_TASK_HISTOGRAM_BYTES = 128 << 20
_DIRECT_HISTOGRAM_BYTES = 16 << 20
_NODES_PER_MESSAGE = 16

# Rows are shuffled to subtree tasks only if all bootstrap samples together have at most this many rows.
_MAX_SHUFFLED_ROWS = 16_000_000
# Otherwise the rows are repartitioned after this many levels.
_UPPER_LEVELS = 6
# Up to this size, a node's rows take less space than its histograms from two tasks.
_ROWS_PER_HISTOGRAM = 1_000
# Nodes that span partitions are processed in groups of this many consecutive node IDs.
_NEIGHBOURS = 256
# A bin is spread across partitions only if it holds more than this fraction of a partition's rows.
_HOT_BIN_FRACTION = 0.5

Seed = tuple[int, ...]


def cache_unbatched(rdd: RDD) -> RDD:
    """Cache large elements with a batch size of 1, so two such RDDs can be zipped without reserializing."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _collect_and_clean_shuffle(rdd: RDD) -> list:
    """Collect an RDD and delete its shuffle files without waiting for JVM garbage collection."""
    try:
        return rdd.collect()
    finally:
        rdd.cleanShuffleDependencies()


def compute_num_tasks(sc: SparkContext, n_rows: int) -> int:
    """Return the task count for the fewest full waves that keep the rows per task bounded.

    A task's histogram size is independent of its row count, so extra tasks only add shuffle volume.
    """
    n_cores = sc.defaultParallelism
    return n_cores * math.ceil(max(n_rows / _ROWS_PER_TASK, _MIN_TASKS) / n_cores)


def _validate_depth(max_depth: int, limit: int) -> None:
    if not 1 <= max_depth <= limit:
        raise ValueError(f"the depth must be from 1 to {limit}, not {max_depth}")


def _can_subtract_histograms(totals: np.ndarray) -> bool:
    """Return whether every non-empty node has enough rows for histogram subtraction."""
    sizes = totals[0, -1]
    return bool((sizes[sizes > 0] >= HISTOGRAM_SUBTRACTION_THRESHOLD).all())


@dataclass(frozen=True)
class BinnedRows:
    """A binned, labelled dataset for training trees.

    Attributes:
        blocks: the rows, as plain tuples of ``Block`` fields.
        edges: per feature, the upper bounds of all bins but the last.
        n_rows: the number of rows, including duplicates.
        labels: the minimum, mean and maximum label.
    """

    blocks: RDD
    features: tuple[str, ...]
    effects: CategoryEffects
    edges: list[np.ndarray]
    n_rows: int
    labels: tuple[float, float, float]

    @property
    def widths(self) -> list[int]:
        """The number of bins for each feature."""
        return [len(edges) + 1 for edges in self.edges]

    def grow(
        self, seeds: Sequence[Seed], max_depth: int, branch_rows: int = MAX_SUBTREE_ROWS
    ) -> np.ndarray:
        """Grow one tree per seed, each on its own weighted bootstrap sample. Thresholds are bin indices.

        Sampling is determined by the seed and the row keys, so it is stable across passes and retries.
        """
        _validate_depth(max_depth, MAX_DEPTH)
        trees = empty_trees(len(seeds) if self.n_rows else 0, max_depth)
        if branch_rows and self.n_rows * len(seeds) > _MAX_SHUFFLED_ROWS:
            self._grow_in_place(trees, seeds)
            return self._within_labels(trees)
        is_subtree_root = np.zeros(trees.shape, bool)
        for depth in range(max_depth):
            level = np.arange(2**depth, 2 ** (depth + 1))
            sizes = (
                trees["n_rows"][:, level] if depth else np.full((len(trees), 1), np.inf)
            )
            is_large = sizes > max(branch_rows, 1)
            is_subtree_root[:, level] = (sizes > 1) & ~is_large
            large_nodes = {
                tree_id: level[mask]
                for tree_id, mask in enumerate(is_large)
                if mask.any()
            }
            self._split_nodes(trees[:, : 2 ** (depth + 2)], large_nodes, seeds)
        if is_subtree_root.any():
            self._finish_branches(trees, is_subtree_root, seeds)
        return self._within_labels(trees)

    def regrow(self, initial_tree: np.ndarray, seed: Seed) -> np.ndarray:
        """Grow the same shallow tree as ``grow`` for one seed, in fewer passes if ``initial_tree`` is similar.

        Rows are routed through the initial splits and aggregated for all levels at once. If the
        histograms confirm the upper splits, the tree is complete. Otherwise, at least one more level
        is finalized and the rest is a better starting point. Bootstrap samples vary less on larger
        datasets, so one pass is more often enough. Later passes aggregate only rows that change leaf.
        """
        max_depth = depth_limit(initial_tree)
        _validate_depth(max_depth, MAX_REGROW_DEPTH)
        trees = initial_tree.copy()
        internal_nodes = np.arange(2**max_depth)
        upper = leaf_totals = None
        for depth in range(max_depth):
            previous_upper = upper
            upper = pruned(trees, max_depth - 1)
            if depth and _can_subtract_histograms(leaf_totals):
                leaf_totals += self._count_moves(previous_upper, upper, seed)
                leaf_totals *= leaf_totals[0, -1] > 0
            if not depth or not _can_subtract_histograms(leaf_totals):
                (leaf_totals,) = self._count_leaves(upper, seed)
            totals = leaf_totals.copy()
            for node in internal_nodes[:1:-1]:
                totals[..., node // 2] += totals[..., node]
            open_nodes = internal_nodes[2**depth :]
            record_splits(
                trees[0], open_nodes, split_totals(totals[..., open_nodes], self.widths)
            )
            if same_splits(upper, pruned(trees, max_depth - 1)):
                break
        return self._within_labels(trees)

    def _count_leaves(self, trees: np.ndarray, seed: Seed) -> list[np.ndarray]:
        """Compute each tree's leaf histograms on the same bootstrap sample."""
        nodes = dict.fromkeys(range(len(trees)), np.arange(trees.shape[1]))
        batches = self._count(
            trees, nodes, [seed] * len(trees), finish=lambda total: total
        )
        return np.split(
            np.concatenate([batches[key] for key in sorted(batches)], axis=-1),
            len(trees),
            axis=-1,
        )

    def _count_moves(
        self, old_tree: np.ndarray, new_tree: np.ndarray, seed: Seed
    ) -> np.ndarray:
        """Compute the ``_count_leaves`` delta between two trees, using only the rows that change leaf."""

        def filter_moved_rows(arrays: tuple) -> tuple:
            block = Block(*arrays)
            return tuple(
                take(
                    block,
                    np.flatnonzero(
                        find_leaves(old_tree[0], block.bins)
                        != find_leaves(new_tree[0], block.bins)
                    ),
                )
            )

        moved_rows = replace(self, blocks=self.blocks.map(filter_moved_rows))
        old_totals, new_totals = moved_rows._count_leaves(
            np.concatenate([old_tree, new_tree]), seed
        )
        return new_totals - old_totals

    def _within_labels(self, trees: np.ndarray) -> np.ndarray:
        """Use the mean label for trees with an empty sample, and clip rounding errors to the label range."""
        min_label, mean_label, max_label = self.labels
        trees["prediction"][trees["n_rows"][:, 1] == 0, 1] = mean_label
        trees["prediction"] = trees["prediction"].clip(min_label, max_label)
        return trees

    def _histogram_bytes(self, n_nodes: int) -> int:
        return n_nodes * sum(self.widths) * 2 * 8

    def _split_nodes(
        self,
        trees: np.ndarray,
        open_nodes: dict[int, np.ndarray],
        seeds: Sequence[Seed],
    ) -> None:
        """Split the given nodes of each tree, in a single pass if their histograms fit in task memory."""
        max_nodes = max(map(len, open_nodes.values()), default=1)
        for batch in batched(
            open_nodes.items(),
            max(1, _TASK_HISTOGRAM_BYTES // self._histogram_bytes(max_nodes)),
        ):
            best_splits = self._count(
                trees,
                dict(batch),
                seeds,
                finish=partial(split_totals, widths=self.widths),
            )
            for (tree_id, offset), splits in best_splits.items():
                record_splits(
                    trees[tree_id],
                    open_nodes[tree_id][offset : offset + _NODES_PER_MESSAGE],
                    splits,
                )

    def _count(
        self,
        trees: np.ndarray,
        open_nodes: dict[int, np.ndarray],
        seeds: Sequence[Seed],
        finish: Callable,
    ) -> dict[tuple[int, int], np.ndarray]:
        """Aggregate the histograms of the rows that end in the given nodes, and apply ``finish`` to the sums.

        Nodes are sent in small batches, keyed by tree ID and offset into that tree's open nodes.
        """
        widths = self.widths

        def aggregate_partition(blocks: Iterable[tuple]) -> Iterator[tuple]:
            totals = {}
            for arrays in blocks:
                samples = draw_poisson_weights(
                    Block(*arrays), [seeds[tree_id] for tree_id in open_nodes]
                )
                for (tree_id, nodes), sample in zip(open_nodes.items(), samples):
                    slot_by_node = np.full(trees.shape[1], -1)
                    slot_by_node[nodes] = np.arange(len(nodes))
                    slots = slot_by_node[find_leaves(trees[tree_id], sample.bins)]
                    rows = np.flatnonzero((slots >= 0) & (sample.weights > 0))
                    histograms = concat_histograms(
                        take(sample, rows), slots[rows], len(nodes), widths
                    )
                    totals[tree_id] = totals.get(tree_id, 0) + histograms
            for tree_id, total in totals.items():
                for offset in range(0, total.shape[-1], _NODES_PER_MESSAGE):
                    yield (tree_id, offset), total[
                        ..., offset : offset + _NODES_PER_MESSAGE
                    ]

        partial_sums = self.blocks.mapPartitions(aggregate_partition)
        n_bytes = (
            self._histogram_bytes(sum(map(len, open_nodes.values())))
            * self.blocks.getNumPartitions()
        )
        if n_bytes > _DIRECT_HISTOGRAM_BYTES:
            return dict(
                _collect_and_clean_shuffle(
                    partial_sums.reduceByKey(add).mapValues(finish)
                )
            )
        return {
            key: finish(total)
            for key, total in partial_sums.reduceByKeyLocally(add).items()
        }

    def _finish_branches(
        self, trees: np.ndarray, is_subtree_root: np.ndarray, seeds: Sequence[Seed]
    ) -> None:
        """Grow each flagged node's subtree in a single task, and write the results into ``trees``.

        Nodes with similar predictions in different trees share most of their rows, so they are assigned
        to the same task. It receives each row once and draws the trees' bootstrap samples locally.
        """
        widths = self.widths
        max_depth = depth_limit(trees)
        partial_trees = trees[:, : trees["n_rows"].any(axis=0).nonzero()[0].max() + 1]
        roots = np.argwhere(is_subtree_root)[
            trees["prediction"][is_subtree_root].argsort()
        ]
        cum_rows = trees["n_rows"][*roots.T].cumsum()
        n_tasks = max(
            math.ceil(cum_rows[-1] / _SUBTREE_ROWS_PER_TASK),
            self.blocks.context.defaultParallelism,
        )
        task_by_node = np.full(partial_trees.shape, -1)
        task_by_node[*roots.T] = (cum_rows - 1) // math.ceil(cum_rows[-1] / n_tasks)

        def route_rows(arrays: tuple) -> Iterator[tuple]:
            block = Block(*arrays)
            tasks = np.sort(
                [
                    tree_tasks[find_leaves(tree, block.bins)]
                    for tree, tree_tasks in zip(partial_trees, task_by_node)
                ],
                axis=0,
            )
            positions, rows = np.nonzero(np.diff(tasks, axis=0, prepend=-1))
            order = tasks[positions, rows].argsort(kind="stable")
            targets, offsets = np.unique(
                tasks[positions, rows][order], return_index=True
            )
            for task, task_rows in zip(
                targets.tolist(), np.split(rows[order], offsets[1:])
            ):
                yield task, tuple(take(block, task_rows))

        def grow_subtrees(group: tuple) -> Iterator[tuple]:
            task, blocks = group
            block = concat_blocks(blocks)
            block = take(block, block.keys.argsort())
            tree_ids = np.flatnonzero((task_by_node == task).any(axis=1)).tolist()
            for tree_id, sample in zip(
                tree_ids,
                draw_poisson_weights(block, [seeds[tree_id] for tree_id in tree_ids]),
            ):
                rows_by_node = find_node_rows(
                    partial_trees[tree_id],
                    sample,
                    np.flatnonzero(task_by_node[tree_id] == task),
                )
                yield tree_id, *grow_branches(
                    *gather_node_rows(sample, rows_by_node), max_depth, widths
                )

        for tree_id, node_ids, nodes in _collect_and_clean_shuffle(
            self.blocks.flatMap(route_rows).groupByKey(n_tasks).flatMap(grow_subtrees)
        ):
            trees[tree_id, node_ids] = nodes

    def _grow_in_place(self, trees: np.ndarray, seeds: Sequence[Seed]) -> None:
        """Grow trees on a large table, shuffling it once regardless of the number of trees."""
        max_depth = depth_limit(trees)
        cum_rows = self._grow_upper_levels(trees[:, : 2 ** (_UPPER_LEVELS + 1)], seeds)
        is_open = (trees["n_rows"] > 1) & (
            np.arange(trees.shape[1]) >= 2**_UPPER_LEVELS
        )
        if max_depth <= _UPPER_LEVELS or not is_open.any():
            return
        feature = np.bincount(trees["feature"].ravel(), trees["gain"].ravel()).argmax()
        blocks = self._regrouped(
            feature, np.split(cum_rows, np.cumsum(self.widths))[feature]
        )
        try:
            for depth in range(_UPPER_LEVELS, max_depth):
                if is_open.any():
                    is_open = self._advance(
                        blocks, trees, is_open[:, : 2 ** (depth + 1)], seeds
                    )
        finally:
            blocks.unpersist()
            blocks.cleanShuffleDependencies()

    def _grow_upper_levels(
        self, trees: np.ndarray, seeds: Sequence[Seed]
    ) -> np.ndarray:
        """Grow shallow trees using histogram subtraction. Return cumulative sampled row counts per bin."""
        n_levels, cum_rows = depth_limit(trees), 0
        batch_size = max(1, _TASK_HISTOGRAM_BYTES // self._histogram_bytes(2**n_levels))
        for tree_ids in batched(range(len(trees)), batch_size):
            totals = {
                tree_id: np.zeros((2, sum(self.widths), 2**n_levels))
                for tree_id in tree_ids
            }
            open_nodes = {tree_id: np.array([1]) for tree_id in tree_ids}
            for depth in range(1, n_levels + 1):
                to_count = {
                    i: node_ids[~mark_larger_siblings(node_ids, trees["n_rows"][i])]
                    for i, node_ids in open_nodes.items()
                }
                for (tree_id, offset), histograms in self._count(
                    trees, to_count, seeds, lambda total: total
                ).items():
                    totals[tree_id][
                        ..., to_count[tree_id][offset : offset + _NODES_PER_MESSAGE]
                    ] = histograms
                for tree_id, nodes in open_nodes.items():
                    tree_totals, derived = totals[tree_id], np.setdiff1d(
                        nodes, to_count[tree_id]
                    )
                    tree_totals[..., derived] = (
                        tree_totals[..., derived // 2] - tree_totals[..., derived ^ 1]
                    )
                    record_splits(
                        trees[tree_id],
                        nodes,
                        split_totals(tree_totals[..., nodes], self.widths),
                    )
                level = np.arange(2**depth, 2 ** (depth + 1))
                open_nodes = {
                    i: node_ids
                    for i in tree_ids
                    if len(node_ids := level[trees["n_rows"][i, level] > 1])
                }
                if not open_nodes:
                    break
            cum_rows = cum_rows + sum(
                tree_totals[0, :, 1] for tree_totals in totals.values()
            )
        return cum_rows

    def _regrouped(self, feature: int, cum_rows: np.ndarray) -> RDD:
        """Range-partition the rows evenly by a feature and cache one block per partition.

        Hot bins are spread by key hash. Other bins stay intact, or all their nodes would span partitions.
        """
        n_tasks = compute_num_tasks(self.blocks.context, self.n_rows)
        bounds = np.append(0, cum_rows) / cum_rows[-1] * n_tasks
        fractions = np.diff(bounds)
        spans = np.where(fractions > _HOT_BIN_FRACTION, fractions, 0)
        starts = bounds[:-1] + (fractions - spans) / 2

        def route_rows(arrays: tuple) -> Iterator[tuple]:
            block = Block(*arrays)
            bins = block.bins[feature]
            tasks = (
                (starts[bins] + spans[bins] * (block.keys / 2.0**64))
                .astype(int)
                .clip(max=n_tasks - 1)
            )
            order = tasks.argsort(kind="stable")
            targets, offsets = np.unique(tasks[order], return_index=True)
            for task, task_rows in zip(targets.tolist(), np.split(order, offsets[1:])):
                yield task, tuple(take(block, task_rows))

        def merge_partition(records: Iterable[tuple]) -> Iterator[tuple]:
            if blocks := [arrays for _, arrays in records]:
                block = concat_blocks(blocks)
                blocks.clear()
                yield tuple(take(block, np.lexsort((block.keys, block.bins[feature]))))

        return cache_unbatched(
            self.blocks.flatMap(route_rows)
            .partitionBy(n_tasks, int)
            .mapPartitions(merge_partition)
        )

    def _advance(
        self, blocks: RDD, trees: np.ndarray, is_open: np.ndarray, seeds: Sequence[Seed]
    ) -> np.ndarray:
        """Split one level's open nodes in one pass over repartitioned blocks, and return the next open-node mask.

        A node contained in one partition has its subtree grown locally. Other nodes shuffle their
        histograms or, if they are small, their rows, in which case the reducer grows the subtree.
        """
        widths = self.widths
        max_depth = depth_limit(trees)
        tree_ids = np.flatnonzero(is_open.any(axis=1)).tolist()
        broadcast_state = blocks.context.broadcast(
            (trees[:, : is_open.shape[1]], is_open)
        )

        def map_block(arrays: tuple) -> Iterator[tuple]:
            partial_trees, open_mask = broadcast_state.value
            for tree_id, sample in zip(
                tree_ids,
                draw_poisson_weights(
                    Block(*arrays), [seeds[tree_id] for tree_id in tree_ids]
                ),
            ):
                sizes = partial_trees[tree_id]["n_rows"]
                local_nodes = {}
                small_nodes = {}
                large_nodes = {}
                for node, rows in sorted(
                    find_node_rows(
                        partial_trees[tree_id],
                        sample,
                        np.flatnonzero(open_mask[tree_id]),
                    ).items()
                ):
                    distributed_nodes = (
                        small_nodes
                        if sizes[node] <= _ROWS_PER_HISTOGRAM
                        else large_nodes
                    )
                    (
                        local_nodes
                        if sample.weights[rows].sum() == sizes[node]
                        else distributed_nodes
                    )[node] = rows
                if local_nodes:
                    yield ("grown", tree_id, 0), grow_branches(
                        *gather_node_rows(sample, local_nodes),
                        max_depth,
                        widths,
                        subtract=True,
                    )
                for kind, rows_by_node in (
                    ("rows", small_nodes),
                    ("totals", large_nodes),
                ):
                    for group_id, group_rows in groupby(
                        rows_by_node.items(), lambda item: item[0] // _NEIGHBOURS
                    ):
                        group_rows = dict(group_rows)
                        (block, nodes), level = gather_node_rows(
                            sample, group_rows
                        ), np.array(list(group_rows))
                        if kind == "rows":
                            # Replace the keys with node IDs: keys are not needed after sampling and compress poorly.
                            yield (kind, tree_id, group_id), tuple(
                                block._replace(keys=nodes)
                            )
                        else:
                            histograms = concat_histograms(
                                block, level.searchsorted(nodes), len(level), widths
                            )
                            yield (kind, tree_id, group_id), (level, histograms)

        def reduce_group(group: tuple) -> Iterator[tuple]:
            (kind, tree_id, _), payloads = group
            if kind == "totals":
                level, totals = reduce(add_totals, payloads)
                yield tree_id, level, split_totals(totals, widths), True
            elif kind == "rows":
                block = concat_blocks(payloads)
                yield tree_id, *grow_branches(
                    block, block.keys, max_depth, widths
                ), False
            else:
                yield from ((tree_id, *subtrees, False) for subtrees in payloads)

        messages = blocks.flatMap(map_block).groupByKey(blocks.getNumPartitions())
        still_open = np.zeros(trees.shape, bool)
        for tree_id, node_ids, nodes, has_open_children in _collect_and_clean_shuffle(
            messages.flatMap(reduce_group)
        ):
            if has_open_children:
                record_splits(trees[tree_id], node_ids, nodes)
                still_open[tree_id, [2 * node_ids, 2 * node_ids + 1]] = True
            else:
                trees[tree_id, node_ids] = nodes
        broadcast_state.destroy()
        return still_open & (trees["n_rows"] > 1)

    def to_model(
        self, trees: np.ndarray, weights: Sequence[float] | None = None
    ) -> TreeEnsemble:
        """Convert trained trees into a model that scores unbinned rows."""
        trees = trees.copy()
        for feature, edges in enumerate(self.edges):
            uses_feature = (trees["gain"] > 0) & (trees["feature"] == feature)
            trees["threshold"][uses_feature] = edges[
                trees["threshold"][uses_feature].astype(int)
            ]
        return TreeEnsemble(self.features, self.effects, trees, weights)
