"""Scoring, inspection and persistence for fitted regression tree ensembles."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.columns import quoted
from hearthcast.models.effects import AREA_EFFECT, TYPE_EFFECT, CategoryEffects
from hearthcast.models.tree_arrays import (
    NODE_DTYPE,
    to_feature_major,
    depth_limit,
    empty_trees,
    predict,
    pruned,
    weighted_median,
)
from hearthcast.schema import AREA, INFORMATION, PREDICTION
from hearthcast.storage import write_table

_METADATA_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.string()),
        "n_trees": pa.int32(),
        "max_depth": pa.int32(),
        "weights": pa.list_(pa.float64()),
    }
)


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the numeric features and attached effect columns into the trees' feature vector."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in (*features, AREA_EFFECT, TYPE_EFFECT))})"
    )


@dataclass(frozen=True)
class TreeEnsemble:
    """Regression trees fitted on the numeric features, area and dwelling type.

    Attributes:
        trees: one node array per tree, in binary heap layout. Their size depends only on tree count
            and depth, not on data volume, so they are broadcast.
        weights: tree weights for predicting the weighted median. If None, the model predicts the mean.
    """

    features: tuple[str, ...]
    effects: CategoryEffects
    trees: np.ndarray
    weights: Sequence[float] | None = None

    @property
    def _names(self) -> pa.Array:
        return pa.array([*self.features, AREA, INFORMATION])

    def pruned(self, max_depth: int) -> Self:
        """Return a copy pruned to ``max_depth``. Splits are greedy, so this matches training at that depth."""
        return replace(self, trees=pruned(self.trees, max_depth))

    def formula(self) -> Column:
        """Return the prediction expression for rows with effects attached; null if any feature is null."""
        if not len(self.trees):
            return F.lit(None).cast("double")
        broadcast_trees = self.effects.spark.sparkContext.broadcast(self.trees)
        weights = None if self.weights is None else np.array(self.weights)

        @F.arrow_udf("double")
        def score(batch: pa.Array) -> pa.Array:
            values = to_feature_major([batch])
            tree_preds = np.array(
                [predict(tree, values) for tree in broadcast_trees.value]
            )
            preds = (
                tree_preds.mean(axis=0)
                if weights is None
                else weighted_median(tree_preds, weights)
            )
            return pa.array(
                preds.clip(tree_preds.min(axis=0), tree_preds.max(axis=0)),
                mask=np.isnan(values).any(axis=0),
            )

        return score(feature_array(self.features))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to panel rows."""
        return (
            self.effects.attach(df)
            .withColumn(PREDICTION, self.formula())
            .drop(AREA_EFFECT, TYPE_EFFECT)
        )

    def nodes(self) -> DataFrame:
        """Return one row per node. Node n routes values above its threshold to node 2n + 1 and the rest to 2n."""
        node_mask = self.trees["n_rows"] > 0
        node_mask[:, 1] = True
        tree_no, node_no = np.nonzero(node_mask)
        nodes = self.trees[node_mask]
        is_leaf = nodes["gain"] == 0
        columns = {
            "tree_no": tree_no.astype(np.int32),
            "node_no": node_no.astype(np.int32),
            "depth": np.log2(node_no).astype(np.int32),
            "feature": self._names.take(
                pa.array(nodes["feature"].copy(), mask=is_leaf)
            ),
            "threshold": pa.array(nodes["threshold"].copy(), mask=is_leaf),
            **{name: nodes[name].copy() for name in ("n_rows", "prediction", "gain")},
        }
        return self.effects.spark.createDataFrame(pa.table(columns))

    def importances(self) -> DataFrame:
        """Rank features by their share of the squared error reduction, averaged over the trees."""
        n_features = len(self._names)
        splits_by_tree = [
            tree[tree["gain"] > 0] for tree in self.trees if tree["gain"].any()
        ]
        importances = np.zeros(n_features)
        split_counts = np.zeros(n_features, np.int64)
        for nodes in splits_by_tree:
            importances += (
                np.bincount(nodes["feature"], nodes["gain"], n_features)
                / nodes["gain"].sum()
                / len(splits_by_tree)
            )
            split_counts += np.bincount(nodes["feature"], minlength=n_features)
        table = pa.table(
            {
                "feature": self._names,
                "importance": importances,
                "n_splits": split_counts,
            }
        )
        ranked = table.sort_by([("importance", "descending"), ("feature", "ascending")])
        ranks = pa.array(range(1, n_features + 1), pa.int32())
        return self.effects.spark.createDataFrame(ranked.add_column(0, "rank", ranks))

    def save(self, path: str) -> DataFrame:
        """Write the model as Parquet tables in a new directory and return the nodes table."""
        write_table(self.effects.terms(), f"{path}/effects")
        nodes_df = write_table(self.nodes(), f"{path}/nodes")
        # Metadata is written last and read first, so a partially saved model cannot be loaded.
        metadata = [
            [self.features],
            [len(self.trees)],
            [depth_limit(self.trees)],
            [self.weights],
        ]
        write_table(
            self.effects.spark.createDataFrame(
                pa.table(metadata, schema=_METADATA_SCHEMA)
            ),
            f"{path}/layout",
        )
        return nodes_df

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        features, n_trees, max_depth, weights = spark.read.parquet(
            f"{path}/layout"
        ).first()
        effects = CategoryEffects.from_terms(spark.read.parquet(f"{path}/effects"))
        model = cls(tuple(features), effects, empty_trees(n_trees, max_depth), weights)
        nodes = spark.read.parquet(f"{path}/nodes").toArrow()
        node_indices = nodes["tree_no"].to_numpy(), nodes["node_no"].to_numpy()
        for name in NODE_DTYPE.names:
            values = (
                pc.index_in(nodes[name], model._names)
                if name == "feature"
                else nodes[name]
            )
            model.trees[name][node_indices] = values.fill_null(0).to_numpy()
        return model
