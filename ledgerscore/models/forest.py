"""Random forests stored as node tables, trained with MLlib and evaluated on executors over Arrow batches."""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscore.errors import InvalidModelError
from ledgerscore.models.training_set import TrainingSet
from ledgerscore.runtime import shared_folder, create_small_df
from ledgerscore.schema import DEFAULT_SEED, LABEL
from ledgerscore.sources import files
from ledgerscore.sources.tables import SCHEMAS

FOREST = "random_forest"

# Forest size is bounded by hyperparameters, not data volume: 100 trees of depth 10 have at most 204,700 nodes.
MAX_NODES = 2_000_000


class Forest:
    """An ensemble of binary trees. Values at or below a node's threshold go left, and node 0 is each tree's root."""

    family = FOREST

    def __init__(self, spark: SparkSession, nodes: pd.DataFrame):
        self.spark = spark
        self.nodes = nodes.sort_values(["tree_no", "node_no"], ignore_index=True)
        self._roots = np.flatnonzero(self.nodes.node_no == 0)
        if (
            self.nodes.empty
            or self.nodes.isna().any(axis=None)
            or len(self._roots) != self.nodes.tree_no.nunique()
        ):
            raise InvalidModelError(
                "A forest needs at least one tree, a root in each and no gaps in its nodes"
            )
        self._children = self._link_children()
        self._depths = self._measure_depths()

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> "Forest":
        """Load a forest from a node table, enforcing ``MAX_NODES`` so that it fits in executor memory."""
        arrow_table = nodes_df.limit(MAX_NODES + 1).toArrow()
        if arrow_table.num_rows > MAX_NODES:
            raise InvalidModelError(f"The forest has more than {MAX_NODES:,} nodes")
        return cls(nodes_df.sparkSession, arrow_table.to_pandas())

    def to_table(self) -> DataFrame:
        """Return the nodes as a Spark DataFrame."""
        schema = StructType.fromDDL(SCHEMAS["model_trees"])
        return self.spark.createDataFrame(
            pa.Table.from_pandas(self.nodes[schema.names]), schema
        ).coalesce(1)

    @property
    def features(self) -> list[str]:
        """The features used in at least one split."""
        return sorted(self.nodes.feature[~self.nodes.is_leaf].unique())

    @property
    def base_probability(self) -> float:
        """The baseline prediction before any split: the mean ``risk_share`` of the root nodes."""
        return float(self.nodes.risk_share[self._roots].mean())

    def probability(self) -> Column:
        """Return the mean ``risk_share`` of the leaves that a customer reaches."""
        return self._walk(with_credits=False)[0]

    def attribution(self) -> Column:
        """Return an array of the probability followed by a signed contribution for each of ``features``.

        Each split on the decision path attributes the change in ``risk_share`` to its feature, so the
        contributions sum to the probability minus ``base_probability``.
        """
        return self._walk(with_credits=True)

    def _walk(self, with_credits: bool) -> Column:
        """Traverse each tree level by level in a vectorised UDF, adding feature contributions if ``with_credits``.

        Spark cannot compile thousands of nested conditions, and a join per level would shuffle
        every customer once per tree.
        """
        features = self.features
        if not features:
            return F.lit([self.base_probability])
        broadcast_trees = self.spark.sparkContext.broadcast(
            (
                list(
                    zip(
                        self._roots,
                        pd.Series(self._depths).groupby(self.nodes.tree_no).max(),
                    )
                ),
                pd.Index(features).get_indexer(self.nodes.feature).clip(min=0),
                self.nodes.threshold.to_numpy(),
                self._children.ravel(),
                self.nodes.risk_share.to_numpy(),
            )
        )

        @F.arrow_udf("array<double>")
        def walk_trees(*columns: pa.Array) -> pa.Array:
            roots_and_depths, feature_idx, threshold, children, risk_share = (
                broadcast_trees.value
            )
            n_rows = len(columns[0])
            inputs = np.concatenate(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            row_idx = np.arange(n_rows)
            feature_offsets = feature_idx * n_rows
            totals = np.zeros((1 + with_credits * len(columns), n_rows))
            for root, depth in roots_and_depths:
                node = np.full(n_rows, root)
                for _ in range(depth):
                    flat_idx = feature_offsets[node] + row_idx
                    parent = node
                    node = children[2 * node + (inputs[flat_idx] > threshold[node])]
                    if with_credits:
                        totals[1:].ravel()[flat_idx] += (
                            risk_share[node] - risk_share[parent]
                        )
                totals[0] += risk_share[node]
            offsets = np.arange(0, totals.size + 1, len(totals), dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, totals.T.ravel() / len(roots_and_depths)
            )

        return walk_trees(*features)

    def _link_children(self) -> np.ndarray:
        """Return the row indices of each node's left and right children. Leaves point to themselves."""
        nodes = self.nodes
        node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        if not node_index.is_unique:
            raise InvalidModelError(
                "A tree of the forest has two nodes with one number"
            )
        child_keys = [
            pd.MultiIndex.from_frame(nodes[["tree_no", side]])
            for side in ("left_no", "right_no")
        ]
        children = np.column_stack(
            [
                np.where(nodes.is_leaf, nodes.index, node_index.get_indexer(keys))
                for keys in child_keys
            ]
        )
        if (children < 0).any():
            raise InvalidModelError(
                "A node of the forest names a child that is missing"
            )
        return children

    def _measure_depths(self) -> np.ndarray:
        depths = np.full(len(self.nodes), -1)
        is_split = ~self.nodes.is_leaf.to_numpy()
        frontier, depth = self._roots, 0
        while len(frontier):
            if (depths[frontier] >= 0).any():
                raise InvalidModelError(
                    "A tree of the forest leads back to one of its own nodes"
                )
            depths[frontier] = depth
            frontier = np.unique(self._children[frontier[is_split[frontier]]])
            depth = depth + 1
        return depths


@dataclass(frozen=True)
class ForestCandidate:
    """Random forest hyperparameters. Trees are bootstrapped and consider ``sqrt(n_features)`` features per split."""

    family: ClassVar[str] = FOREST

    n_trees: int = 100
    max_depth: int = 10
    seed: int = DEFAULT_SEED

    def fit(self, training_set: TrainingSet) -> Forest:
        """Train the forest as a regression on the 0/1 label.

        For a binary label, variance ranks splits exactly as Gini impurity does. MLlib's classifier is avoided because
        it merges sibling leaves that predict the same class, discarding the probabilities needed for scoring.
        """
        spark = training_set.vectors.sparkSession
        if not training_set.has_both_classes:
            single_leaf = (0, 0, True, "", 0.0, -1, -1, float(training_set.n_risky > 0))
            return Forest.from_table(
                create_small_df(spark, [single_leaf], SCHEMAS["model_trees"])
            )
        regressor = RandomForestRegressor(
            labelCol=LABEL,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
        )
        # PySpark does not expose a fitted tree's nodes, so read them from the saved model's Parquet data.
        with files.folder_for_a_while(
            spark, shared_folder(spark), "forest"
        ) as temp_dir:
            regressor.fit(training_set.vectors).save(f"{temp_dir}/model")
            nodes_df = spark.read.parquet(f"{temp_dir}/model/data").select(
                "treeID", "nodeData.*"
            )
            return Forest.from_table(
                nodes_df.withColumn(
                    "names", F.lit(list(training_set.features))
                ).selectExpr(
                    "bigint(treeID) AS tree_no",
                    "bigint(id) AS node_no",
                    "leftChild < 0 AS is_leaf",
                    "coalesce(get(names, split.featureIndex), '') AS feature",
                    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                    "bigint(leftChild) AS left_no",
                    "bigint(rightChild) AS right_no",
                    "prediction AS risk_share",
                )
            )
