"""A random forest that is trained with Spark ML and evaluated as a plain SQL expression.

As an expression it can score the elements of an array, so rows need not be exploded and regrouped.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.llm.arrays import bind, array_literal
from orderlake.sources.scratch import ScratchDir

_NODE_TYPE = "struct<feature int, threshold double, low int, high int, share double>"


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a flat list of nodes. Each leaf points to itself."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        max_examples: int,
        num_trees: int = 24,
        max_depth: int = 10,
        seed: int = 0,
    ) -> Self:
        """Train a forest to predict a boolean ``label`` from ``features``, an array of doubles.

        At most ``max_examples`` distinct examples are used, sampled by hash.
        """
        spark = train_df.sparkSession
        row_hash = F.xxhash64(F.lit(seed), "features", "label")
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        with ScratchDir(spark, "forest") as scratch:
            sample_df = scratch.keep(
                train_df.distinct().orderBy(row_hash).limit(max_examples)
            )
            if sample_df.select("label").distinct().count() < 2:
                raise ValueError("a forest needs examples of both labels")
            vectorized_df = sample_df.select(
                array_to_vector("features").alias("features"),
                F.col("label").cast("double"),
            )
            classifier.fit(vectorized_df).save(scratch.path("model"))
            nodes_df = spark.read.parquet(scratch.path("model/data")).select(
                "treeID", "nodeData.*"
            )
            rows = nodes_df.orderBy("treeID", "id").collect()
        roots = [i for i, row in enumerate(rows) if row.id == 0]
        return cls(
            [_convert_node(row, roots[row.treeID]) for row in rows], roots, max_depth
        )

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability, averaged over the leaf reached in each tree."""

        def predict(nodes: Column, values: Column) -> Column:
            def select_child(node: Column, _level: Column) -> Column:
                goes_left = values[node["feature"]] <= node["threshold"]
                return nodes[F.when(goes_left, node["low"]).otherwise(node["high"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                levels = F.sequence(F.lit(1), F.lit(self.depth))
                return acc + F.aggregate(levels, nodes[root], select_child)["share"]

            return F.aggregate(
                array_literal(self.roots, "int"), F.lit(0.0), add_tree_score
            ) / len(self.roots)

        return bind(
            array_literal(self.nodes, _NODE_TYPE),
            lambda nodes: bind(features, lambda values: predict(nodes, values)),
        )


def _convert_node(node: Row, root_index: int) -> dict:
    is_leaf = node.leftChild < 0
    return {
        "feature": 0 if is_leaf else node.split.featureIndex,
        "threshold": 0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0],
        "low": root_index + (node.id if is_leaf else node.leftChild),
        "high": root_index + (node.id if is_leaf else node.rightChild),
        "share": node.impurityStats[1] / (sum(node.impurityStats) or 1),
    }
