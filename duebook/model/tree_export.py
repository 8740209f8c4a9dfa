"""Export trained trees through MLlib's model file format, so they score, save and load like native MLlib models."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.param import Params
from pyspark.sql import SparkSession

from duebook.model.trees import Tree
from duebook.session import run_concurrently, create_small_dataframe
from duebook.sources.files import HadoopPath
from duebook.sources.scratch import create_work_folder

NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, "
    "leftChild int, rightChild int, featureIndex int, threshold double"
)
NODE_DATA_EXPR = """struct(
    id, prediction, impurity, impurityStats, rawCount, gain, leftChild, rightChild,
    struct(featureIndex, array(threshold) AS leftCategoriesOrThreshold, -1 AS numCategories) AS split) AS nodeData"""

# A node's prediction, impurity and impurity statistics.
type Summary = tuple[float, float, list[float]]


class LazyForestModel(RandomForestClassificationModel):
    """A forest whose `trees` is a property, so PySpark does not spend seconds eagerly wrapping each tree in Python."""

    @property
    def trees(self):
        return super().trees


def to_forest_model(
    spark: SparkSession, trees: Sequence[Tree], n_features: int, params: Params
) -> LazyForestModel:
    """Convert trees to an MLlib random forest with `n_features` features, recording the training `params`."""

    def summarize_node(tree: Tree, node: int) -> Summary:
        (count, n_paid), paid_rate = tree.totals[node], tree.mean(node)
        return (
            float(paid_rate > 0.5),
            2 * paid_rate * (1 - paid_rate),
            [count - n_paid, n_paid],
        )

    class_names = (
        "classification.RandomForestClassificationModel",
        "classification.DecisionTreeClassificationModel",
    )
    path = _write(
        spark,
        [(tree, 1.0) for tree in trees],
        n_features,
        params,
        class_names,
        summarize_node,
    )
    # Bypass the Python reader, which would build the base model and eagerly wrap every tree.
    forest = LazyForestModel(RandomForestClassificationModel.read()._jread.load(path))
    return params._copyValues(forest)


def to_gbt_model(
    spark: SparkSession,
    trees: Sequence[tuple[Tree, float]],
    n_features: int,
    params: Params,
) -> GBTClassificationModel:
    """Convert weighted trees to an MLlib GBT model. Node variance is NaN, as scores and importances do not use it."""

    def summarize_node(tree: Tree, node: int) -> Summary:
        return tree.mean(node), math.nan, [*tree.totals[node], math.nan]

    class_names = (
        "classification.GBTClassificationModel",
        "regression.DecisionTreeRegressionModel",
    )
    return GBTClassificationModel.load(
        _write(spark, trees, n_features, params, class_names, summarize_node)
    )


def _write(
    spark: SparkSession,
    trees: Sequence[tuple[Tree, float]],
    n_features: int,
    params: Params,
    class_names: tuple[str, str],
    summarize_node: Callable[[Tree, int], Summary],
) -> str:
    common = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": params.uid,
        "paramMap": {},
        "defaultParamMap": {},
    }
    model_metadata, tree_metadata = (
        common | {"class": f"org.apache.spark.ml.{name}"} for name in class_names
    )
    param_map = {param.name: value for param, value in params.extractParamMap().items()}
    model_metadata |= {
        "paramMap": param_map,
        "numFeatures": n_features,
        "numClasses": 2,
        "numTrees": len(trees),
    }

    tree_rows, node_rows = [], []
    for tree_id, (tree, weight) in enumerate(trees):
        tree_rows.append((tree_id, json.dumps(tree_metadata), weight))
        node_ids = {node: node_id for node_id, node in enumerate(sorted(tree.totals))}
        for node, node_id in node_ids.items():
            split_fields = -1.0, -1, -1, -1, 0.0
            if split := tree.splits.get(node):
                split_fields = (
                    tree.gain(node),
                    node_ids[2 * node],
                    node_ids[2 * node + 1],
                    split.entry,
                    split.threshold,
                )
            node_rows.append(
                (
                    tree_id,
                    node_id,
                    *summarize_node(tree, node),
                    int(tree.totals[node][0]),
                    *split_fields,
                )
            )

    path = create_work_folder(spark, "trees")
    HadoopPath(spark, f"{path}/metadata/part-00000").create_json(model_metadata)
    trees_df = create_small_dataframe(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).coalesce(1)
    nodes_df = (
        create_small_dataframe(spark, node_rows, NODE_SCHEMA)
        .selectExpr("treeID", NODE_DATA_EXPR)
        .coalesce(1)
    )
    run_concurrently(
        spark,
        [
            lambda: trees_df.write.parquet(f"{path}/treesMetadata"),
            lambda: nodes_df.write.parquet(f"{path}/data"),
        ],
    )
    return path
