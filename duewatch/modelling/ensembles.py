"""Convert trees trained on binned data to their scoring and storage formats."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from duewatch.modelling.design import INPUTS_COL
from duewatch.modelling.histograms import Recipe, Route, Tree, is_flipped
from duewatch.sources import files
from duewatch.sources.scratch import shared_folder

# Scoring and feature importances need only a node's weight, mean and gain, so variance is not stored.
_NODE_DATA_SQL = """struct(
    int(id) AS id, value AS prediction, 0D AS impurity,
    array(weight, weight * value, weight * value * value) AS impurityStats, n_rows AS rawCount,
    gain, int(leftChild) AS leftChild, int(rightChild) AS rightChild,
    struct(
        int(feature) AS featureIndex, array(bound) AS leftCategoriesOrThreshold,
        if(is_binary, 2, -1) AS numCategories
    ) AS split
) AS nodeData"""


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees that split on bin indices, with the bin ``edges`` of each feature."""

    spark: SparkSession
    trees: Sequence[Tree]
    edges: np.ndarray
    recipe: Recipe


def to_routes(ensemble: Ensemble) -> list[Route]:
    """Convert the trees to the array format used by ``histograms.compute_staged_margins``."""
    is_binary = ensemble.recipe.is_binary

    def to_route(tree: Tree) -> Route:
        nodes = _build_node_arrays(tree, ensemble)
        feature = nodes["feature"]
        threshold = nodes["bound"]
        is_categorical = nodes["is_binary"]
        indicator_cols = (
            len(is_binary) + 2 * (is_binary.cumsum()[feature] - 1) + (threshold == 1)
        )
        children = np.column_stack([nodes["leftChild"], nodes["rightChild"]])
        return Route(
            columns=np.where(is_categorical, indicator_cols, feature),
            bounds=np.where(is_categorical, 0.5, threshold),
            children=np.where(children < 0, nodes["id"][:, None], children),
            margins=tree.weight * nodes["value"],
            depth=len(tree.levels),
        )

    return list(map(to_route, ensemble.trees))


def to_mllib_model(ensemble: Ensemble) -> GBTClassificationModel:
    """Convert to an MLlib model via temporary files, as MLlib only loads prebuilt trees from storage."""
    spark = ensemble.spark
    trees = ensemble.trees
    edges = ensemble.edges
    recipe = ensemble.recipe

    def build_metadata(class_name: str, params: dict, **sizes: int) -> dict:
        base_fields = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"trees_{uuid4().hex}",
        }
        param_maps = {
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
        }
        return {
            "class": f"org.apache.spark.ml.{class_name}",
            **base_fields,
            **param_maps,
            **sizes,
        }

    nodes = pa.concat_tables(
        [pa.table(_build_node_arrays(tree, ensemble)) for tree in trees]
    ).combine_chunks()
    tree_metadata_json = json.dumps(
        build_metadata("regression.DecisionTreeRegressionModel", {})
    )
    trees_metadata = {
        "treeID": pa.array([tree.number for tree in trees], pa.int32()),
        "metadata": [tree_metadata_json] * len(trees),
        "weights": [float(tree.weight) for tree in trees],
    }
    params = {
        "featuresCol": INPUTS_COL,
        "predictionCol": "",
        "maxIter": recipe.trees,
        "maxDepth": recipe.depth,
        "stepSize": float(recipe.learning_rate),
        "subsamplingRate": float(recipe.row_fraction),
        "featureSubsetStrategy": str(float(recipe.column_fraction)),
        "minWeightFractionPerNode": float(recipe.min_leaf_share * recipe.row_fraction),
        "minInfoGain": float(recipe.min_gain),
        "seed": recipe.seed,
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    tables = {
        "data": spark.createDataFrame(nodes).selectExpr(
            "int(treeID) AS treeID", _NODE_DATA_SQL
        ),
        "treesMetadata": spark.createDataFrame(pa.table(trees_metadata)),
    }
    temp_dir = files.OwnedFolder(spark, shared_folder(spark), "trees")
    try:
        for name, df in tables.items():
            df.coalesce(1).write.parquet(files.join(temp_dir.path, name))
        files.write_json(
            spark, files.join(temp_dir.path, "metadata", "part-00000"), model_metadata
        )
        return GBTClassificationModel.load(temp_dir.path)
    finally:
        temp_dir.remove()


def _build_node_arrays(tree: Tree, ensemble: Ensemble) -> dict[str, np.ndarray]:
    """Build one array per node field. Rows go left if value <= ``bound`` (== for categoricals)."""
    nodes = tree.nodes
    is_internal = nodes["low"] > 0
    is_binary = ensemble.recipe.is_binary[nodes["feature"]]
    flipped = np.zeros(len(nodes), bool)
    flipped[is_internal] = is_flipped(
        tree, np.flatnonzero(is_internal), ensemble.recipe
    )
    return {
        "treeID": np.full(len(nodes), tree.number),
        "id": np.arange(len(nodes)),
        **{
            name: nodes[name].copy()
            for name in ("feature", "n_rows", "weight", "value", "gain")
        },
        "leftChild": np.where(is_internal, nodes["low"] + flipped, -1),
        "rightChild": np.where(is_internal, nodes["low"] + ~flipped, -1),
        "bound": np.where(
            is_binary, flipped, ensemble.edges[nodes["feature"], nodes["cut"]]
        ),
        "is_binary": is_binary,
    }
