"""Decision tree classifiers trained on principal components using Gini impurity."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.folders import write_atomically
from trendlearn.images import PIXELS
from trendlearn.operators.indexing import (
    MAX_CATEGORIES,
    apply_label_index,
    fit_label_index,
)
from trendlearn.operators.pca import Components
from trendlearn.operators.training import (
    SEED,
    as_ml_vectors,
    predict_null_safe,
    prepare_training_data,
)
from trendlearn.runtime import cached, run_concurrently

TREE_DIMENSION = 28
MAX_DEPTH = 15
MIN_ROWS_PER_CHILD = 30

_NODE_SCHEMA = pa.schema(
    {
        "node_id": pa.int32(),
        "component": pa.int32(),
        "threshold": pa.float64(),
        "n_train": pa.int64(),
        "prediction": pa.int32(),
        "impurity": pa.float64(),
    }
)


def fit_tree(
    train: DataFrame, max_depth: int = MAX_DEPTH, index_features: bool = True
) -> PipelineModel:
    """Fit a label indexer, feature indexer and tree as a pipeline predicting the original labels.

    If ``index_features`` is false, all features are continuous, so every split is a threshold.
    """
    with cached(prepare_training_data(train)[0]) as prepared_df:
        label_indexer = fit_label_index(prepared_df)
        feature_indexer = VectorIndexer(
            inputCol="features",
            outputCol="indexed_features",
            maxCategories=MAX_CATEGORIES,
        )
        tree = DecisionTreeClassifier(
            featuresCol="indexed_features" if index_features else "features",
            labelCol="label_index",
            predictionCol="predicted_index",
            leafCol="leaf_id",
            impurity="gini",
            maxDepth=max_depth,
            minInstancesPerNode=MIN_ROWS_PER_CHILD,
            seed=SEED,
        )
        label_converter = IndexToString(
            inputCol="predicted_index",
            outputCol="prediction",
            labels=label_indexer.labels,
        )
        indexers = (
            [label_indexer, feature_indexer] if index_features else [label_indexer]
        )
        model = Pipeline(stages=[*indexers, tree, label_converter]).fit(prepared_df)
    # Unseen values must not fail scoring. Setting "keep" before fitting would add an extra class.
    for indexer in model.stages[: len(indexers)]:
        indexer.set(indexer.handleInvalid, "keep")
    return model


def predict_with_tree(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Replace ``features`` with each row's ``leaf_id`` and ``prediction``.

    The prediction is cast to the type of ``label``. If that column is missing, the prediction is
    an integer when all classes are digits and a string otherwise.
    """
    passthrough_cols = [name for name in rows.columns if name != "features"]
    if "label" not in passthrough_cols:
        all_digits = set(model.stages[0].labels) <= set(string.digits)
        rows = rows.withColumn(
            "label", F.lit(None).cast("int" if all_digits else "string")
        )
    prediction = F.col("prediction").cast(rows.schema["label"].dataType)
    scored = model.transform(as_ml_vectors(rows))
    return scored.select(*passthrough_cols, F.col("leaf_id").cast("int"), prediction)


def tree_nodes(spark: SparkSession, model: PipelineModel, path: str) -> DataFrame:
    """Save the tree to ``path`` and return its nodes. The model must have no feature indexer.

    The root is node 1. Node i routes rows whose ``component`` value is at most ``threshold`` to
    node 2i, and all other rows to node 2i + 1.
    """
    label_indexer, tree, _ = model.stages
    labels = [int(label) for label in label_indexer.labels]
    # Reading the saved model is the only public way to access a tree's nodes in PySpark.
    tree.save(path)
    nodes_by_id = {
        node["id"]: node for node in spark.read.parquet(f"{path}/data").collect()
    }
    nodes, stack = [], [(1, nodes_by_id[0])]
    while stack:
        node_id, node = stack.pop()
        split_rule = (None, None)
        if node["leftChild"] >= 0:
            split_rule = (
                node["split"].featureIndex + 1,
                node["split"].leftCategoriesOrThreshold[0],
            )
            stack.append((2 * node_id, nodes_by_id[node["leftChild"]]))
            stack.append((2 * node_id + 1, nodes_by_id[node["rightChild"]]))
        prediction = labels[int(node["prediction"])]
        # Recompute impurity from class counts, because Spark saves -1 for nodes it could not split.
        counts = np.array(node["impurityStats"])
        impurity = 1 - np.square(counts / counts.sum()).sum()
        nodes.append(
            (node_id, *split_rule, int(counts.sum()), prediction, float(impurity))
        )
    return spark.createDataFrame(pa.table(list(zip(*nodes)), schema=_NODE_SCHEMA))


@dataclass(frozen=True)
class ProjectedTree:
    """A classifier for raw pixels that applies PCA followed by a decision tree."""

    components: Components
    model: PipelineModel

    @classmethod
    def fit(
        cls, train: DataFrame, dimension: int = TREE_DIMENSION, width: int = PIXELS
    ) -> "ProjectedTree":
        """Fit the PCA model and the tree on labelled images. Scans the input twice."""
        components = Components.fit(train, dimension, width)
        with cached(components.project(train)) as projected:
            return cls(components, fit_tree(projected))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProjectedTree":
        """Load a model written by ``save``."""
        components = Components.from_row(spark.read.parquet(f"{path}/components"))
        return cls(components, PipelineModel.load(f"{path}/tree"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the PCA model, indexers and tree to a new directory."""

        def write(staging_path: str) -> None:
            run_concurrently(
                spark,
                lambda: self.components.as_row(spark).write.parquet(
                    f"{staging_path}/components"
                ),
                lambda: self.model.save(f"{staging_path}/tree"),
            )

        write_atomically(spark, path, write)

    def depth_and_leaves(self) -> tuple[int, int]:
        """Return the tree's depth and leaf count. A single-node tree has depth 0."""
        tree = self.model.stages[-2]
        return tree.depth, (tree.numNodes + 1) // 2

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each component's ``variance_share`` and Gini feature ``importance``."""
        feature_importances = F.lit(
            self.model.stages[-2].featureImportances.toArray().tolist()
        )
        return self.components.variance_table(spark).select(
            "component",
            F.col("share").alias("variance_share"),
            F.element_at(feature_importances, F.col("component")).alias("importance"),
        )

    def predict(self, images: DataFrame) -> DataFrame:
        """Replace ``features`` with ``leaf_id`` and ``prediction``, both null for null features."""
        predict = partial(predict_with_tree, self.model)
        width = len(self.components.loadings)
        return predict_null_safe(predict, self.components.project(images), width)

    def with_label_index(self, rows: DataFrame) -> DataFrame:
        """Add the model's index for each ``label``, or null for labels unseen during training."""
        return apply_label_index(self.model.stages[0], rows)
