"""Model training, inference and monitoring on a stream of ``image_id, split, pixels``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.folders import exists, write_atomically
from trendlearn.functions.vectors import (
    is_complete,
    pack_features,
    to_matrix,
    to_packed,
)
from trendlearn.images import PIXELS, held_out_split, train_split
from trendlearn.operators.metrics import confusion_counts, confusion_matrix
from trendlearn.operators.neighbours import ExactIndex
from trendlearn.operators.pca import COMPONENTS_SCHEMA, Components, moments
from trendlearn.operators.tree import ProjectedTree
from trendlearn.operators.voting import vote
from trendlearn.runtime import cached, checkpoint, ensure_parallelism
from trendlearn.sources.digits import filter_complete_images
from trendlearn.sources.versioned import VersionedTable
from trendlearn.streaming.job import StreamJob


class StreamingPCA(StreamJob):
    """Fits PCA incrementally on all training images and saves the components after each batch.

    The state holds the accumulated moments, so its size is independent of the number of images.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: int) -> None:
        super().__init__(spark, folder)
        self.dimension = dimension
        self.components = VersionedTable(
            spark, f"{folder}/components", COMPONENTS_SCHEMA
        )
        self.moments = VersionedTable(
            spark, f"{folder}/moments", "dim bigint, sums binary"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return train_split(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        moment_sums = moments(
            filter_complete_images(ensure_parallelism(batch_df, "image_id"))
        )
        if self.moments.versions:
            moment_sums += to_matrix(
                self.moments.latest().toArrow().sort_by("dim")["sums"]
            )
        components = Components.from_moments(moment_sums, self.dimension)
        self.components.write(components.as_row(self.spark), batch_id)
        arrow_table = pa.table(
            {"dim": np.arange(len(moment_sums)), "sums": to_packed(moment_sums)}
        )
        self.moments.write(self.spark.createDataFrame(arrow_table), batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.moments.has(batch_id)

    def result(self) -> DataFrame:
        components = Components.from_row(self.components.latest())
        n_images = F.lit(components.count).cast("bigint").alias("n_images")
        return components.variance_table(self.spark).select(
            "component", n_images, "variance"
        )


class StreamingKnnClassifier(StreamJob):
    """Appends a k-NN ``prediction`` for each test image, using a fixed, labelled training set.

    Images with missing pixels get a null prediction. The first run projects ``train`` and saves it
    with its PCA components; later runs search the saved training set.
    """

    def __init__(
        self, spark: SparkSession, folder: str, train: DataFrame, dimension: int, k: int
    ) -> None:
        super().__init__(spark, folder)

        def fit_and_save(staging_path: str) -> None:
            with cached(pack_features(train)) as features_df:
                components = Components.fit(features_df, dimension)
                components.as_row(spark).write.parquet(f"{staging_path}/components")
                components.project(features_df).write.parquet(f"{staging_path}/train")

        model_path = f"{folder}/model"
        if not exists(spark, model_path):
            write_atomically(spark, model_path, fit_and_save)
        self.k = k
        self.components = Components.from_row(
            spark.read.parquet(f"{model_path}/components")
        )
        self.index = ExactIndex(spark.read.parquet(f"{model_path}/train"), k)
        self.predictions = VersionedTable(
            spark, f"{folder}/predictions", "image_id bigint, prediction int"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        features = F.when(is_complete(F.col("pixels"), PIXELS), F.col("pixels"))
        return held_out_split(stream_df).select("image_id", features.alias("features"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        projected_df = checkpoint(self.components.project(batch_df))
        predictions_df = vote(
            self.index.search(projected_df.where(F.isnotnull("features"))), self.k
        )
        invalid_df = projected_df.where(F.isnull("features")).select("image_id")
        self.predictions.write(
            predictions_df.unionByName(invalid_df, allowMissingColumns=True), batch_id
        )

    def has_applied(self, batch_id: int) -> bool:
        return self.predictions.has(batch_id)

    def result(self) -> DataFrame:
        return self.predictions.appended()


class TreeMonitor(StreamJob):
    """Maintains a decision tree's cumulative confusion matrix on labelled test images.

    The first run fits the tree on ``train`` and saves it; later runs load the saved model.
    """

    def __init__(
        self, spark: SparkSession, folder: str, train: DataFrame, labels: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.labels = labels
        model_path = f"{folder}/model"
        if exists(spark, model_path):
            self.model = ProjectedTree.load(spark, model_path)
        else:
            with cached(pack_features(train)) as features_df:
                self.model = ProjectedTree.fit(features_df)
            self.model.save(spark, model_path)
        self.matrix = VersionedTable(
            spark,
            f"{folder}/matrix",
            "label int, prediction int, n_images bigint, support bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_complete_images(held_out_split(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = confusion_counts(
            self.model.predict(batch_df).join(self.labels, "image_id")
        )
        counts_df = self.matrix.latest().drop("support").unionByName(batch_counts_df)
        self.matrix.write(confusion_matrix(counts_df), batch_id)

    def has_applied(self, batch_id: int) -> bool:
        return self.matrix.has(batch_id)

    def result(self) -> DataFrame:
        return self.matrix.latest()
