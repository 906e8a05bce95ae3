"""Principal component analysis (PCA), fitted from moments aggregated in a single pass.

Unlike Spark ML's ``PCA``, the moments can be updated incrementally, which supports streaming fits.
Sums of integer pixel values are exact, so the fit does not depend on how rows are partitioned.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.vectors import (
    map_batches,
    pack_features,
    scatter,
    to_arrays,
    to_matrix,
)
from trendlearn.images import PIXELS, train_split
from trendlearn.operators.sums import sum_matrices
from trendlearn.runtime import cached, checkpoint

# Values below these thresholds are floating-point noise and are reported as 0.
NEGLIGIBLE_LOADING = 1e-9
NEGLIGIBLE_VARIANCE = 1e-6
NEGLIGIBLE_ERROR = 1e-3

COMPONENTS_SCHEMA = (
    "count bigint, mean array<double>, total_variance double, "
    "variances array<double>, loadings array<array<double>>"
)


def moments(vectors: DataFrame, width: int = PIXELS) -> np.ndarray:
    """Sum the outer products of the ``features`` vectors, each augmented with a trailing 1.

    The last row of the result holds the per-feature sums followed by the vector count.
    """

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.ones((len(batch), width + 1))
        augmented[:, :width] = to_matrix(batch["features"])
        return augmented.T @ augmented

    return sum_matrices(
        vectors.select("features"), sum_outer_products, (width + 1, width + 1)
    )


@dataclass(frozen=True)
class Components:
    """A PCA model whose ``loadings`` rows are the top unit eigenvectors of the sample covariance.

    Each eigenvector's sign is normalised so that its largest-magnitude entry is positive.
    """

    count: int
    mean: np.ndarray
    total_variance: float
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, train: DataFrame, dimension: int, width: int = PIXELS) -> "Components":
        """Fit ``dimension`` components to the ``features`` of ``train``."""
        if not 1 <= dimension <= width:
            raise ValueError(
                f"the dimension must be from 1 to {width}, not {dimension}"
            )
        return cls.from_moments(moments(train, width), dimension)

    @classmethod
    def from_moments(cls, moment_matrix: np.ndarray, dimension: int) -> "Components":
        """Fit components from ``moments``. The result is arbitrary for fewer than two vectors."""
        count = int(moment_matrix[-1, -1])
        sums = moment_matrix[-1, :-1]
        mean = sums / max(count, 1)
        covariance = (moment_matrix[:-1, :-1] - np.outer(sums, mean)) / max(
            count - 1, 1
        )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        variances = eigenvalues[::-1][:dimension]
        loadings = eigenvectors.T[::-1][:dimension]
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
        )
        return cls(
            count=count,
            mean=mean,
            total_variance=float(covariance.trace()),
            variances=np.where(variances < NEGLIGIBLE_VARIANCE, 0.0, variances),
            loadings=loadings * np.sign(largest),
        )

    @classmethod
    def from_row(cls, df: DataFrame) -> "Components":
        """Deserialize a model from the single-row DataFrame produced by ``as_row``."""
        row = df.first()
        if row is None:
            raise ValueError("no components have been saved")
        arrays = {
            name: np.array(row[name]) for name in ("mean", "variances", "loadings")
        }
        return cls(**(row.asDict() | arrays))

    def as_row(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame with ``COMPONENTS_SCHEMA``."""
        fields = {
            name: [np.asarray(value).tolist()] for name, value in asdict(self).items()
        }
        return spark.createDataFrame(pa.table(fields))

    def leading(self, dimension: int) -> "Components":
        """Return a copy of the model with only the first ``dimension`` components."""
        return replace(
            self,
            variances=self.variances[:dimension],
            loadings=self.loadings[:dimension],
        )

    def project(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` with their projection onto the components, preserving nulls.

        The vectors are not mean-centred, which does not affect pairwise distances.
        """
        axes = np.ascontiguousarray(self.loadings.T)

        def project_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            # Multiply each vector separately. In a blocked product the summation order depends on
            # a row's position in the batch, and identical images must give bit-identical results.
            rows = to_matrix(batch["features"].drop_null()).reshape(-1, 1, len(axes))
            return [
                scatter(to_arrays((rows @ axes)[:, 0]), batch["features"].is_valid())
            ]

        return map_batches(vectors, project_batch, "features array<double>")

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return ``component, dim, loading``; empty if fitted on fewer than two vectors."""
        component, dim = np.indices(self.loadings.shape, dtype=np.int32).reshape(2, -1)
        loading = np.where(
            np.abs(self.loadings) < NEGLIGIBLE_LOADING, 0.0, self.loadings
        )
        return self._table(
            spark, component=component + 1, dim=dim, loading=loading.ravel()
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return the explained variance as ``component, variance, share, cumulative_share``.

        The result is empty if the model was fitted on fewer than two vectors.
        """
        variance_df = self._table(
            spark,
            component=np.arange(1, len(self.variances) + 1, dtype=np.int32),
            variance=self.variances,
            so_far=self.variances.cumsum(),
        )
        total = F.lit(self.total_variance)
        return variance_df.select(
            "component",
            "variance",
            F.try_divide("variance", total).alias("share"),
            F.try_divide("so_far", total).alias("cumulative_share"),
        )

    def _table(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        df = spark.createDataFrame(pa.table(columns))
        return df if self.count >= 2 else df.limit(0)


def fit_and_project(
    images: DataFrame, dimension: int, width: int = PIXELS
) -> DataFrame:
    """Fit PCA on the training split and project all images. Scans the input twice."""
    return Components.fit(train_split(images), dimension, width).project(images)


def reduce_images(images: DataFrame, dimension: int) -> DataFrame:
    """Run ``fit_and_project``, caching expensive input and checkpointing the output for reuse."""
    with cached(pack_features(images)) as packed_df:
        return checkpoint(fit_and_project(packed_df, dimension))


def truncate_components(projected: DataFrame, dimension: int) -> DataFrame:
    """Keep the first ``dimension`` features, equivalent to projecting onto fewer components."""
    return projected.withColumn("features", F.slice("features", 1, dimension))


def scale_to_unit_l1(projected: DataFrame) -> DataFrame:
    """Add ``l1_norm`` and normalise ``features`` by it, leaving zero vectors unchanged."""
    norm = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    vectors = projected.withColumns(
        {"l1_norm": norm, "vector": array_to_vector("features")}
    )
    scaled = Normalizer(p=1.0, inputCol="vector", outputCol="scaled").transform(vectors)
    return scaled.withColumn("features", vector_to_array("scaled")).drop(
        "vector", "scaled"
    )


def reconstruction_errors(
    vectors: DataFrame,
    components: Components,
    dimensions: Sequence[int],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the mean squared L2 reconstruction error per number of components and group."""
    last_indices = [dimension - 1 for dimension in dimensions]

    def compute_squared_errors(batch: pa.RecordBatch) -> list[pa.Array]:
        centred = to_matrix(batch["features"]) - components.mean
        explained = np.square(centred @ components.loadings.T).cumsum(axis=1)[
            :, last_indices
        ]
        return [to_arrays(np.square(centred).sum(axis=1, keepdims=True) - explained)]

    errors = map_batches(
        vectors.select(*group_cols, "features"),
        compute_squared_errors,
        "errors array<double>",
        drop="features",
    )
    errors_by_dimension = F.map_from_arrays(F.lit(list(dimensions)), "errors")
    mean_error = F.when(F.avg("error") < NEGLIGIBLE_ERROR, 0.0).otherwise(
        F.avg("error")
    )
    return (
        errors.select(
            *group_cols, F.explode(errors_by_dimension).alias("dimension", "error")
        )
        .groupBy("dimension", *group_cols)
        .agg(F.count("*").alias("n_images"), mean_error.alias("mean_error"))
    )
