"""K-means centroid refinement (Lloyd's algorithm) and nearest-prototype classification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.distances import nearest
from trendlearn.functions.vectors import map_batches, to_matrix
from trendlearn.operators.sums import sum_matrices
from trendlearn.runtime import checkpoint


def _nearest_centroid_indices(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return nearest(vectors, centres, 1)[0][:, 0]


def with_nearest_centroid(
    vectors: DataFrame, centres: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of the centroid nearest to ``features``, breaking ties by lowest index."""

    def assign_clusters(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                _nearest_centroid_indices(to_matrix(batch["features"]), centres),
                pa.int32(),
            )
        ]

    return map_batches(vectors, assign_clusters, f"{output_col} int")


def _cluster_sums_and_counts(
    centres: np.ndarray, labels: np.ndarray | None, grid: float, batch: pa.RecordBatch
) -> np.ndarray:
    """Return one row per centroid: the sum of its assigned vectors, followed by their count."""
    vectors = to_matrix(batch["features"])
    if labels is None:
        assignments = _nearest_centroid_indices(vectors, centres)
    else:
        row_labels = batch["label"].to_numpy()
        assignments = np.empty(len(vectors), dtype=np.int64)
        for label in np.unique(row_labels):
            mask = row_labels == label
            candidates = np.flatnonzero(labels == label)
            assignments[mask] = candidates[
                _nearest_centroid_indices(vectors[mask], centres[candidates])
            ]
    if grid:
        vectors = np.rint(vectors / grid) * grid
    totals = np.zeros((len(centres), centres.shape[1] + 1))
    for cluster_id in np.unique(assignments):
        members = vectors[assignments == cluster_id]
        totals[cluster_id] = np.append(members.sum(axis=0), len(members))
    return totals


def refine_centroids(
    vectors: DataFrame,
    centres: np.ndarray,
    max_iter: int,
    labels: np.ndarray | None = None,
    grid: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Run up to ``max_iter`` k-means iterations, leaving centroids of empty clusters unchanged.

    If ``labels`` is given, vectors are only assigned to centroids with the same ``label``. Returns
    the centroids and the cluster sizes from the last iteration. Each iteration scans ``vectors``,
    so callers should cache it.

    If ``grid`` (a power of two) is set, vectors are quantised to its multiples before summing.
    The sums are then exact, so the centroids are bit-identical under any partitioning.
    """
    counts = np.zeros((len(centres), 1))
    for _ in range(max_iter):
        shape = (len(centres), centres.shape[1] + 1)
        totals = sum_matrices(
            vectors, partial(_cluster_sums_and_counts, centres, labels, grid), shape
        )
        sums, counts = totals[:, :-1], totals[:, -1:]
        new_centres = np.divide(sums, counts, out=centres.copy(), where=counts > 0)
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres, counts.ravel().astype(np.int64)


def class_prototypes(
    train: DataFrame, test: DataFrame, per_class: int, max_iter: int
) -> DataFrame:
    """Fit ``per_class`` prototypes for each label and classify ``test`` by nearest prototype.

    Prototypes are initialised from each label's images with the lowest ids. Returns one row per
    prototype: ``label, prototype, n_train, ink, n_test, n_correct``.
    """
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("image_id"))
    ranked_ids = train.select("image_id", row_number.alias("prototype"))
    # Sort only the ids to pick the few seeds per label, then join back to fetch their pixels.
    seed_ids = F.broadcast(
        checkpoint(ranked_ids.where(F.col("prototype") <= per_class))
    )
    seeds = train.join(seed_ids, "image_id").toArrow()
    seeds = seeds.sort_by([("label", "ascending"), ("prototype", "ascending")])
    centres, cluster_sizes = refine_centroids(
        train.select("label", "features"),
        to_matrix(seeds["features"]),
        max_iter,
        seeds["label"].to_numpy(),
    )
    prototypes = pa.table(
        {
            "centre": np.arange(len(centres), dtype=np.int32),
            "label": seeds["label"],
            "prototype": seeds["prototype"],
            "n_train": cluster_sizes,
            "ink": centres.sum(axis=1),
        }
    )
    test_vectors = (test if len(centres) else test.limit(0)).select("label", "features")
    assignment_counts = (
        with_nearest_centroid(test_vectors, centres, "centre")
        .groupBy("centre", F.col("label").alias("true_label"))
        .count()
    )
    n_correct = F.when(F.col("true_label") == F.col("label"), F.col("count")).otherwise(
        0
    )
    return (
        train.sparkSession.createDataFrame(prototypes)
        .join(assignment_counts, "centre", "left")
        .groupBy("label", "prototype", "n_train", "ink")
        .agg(
            F.sum(F.zeroifnull("count")).alias("n_test"),
            F.sum(n_correct).alias("n_correct"),
        )
    )
