"""Brute-force NumPy reference implementations for testing the digit jobs."""

from collections import Counter
from dataclasses import dataclass, replace

import numpy as np

from tests.compare import rows_of, run_sql
from trendlearn.plans.common_sql import IMAGES, LABELLED_IMAGES
from trendlearn.plans.loading_sql import LABELLED_SET, NUMBERED_IMAGES, NUMBERED_LABELS


@dataclass(frozen=True)
class Images:
    """An image dataset sorted by id."""

    ids: np.ndarray
    splits: np.ndarray
    labels: np.ndarray
    points: np.ndarray

    def __len__(self) -> int:
        return len(self.ids)

    def where(self, mask: np.ndarray) -> "Images":
        return Images(*(column[mask] for column in vars(self).values()))

    @property
    def train(self) -> "Images":
        return self.where(self.splits == "train")

    @property
    def test(self) -> "Images":
        return self.where(self.splits == "test")

    def projected(
        self, n_components: int, fitted_on: "Images | None" = None
    ) -> "Images":
        axes = eigenpairs((fitted_on or self).train.points)[1][:n_components]
        # Project each distinct point once so that duplicates stay exactly equal.
        unique_points, inverse = np.unique(self.points, axis=0, return_inverse=True)
        return replace(self, points=(unique_points @ axes.T)[inverse])


def read_images(sql: str, data_dir: str) -> Images:
    columns = run_sql(f"SELECT * FROM ({sql}) ORDER BY 1", data_dir).columns
    ids, splits, labels, points = (np.array(column.to_pylist()) for column in columns)
    return Images(ids, splits, labels, points.astype(float))


def read_all_images(data_dir: str) -> Images:
    return read_images(f"SELECT image_id, split, -1, pixels FROM ({IMAGES})", data_dir)


def read_labelled_images(data_dir: str) -> Images:
    return read_images(
        f"SELECT image_id, split, label, pixels FROM ({LABELLED_IMAGES})", data_dir
    )


def read_labelled_set(data_dir: str) -> Images:
    return read_images(
        f"SELECT position, split, label, features FROM ({LABELLED_SET})", data_dir
    )


def eigenpairs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return PCA variances and sign-normalised components from the SVD of the centred points."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    return singular_values**2 / (len(points) - 1), axes * np.array(signs)[:, None]


def nearest_rows(
    query: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points - query) ** 2).sum(axis=1)
    indices = np.argsort(squared_distances, kind="stable")[:k]
    return indices, squared_distances[indices]


def neighbour_labels(queries: Images, train: Images, k: int) -> list[list[int]]:
    """Return the labels of each query's ``k`` nearest training images, nearest first."""
    neighbours = (nearest_rows(query, train.points, k)[0] for query in queries.points)
    return [train.labels[indices].tolist() for indices in neighbours]


def majority_vote(labels: list[int]) -> tuple[int, int, bool]:
    """Return the most common label, its vote count, and whether there was a tie."""
    (top_label, votes), *others = Counter(labels).most_common()
    return top_label, votes, any(count == votes for _, count in others)


def knn_predictions(images: Images, n_components: int, k: int) -> np.ndarray:
    projected = images.projected(n_components)
    return np.array(
        [
            majority_vote(labels)[0]
            for labels in neighbour_labels(projected.test, projected.train, k)
        ]
    )


def class_scores(labels: np.ndarray, predictions: np.ndarray) -> list[tuple]:
    """Return ``(label, tp, fp, fn, precision, recall, f1)`` for each digit."""
    rows = []
    for digit in range(10):
        tp = int(((labels == digit) & (predictions == digit)).sum())
        fp = int((predictions == digit).sum()) - tp
        fn = int((labels == digit).sum()) - tp
        precision, recall = (tp / (tp + fp), tp / (tp + fn)) if tp else (0.0, 0.0)
        f1 = 2 * (precision * recall / (precision + recall)) if tp else 0.0
        rows.append((digit, tp, fp, fn, precision, recall, f1))
    return rows


def check_coverage_and_get_accuracy(scored_rows: list[tuple], data_dir: str) -> float:
    """Assert that exactly the parseable image lines have predictions, and return their accuracy."""
    predictions = {line_id: prediction for line_id, _, prediction in scored_rows}
    labels_sql = f"""
        SELECT image.line_id, label FROM ({NUMBERED_IMAGES}) image
        LEFT JOIN ({NUMBERED_LABELS}) USING (split, position)
    """
    labels = dict(rows_of(run_sql(labels_sql, data_dir)))
    assert (
        len(scored_rows)
        == len(predictions)
        == len(run_sql("FROM pixel_lines", data_dir))
        > len(labels)
    )
    assert {
        line_id for line_id, digit in predictions.items() if digit is not None
    } == labels.keys()
    return np.mean([predictions[line_id] == label for line_id, label in labels.items()])
