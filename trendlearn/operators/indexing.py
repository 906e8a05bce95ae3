"""Encode labels and low-cardinality feature dimensions as consecutive integers."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.vectors import map_batches, to_arrays, to_matrix
from trendlearn.runtime import checkpoint

# A dimension with at most this many distinct training values is categorical.
MAX_CATEGORIES = 20


def fit_label_index(train: DataFrame) -> StringIndexerModel:
    """Index labels from 0 by descending frequency, breaking ties in code point order."""
    # ``StringIndexer`` itself would break ties by UTF-16 code units.
    counts = (
        train.groupBy(F.col("label").cast("string").alias("label")).count().dropna()
    )
    labels = [
        label
        for label, _ in sorted(counts.collect(), key=lambda row: (-row[1], row[0]))
    ]
    return StringIndexerModel.from_labels(
        labels, inputCol="label", outputCol="label_index"
    )


def apply_label_index(indexer: StringIndexerModel, df: DataFrame) -> DataFrame:
    """Add an integer ``label_index`` column, which is null for unseen labels."""
    indexed = indexer.transform(df, {indexer.handleInvalid: "keep"})
    label_index = F.col("label_index").cast("int")
    return indexed.withColumn(
        "label_index", F.when(label_index < len(indexer.labels), label_index)
    )


def category_codes(
    vectors: DataFrame, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Return ``dim, value, code, n_train, n_test`` for each value of each categorical dimension.

    A dimension's training values are indexed from 0: zero first, to preserve sparsity, then the
    rest in ascending order. Values that occur only in test rows get a null code.
    """
    counts = checkpoint(
        vectors.select(
            (F.col("split") == "train").alias("trains"),
            F.posexplode("features").alias("dim", "value"),
        )
        .groupBy("dim", "value")
        .agg(
            F.count_if("trains").alias("n_train"),
            F.count_if(~F.col("trains")).alias("n_test"),
        )
    )
    in_train = F.col("n_train") > 0
    categorical_dims = (
        counts.groupBy("dim")
        .agg(F.count_if(in_train).alias("train_values"))
        .where(F.col("train_values").between(1, max_categories))
    )
    code_window = Window.partitionBy("dim").orderBy(
        ~in_train, F.col("value") != 0, "value"
    )
    code = F.when(in_train, F.row_number().over(code_window) - 1)
    return counts.join(categorical_dims, "dim", "left_semi").select(
        "dim", "value", code.alias("code"), "n_train", "n_test"
    )


def apply_category_codes(codes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Encode the categorical dimensions of integer-valued ``features``; unseen values become null.

    The lookup tables, with at most ``MAX_CATEGORIES`` values per dimension, are sent to every task.
    """
    codes_pdf = codes.where(F.col("code").isNotNull()).toPandas().sort_values("value")
    lookups = {
        dim: (group["value"].values, group["code"].values)
        for dim, group in codes_pdf.groupby("dim")
    }

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        columns = to_matrix(batch["features"]).T.astype(np.int32, order="C")
        unseen_mask = np.zeros(columns.shape, dtype=bool)
        for dim, (values, value_codes) in lookups.items():
            indices = np.searchsorted(values, columns[dim]).clip(max=len(values) - 1)
            unseen_mask[dim] = values[indices] != columns[dim]
            columns[dim] = value_codes[indices]
        return [to_arrays(np.ma.array(columns, mask=unseen_mask).T)]

    return map_batches(vectors, encode_batch, "features array<int>")
