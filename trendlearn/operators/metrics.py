"""Classification metrics computed from ``label`` and ``prediction`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.functions.numbers import percent, ratio_or_zero
from trendlearn.images import CLASSES

UNLABELLED = -1


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_images, n_correct, accuracy`` per group; the percentage is null for no images."""
    counts = predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_images"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", percent("n_correct", "n_images"))


def accuracy_by_confidence(
    predictions: DataFrame, n_bins: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy`` in ``n_bins`` equal-width bins of each row's highest probability."""
    bin_index = F.least(
        F.floor(F.array_max("probabilities") * n_bins), F.lit(n_bins - 1)
    )
    return accuracy(
        predictions.withColumn("confidence", bin_index / n_bins),
        [*group_cols, "confidence"],
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count ``n_images`` for each observed ``label, prediction`` pair."""
    return predictions.groupBy("label", "prediction").agg(
        F.count("*").alias("n_images")
    )


def confusion_matrix(counts: DataFrame, n_classes: int = CLASSES) -> DataFrame:
    """Zero-fill the pairs missing from ``confusion_counts`` and add each label's ``support``."""
    zero_counts = counts.sparkSession.range(
        n_classes * n_classes, numPartitions=1
    ).select(
        (F.col("id") / n_classes).cast("int").alias("label"),
        (F.col("id") % n_classes).cast("int").alias("prediction"),
        F.lit(0).alias("n_images"),
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("label", "prediction")
        .agg(F.sum("n_images").alias("n_images"))
        .withColumn("support", F.sum("n_images").over(Window.partitionBy("label")))
        .where(F.col("prediction").isNotNull())
    )


def class_scores(predictions: DataFrame, n_classes: int = CLASSES) -> DataFrame:
    """Compute support, tp, fp, fn, precision, recall and F1 for each label.

    Labels below ``n_classes`` are included even if absent. Scores with a zero denominator are 0.
    """
    zero, one = F.lit(0), F.lit(1)
    is_correct = F.when(F.col("label") == F.col("prediction"), one).otherwise(zero)
    stacked_counts = F.stack(
        F.lit(2), "label", one, is_correct, zero, "prediction", zero, zero, one
    )
    all_classes = predictions.sparkSession.range(n_classes, numPartitions=1)
    count_cols = ["support", "tp", "predicted"]
    precision = F.col("precision_score")
    recall = F.col("recall_score")
    return (
        predictions.select(stacked_counts.alias("label", *count_cols))
        .union(all_classes.select(F.col("id").cast("int"), zero, zero, zero))
        .where(F.isnotnull("label"))
        .groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "label",
            "support",
            "tp",
            (F.col("predicted") - F.col("tp")).alias("fp"),
            (F.col("support") - F.col("tp")).alias("fn"),
            ratio_or_zero("tp", "predicted").alias("precision_score"),
            ratio_or_zero("tp", "support").alias("recall_score"),
        )
        .withColumn(
            "f1_score", 2 * ratio_or_zero(precision * recall, precision + recall)
        )
    )


def overall_score(scores: DataFrame) -> DataFrame:
    """Aggregate ``class_scores`` into a single ``n_test, accuracy`` row."""
    n_test = F.zeroifnull(F.sum("support"))
    return scores.agg(
        n_test.alias("n_test"), percent(F.sum("tp"), n_test).alias("accuracy")
    )


def class_sizes(
    images: DataFrame, labels: DataFrame, n_classes: int = CLASSES
) -> DataFrame:
    """Compute each label's image count and share per split, including ``UNLABELLED``."""
    counts = (
        images.join(labels, "image_id", "left")
        .groupBy("split", F.coalesce("label", F.lit(UNLABELLED)).alias("label"))
        .count()
    )
    splits = counts.groupBy("split").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("sizes"),
        F.sum("count").alias("split_images"),
    )
    return (
        splits.withColumn(
            "label", F.explode(F.sequence(F.lit(UNLABELLED), F.lit(n_classes - 1)))
        )
        .withColumn("n_images", F.zeroifnull(F.try_element_at("sizes", "label")))
        .select("split", "label", "n_images", "split_images")
        .withColumn("share_pct", percent("n_images", "split_images"))
    )
