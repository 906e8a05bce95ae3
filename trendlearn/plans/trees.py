"""Jobs that classify digit images with decision trees."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlearn.functions.reports import SPLIT_ACCURACY_LINE, render
from trendlearn.images import TRAIN_ONLY, held_out_split, train_split
from trendlearn.operators.metrics import accuracy
from trendlearn.operators.ordering import with_global_row_number
from trendlearn.operators.pca import (
    fit_and_project,
    truncate_components,
    reduce_images,
    scale_to_unit_l1,
)
from trendlearn.operators.tree import (
    TREE_DIMENSION,
    ProjectedTree,
    fit_tree,
    predict_with_tree,
    tree_nodes,
)
from trendlearn.plans.features import DIMENSIONS
from trendlearn.runtime import (
    cached,
    checkpoint,
    map_concurrently,
    resolve_output_folder,
    run_concurrently,
)
from trendlearn.sources.digit_files import DigitFiles
from trendlearn.sources.digits import load_labelled
from trendlearn.sources.sinks import write_ordered_lines


def _fit_and_predict(projected: DataFrame) -> DataFrame:
    return predict_with_tree(fit_tree(train_split(projected)), projected)


def _fit_and_save(
    files: DigitFiles, output: str, dimension: int
) -> tuple[ProjectedTree, DataFrame, DataFrame]:
    """Write ``audit``, ``model`` and ``report``; return the fitted tree, predictions and scores."""
    images = files.model_input(f"{output}/audit")
    spark = files.pixel_lines.sparkSession
    classifier = ProjectedTree.fit(
        train_split(images), min(dimension, files.width), files.width
    )
    predictions = classifier.predict(images)
    scores, _ = run_concurrently(
        spark,
        lambda: write_accuracy_report(predictions, f"{output}/report"),
        lambda: classifier.save(spark, f"{output}/model"),
    )
    return classifier, predictions, scores


def write_accuracy_report(predictions: DataFrame, path: str) -> DataFrame:
    """Write training and test accuracy as a text report and return the scores."""
    scores = checkpoint(accuracy(predictions, ["split"]))
    split_name = F.when(F.col("split") == "train", "Training").otherwise("Test")
    report = scores.withColumn(
        "line", render(SPLIT_ACCURACY_LINE, split_name=split_name)
    )
    write_ordered_lines(report, path, [F.desc("split")])
    return scores


def write_tree_report(files: DigitFiles, output: str, dimension: int) -> DataFrame:
    """Fit a tree on raw files, write ``audit``, ``model`` and ``report``, and return its scores."""
    classifier, _, scores = _fit_and_save(files, output, dimension)
    depth, num_leaves = classifier.depth_and_leaves()
    return scores.withColumns({"depth": F.lit(depth), "leaves": F.lit(num_leaves)})


def pca_tree_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimension: int = TREE_DIMENSION,
) -> DataFrame:
    """Fit and save a tree from raw image and label lines; return training and test accuracy."""
    output = resolve_output_folder(spark, output, "tree-report")
    return write_tree_report(DigitFiles.from_tables(spark, data_dir), output, dimension)


def any_label_tree_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimension: int = TREE_DIMENSION,
) -> DataFrame:
    """Fit and save a tree from raw lines with arbitrary string labels; return its predictions."""
    files = DigitFiles.from_tables(spark, data_dir, labels="text")
    output = resolve_output_folder(spark, output, "tree-report")
    classifier, predictions, _ = _fit_and_save(files, output, dimension)
    indexed = classifier.with_label_index(predictions).withColumnRenamed(
        "image_id", "position"
    )
    return indexed.select(
        "split", "position", "label", "label_index", "leaf_id", "prediction"
    )


def tree_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dimension: int = TREE_DIMENSION,
) -> DataFrame:
    """Fit a tree and return its nodes, so its rules can be inspected and applied elsewhere."""
    projected = reduce_images(
        load_labelled(spark, data_dir, TRAIN_ONLY, pack=True), dimension
    )
    model = fit_tree(projected, index_features=False)
    return tree_nodes(spark, model, resolve_output_folder(spark, output, "tree"))


def tree_predictions(
    spark: SparkSession, data_dir: str, dimension: int = TREE_DIMENSION
) -> DataFrame:
    """Fit a tree and return the leaf and predicted digit for every training and test image."""
    return _fit_and_predict(
        reduce_images(load_labelled(spark, data_dir, pack=True), dimension)
    )


def tree_component_importance(
    spark: SparkSession, data_dir: str, dimension: int = TREE_DIMENSION
) -> DataFrame:
    """Return the feature importance and explained variance of each principal component."""
    with cached(load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)) as train:
        return ProjectedTree.fit(train, dimension).importances(spark)


def tree_feature_sweep(
    spark: SparkSession, data_dir: str, dimensions: Sequence[int] = DIMENSIONS
) -> DataFrame:
    """Return tree accuracy per dimension, with and without L1 normalisation of the projection."""
    projected = reduce_images(
        load_labelled(spark, data_dir, pack=True), max(dimensions)
    )

    def evaluate(params: tuple[int, bool]) -> DataFrame:
        dimension, normalized = params
        images = truncate_components(projected, dimension)
        predictions = _fit_and_predict(
            scale_to_unit_l1(images) if normalized else images
        )
        return accuracy(predictions, ["split"]).select(
            F.lit(dimension).alias("dimension"),
            F.lit(normalized).alias("normalized"),
            "*",
        )

    param_grid = product(dimensions, (False, True))
    return reduce(DataFrame.unionByName, map_concurrently(spark, evaluate, param_grid))


def tree_cross_validation(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (5, 10, 15),
    folds: int = 3,
    dimension: int = TREE_DIMENSION,
) -> DataFrame:
    """Compare tree depths using k-fold cross-validation on the training split.

    Images are assigned to folds round-robin in id order. For each fold, both PCA and the trees
    are fitted on the other folds only. If those are empty, all its images count as misclassified.
    """
    with cached(load_labelled(spark, data_dir, TRAIN_ONLY, pack=True)) as images:
        positions = with_global_row_number(images.select("image_id"), ["image_id"])
        fold_images = images.join(positions.hint("shuffle_hash"), "image_id")
        fold_images = checkpoint(
            fold_images.withColumn("fold", (F.col("position") - 1) % folds + 1)
        )

    def project_fold(fold: int) -> DataFrame:
        split = F.when(F.col("fold") == fold, "test").otherwise("train")
        return checkpoint(
            fit_and_project(fold_images.withColumn("split", split), dimension)
        )

    fold_ids = range(1, folds + 1)
    projections = dict(zip(fold_ids, map_concurrently(spark, project_fold, fold_ids)))
    num_images = positions.count()

    def evaluate(params: tuple[int, int]) -> DataFrame:
        depth, fold = params
        train = train_split(projections[fold])
        held_out = held_out_split(projections[fold])
        if num_images <= 1 and train.isEmpty():
            predictions = held_out.withColumn("prediction", F.lit(None))
        else:
            predictions = predict_with_tree(fit_tree(train, depth), held_out)
        return accuracy(predictions).select(
            F.lit(depth).alias("max_depth"),
            F.lit(fold).alias("fold"),
            (num_images - F.col("n_images")).alias("n_fit"),
            F.col("n_images").alias("n_held"),
            "n_correct",
            "accuracy",
        )

    params_deepest_first = product(sorted(depths, reverse=True), fold_ids)
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, evaluate, params_deepest_first)
    )
