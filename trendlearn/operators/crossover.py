"""Predict from a video's first chart appearance whether it will trend in another country."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.images import train_split
from trendlearn.operators.training import SEED, repartition_deterministically
from trendlearn.operators.tree import MAX_DEPTH, MIN_ROWS_PER_CHILD
from trendlearn.runtime import cached

_VIEW_BINS = 32
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def first_appearances(appearances: DataFrame) -> DataFrame:
    """Return each video's earliest appearance, with ``abroad`` flagging multi-country videos."""
    earliest = F.min(F.struct("trending_at", "row_id", "category", "country", "views"))
    is_multi_country = F.min("country") != F.max("country")
    videos = appearances.groupBy("video_id").agg(
        earliest.alias("debut"), is_multi_country.alias("abroad")
    )
    return videos.select("video_id", "debut.*", "abroad").drop("row_id")


def predict_crossover(videos: DataFrame) -> DataFrame:
    """Fit a decision tree on the training ``split`` and score all videos.

    Adds ``leaf_id``, ``probability`` and ``prediction``, all null if there are no training videos.
    The features are the category, country and views of the first appearance. The probability is
    the fraction of training videos in the same leaf for which ``abroad`` is true.
    """
    train_count = train_split(videos).count()
    if train_count == 0:
        scored = videos.withColumns(
            {"leaf_id": F.lit(None), "probability": F.lit(None)}
        )
    else:
        label = (
            F.col("abroad")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        repartitioned = repartition_deterministically(
            train_split(videos), "video_id", train_count, width=len(videos.columns)
        )
        with cached(
            repartitioned.select("category", "country", "views", label)
        ) as train:
            scored = _fit_pipeline(train).transform(videos)
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    probability = F.col("probability").cast("double")
    output_cols = [
        F.col("leaf_id").cast("int"),
        probability,
        (probability > 0.5).alias("prediction"),
    ]
    return scored.select(*videos.columns, *output_cols)


def _fit_pipeline(train: DataFrame) -> PipelineModel:
    indexed_cols = ["category_code", "country_code"]
    indexer = StringIndexer(
        inputCols=["category", "country"], outputCols=indexed_cols, handleInvalid="keep"
    ).fit(train)
    tree = DecisionTreeClassifier(
        leafCol="leaf_id",
        impurity="gini",
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=MIN_ROWS_PER_CHILD,
        # Each categorical value needs a bin, plus one for unseen values.
        maxBins=max(_VIEW_BINS, *(len(labels) + 1 for labels in indexer.labelsArray)),
        seed=SEED,
    )
    assembler = VectorAssembler(
        inputCols=[*indexed_cols, "views"], outputCol="features"
    )
    return Pipeline(stages=[indexer, assembler, tree]).fit(train)
