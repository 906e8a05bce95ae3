"""Build shuffled training shards from raw documents.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so losing an
executor recomputes at most the current stage, and an interrupted run resumes where it stopped.
Every stage processes the full text, preserves all columns, and returns no rows for empty input.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendlearn import folders
from trendlearn.llm.corpus import read_corpus_table
from trendlearn.llm.decontamination import drop_contaminated
from trendlearn.llm.language_id import keep_known_languages, learn_profiles
from trendlearn.llm.queries import NUM_SHARDS, training_mix
from trendlearn.llm.sharding import shuffle_into_shards, write_shards
from trendlearn.llm.simhash import drop_near_duplicates
from trendlearn.runtime import (
    build_session,
    resolve_output_folder,
    apply_config_defaults,
)

# Python stages process one megabyte at a time, so larger batches only waste memory. Spark reads
# this setting at execution time, so it is left set on sessions that had not configured it.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match no language profile learned from ``lang``.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training.
    Duplicate rows are either all kept or all dropped.
    """
    apply_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return keep_known_languages(docs, learn_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 4), keeping the smallest id in each cluster.

    Duplicate rows collapse to one row, as do all null and blank texts. Null ids sort last.
    """
    apply_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    apply_config_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times.

    Null and empty texts are dropped. A null source is treated as a separate source, and duplicate
    rows count as separate documents.
    """
    return training_mix(docs).resample(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` by uniform shuffle, overwriting them if present.

    No rows are dropped. Duplicate and all-null rows each get a unique position.
    """
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, skipping stages already saved in ``output``."""
    output = resolve_output_folder(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not folders.exists(spark, stage_dir):
            folders.write_atomically(
                spark, stage_dir, stage(spark, docs, sf_dir).write.parquet
            )
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for each stage's result and for the shards"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    shards_dir = f"{args.output}/shards"
    sharded_df = run(spark, args.data, args.output)
    if not folders.exists(spark, shards_dir):
        folders.write_atomically(spark, shards_dir, partial(write_shards, sharded_df))


if __name__ == "__main__":
    main()
