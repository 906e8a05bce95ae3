"""Run one corpus operator on a data directory and save its result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendlearn.llm import queries
from trendlearn.llm.corpus import read_corpus_table
from trendlearn.llm.decontamination import cut_contamination, drop_contaminated
from trendlearn.llm.fingerprints import with_sketch
from trendlearn.llm.sanitisation import revealing_terms, sanitise
from trendlearn.llm.simhash import drop_near_duplicates
from trendlearn.llm.substring_dedup import remove_repeated_passages
from trendlearn.runtime import build_session

_DOCUMENT_JOBS = [
    remove_repeated_passages,
    drop_near_duplicates,
    with_sketch,
    sanitise,
    revealing_terms,
]
_BENCHMARK_JOBS = [drop_contaminated, cut_contamination]
_FILE_OUTPUT_JOBS = [queries.packed_token_segments, queries.archived_pages]
_REPORT_JOBS = [
    queries.repeated_passages,
    queries.language_predictions,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.near_duplicates,
    queries.personal_data,
    queries.shard_assignment,
]


def _run_job(
    job: Callable, spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    if job in _REPORT_JOBS:
        return job(spark, data_dir)
    if job in _FILE_OUTPUT_JOBS:
        return job(spark, data_dir, f"{output_dir}/files")
    table_names = (
        ["documents", "benchmark"] if job in _BENCHMARK_JOBS else ["documents"]
    )
    return job(*(read_corpus_table(spark, data_dir, name) for name in table_names))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m trendlearn.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in _DOCUMENT_JOBS + _BENCHMARK_JOBS + _FILE_OUTPUT_JOBS + _REPORT_JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "output", help="a new folder for the result and any files"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"trendlearn {args.job.__name__}"
    )
    _run_job(args.job, spark, args.data_dir, args.output).write.parquet(
        f"{args.output}/result"
    )


if __name__ == "__main__":
    main()
