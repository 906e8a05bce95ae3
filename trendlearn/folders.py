"""Helpers for any Hadoop-compatible file system. None of them deletes data."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, prefix: str) -> list[str]:
    """List the entry names that start with ``prefix``, sorted and with the prefix removed.

    Returns an empty list if ``directory`` does not exist.
    """
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_atomically(
    spark: SparkSession, output_dir: str, write_fn: Callable[[str], None]
) -> None:
    """Write the new directory ``output_dir`` atomically.

    ``write_fn`` writes to a hidden staging directory next to the target, which is then renamed.
    A crash leaves only the staging directory, which readers ignore. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """
    fs, target_path = _get_fs_and_path(spark, output_dir)
    staging_dir = f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    write_fn(staging_dir)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staging_dir)[1], target_path
    ):
        raise FileExistsError(
            f"could not publish {output_dir}; is another job writing there?"
        )
