"""Read WARC files of any size in parallel, without an index.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each
task therefore first emits every well-formed *candidate* in its byte range with its successor's
offset. The real records are those on the chain starting at offset 0, found by pointer jumping:
first locally within each range, then across ranges in a logarithmic number of offset-only joins.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trendlearn.llm.components import find_roots
from trendlearn.llm.files import open_reader
from trendlearn.llm.warc_format import Archive, Record
from trendlearn.runtime import checkpoint

RANGE_BYTES = 8 * 2**20
RANGES_PER_TASK = 16
BATCH_BYTES = 4 * 2**20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read a file, directory or glob into rows of ``path``, ``offset``, ``fields`` and ``payload``.

    ``fields`` maps lowercase header names to values. The payload of an HTTP message is its raw
    body. Files must be uncompressed or have one gzip member per record; empty files yield no rows.
    A corrupt or truncated file fails the read if ``strict`` is set; otherwise it is read up to the
    first invalid record.
    """
    listing = spark.read.format("binaryFile").load(path)
    files = listing.select("path", F.col("length").alias("size")).where(
        F.col("size") > 0
    )
    ranges_per_file = F.ceil(F.col("size") / range_bytes)
    total_ranges, max_ranges = (
        n or 0
        for n in files.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).first()
    )
    num_partitions = max(
        total_ranges // RANGES_PER_TASK,
        min(total_ranges, 2 * spark.sparkContext.defaultParallelism),
        1,
    )

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _find_candidate_records(**row, stop=row["start"] + range_bytes)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            stop = (row["offset"] // range_bytes + 1) * range_bytes
            yield from _to_record_batches(
                row["path"], _iter_records(**row, stop=stop, strict=strict)
            )

    range_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    )
    byte_ranges = files.withColumn("start", range_starts).repartition(num_partitions)
    candidates = byte_ranges.mapInArrow(
        scan_ranges, "path string, offset long, successor long, exit long"
    )
    entry_offsets = _find_reachable_offsets(
        files.withColumn("offset", F.lit(0)), checkpoint(candidates), max_ranges
    )
    entry_offsets = entry_offsets.where(F.col("offset") < F.col("size")).repartition(
        num_partitions
    )
    return entry_offsets.mapInArrow(read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def _find_candidate_records(
    path: str, size: int, start: int, stop: int
) -> pa.RecordBatch:
    """Return each candidate in a byte range with its ``successor`` and its chain's ``exit`` offset."""
    with open_reader(path) as stream:
        archive = Archive(stream, size)
        magic_offsets = archive.find_magic(start, stop)
        parsed = (
            (offset, archive.record_at(offset, with_block=False))
            for offset in magic_offsets
        )
        links = [(offset, record.successor) for offset, record in parsed if record]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T
    successor_indices = np.searchsorted(offsets, successors)
    in_range = np.append(offsets, -1)[successor_indices] == successors
    tail_indices = find_roots(
        np.where(in_range, successor_indices, np.arange(len(offsets)))
    )
    return pa.record_batch(
        [pa.repeat(path, len(offsets)), offsets, successors, successors[tail_indices]],
        ["path", "offset", "successor", "exit"],
    )


def _find_reachable_offsets(
    start_offsets: DataFrame, candidates: DataFrame, max_ranges: int
) -> DataFrame:
    """Return the offsets at which the chains from ``start_offsets`` enter a byte range or end.

    After n iterations, ``reached`` holds the first 2**n entry offsets of each chain, and each jump
    advances by that many entries.
    """
    join_keys = ["path", "offset"]
    targets = candidates.select("path", "exit").distinct().toDF(*join_keys)
    jumps = candidates.join(
        targets.unionByName(start_offsets.select(*join_keys)), join_keys, "left_semi"
    )
    jumps = jumps.select(*join_keys, "exit")
    reached = start_offsets
    for _ in range(max_ranges.bit_length()):
        jumps = checkpoint(jumps)
        next_offsets = (
            reached.join(jumps, join_keys)
            .drop("offset")
            .withColumnRenamed("exit", "offset")
        )
        reached = checkpoint(reached.unionByName(next_offsets))
        hops = jumps.toDF("path", "offset", "middle"), jumps.toDF(
            "path", "middle", "exit"
        )
        jumps = hops[0].join(hops[1], ["path", "middle"]).drop("middle")
    return reached


def _iter_records(
    path: str, size: int, offset: int, stop: int, strict: bool
) -> Iterator[tuple[int, Record]]:
    """Yield records that start before ``stop``, following the chain from a verified ``offset``."""
    with open_reader(path) as stream:
        archive = Archive(stream, size)
        while offset < min(stop, size) and (record := archive.record_at(offset)):
            yield offset, record
            offset = record.successor
    if strict and offset < min(stop, size):
        raise ValueError(f"{path} has no whole WARC record at byte {offset}")


def _to_record_batches(
    path: str, records: Iterator[tuple[int, Record]]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, record in records:
        rows.append(
            dict(
                path=path, offset=offset, fields=record.fields, payload=record.payload()
            )
        )
        buffered_bytes += len(record.block)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
