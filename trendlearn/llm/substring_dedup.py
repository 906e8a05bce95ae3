"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words gets a Rabin-Karp hash. Spark shuffles equal hashes into the same
bucket, and each bucket emits a duplicate mark for every document but the first with a given hash.
The marks are then cogrouped with the documents, and marked windows are merged into spans.

Hashes are shuffled as one packed array per bucket and chunk of texts. They are deduplicated within
each chunk, so even a passage shared by a third of the corpus does not skew a bucket. A second,
independent hash selects the bucket, and the bucket count grows with the corpus, which keeps the
collision probability per window below 1 in 10**12 at any scale.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.batches import iter_chunks, run_starts
from trendlearn.llm.corpus import WORD_PATTERN, group_round_robin
from trendlearn.llm.gaps import pack_ids, unpack_ids
from trendlearn.llm.repeats import (
    collapse_duplicates,
    estimate_partitions_and_skew,
    expand_duplicates,
)
from trendlearn.llm.spans import rewrite_texts, count_covered_words
from trendlearn.llm.words import (
    WORD_SPANS_TYPE,
    TokenizedTexts,
    rolling_hashes,
    splitmix64,
)

BUCKET_TEXT_BYTES = 8 * 2**20
CHUNKS_PER_MESSAGE = 8

# If ``doc_ids`` is null, the message contains duplicate marks and ``bucket`` is a document bucket.
_MESSAGE_SCHEMA = "bucket int, hashes binary, doc_ids binary"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, removed {WORD_SPANS_TYPE}, text string, copies long"
)

# Lehmer generator constants, used to hash ids identically in NumPy and SQL without overflow.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48271


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of ``window`` words that also appears under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_words``, the maximal ``removed`` spans, the
    remaining ``text``, and ``n_removed``. Windows are matched on the input, before any removal.

    Null texts, empty texts and texts shorter than a window are returned unchanged; long texts are
    not truncated. Different texts with the same ``doc_id`` count as one document: they are not
    deduplicated against each other, and a single task processes them. Any number of duplicate rows
    is supported, and they get identical results. Rows with a null id are left unchanged and cause
    no removals elsewhere. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    num_partitions, is_skewed = estimate_partitions_and_skew(docs, BUCKET_TEXT_BYTES)
    buckets = max(num_partitions, docs.sparkSession.sparkContext.defaultParallelism)
    docs = (
        collapse_duplicates(docs)
        if is_skewed
        else docs.withColumn("copies", F.lit(1).cast("long"))
    )

    def emit_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunks(batch["text"], CHUNKS_PER_MESSAGE):
                yield from _build_hash_messages(batch[rows], window, buckets)

    def mark_bucket_duplicates(messages: pa.Table) -> pa.Table:
        return _mark_duplicates(messages, buckets)

    def remove_marked(bucket_docs: pa.Table, marks: pa.Table) -> pa.Table:
        return _cut_marked(bucket_docs, _unpack_hashes(marks), window)

    hashes = docs.where(F.col("doc_id").isNotNull()).mapInArrow(
        emit_hashes, _MESSAGE_SCHEMA
    )
    marks = group_round_robin(hashes, "bucket", buckets).applyInArrow(
        mark_bucket_duplicates, _MESSAGE_SCHEMA
    )
    grouped_docs = group_round_robin(
        docs.withColumn("bucket", _document_bucket_column(buckets)), "bucket", buckets
    )
    result = grouped_docs.cogroup(
        group_round_robin(marks, "bucket", buckets)
    ).applyInArrow(remove_marked, _RESULT_SCHEMA)
    result = (
        expand_duplicates(result, buckets).drop("copy")
        if is_skewed
        else result.drop("copies")
    )
    return result.withColumn("n_removed", count_covered_words(F.col("removed")))


def _document_buckets(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return doc_ids % _MODULUS * _MULTIPLIER % _MODULUS % buckets


def _document_bucket_column(buckets: int) -> Column:
    id_hash = F.pmod("doc_id", F.lit(_MODULUS)) * _MULTIPLIER % _MODULUS
    return F.pmod(F.coalesce(id_hash, F.xxhash64("text")), F.lit(buckets)).cast("int")


def _window_keys(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Combine each window hash and document id into a key independent of the window's position."""
    return hashes + splitmix64(doc_ids.view(np.uint64))


def _pack_messages(
    buckets: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray | None
) -> pa.RecordBatch:
    """Pack one message per bucket. Ascending ids take about a byte each, even in short messages."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_starts = run_starts(buckets[order])
    offsets = 8 * np.append(bucket_starts, len(order)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(hashes[order])]
    null_ids = pa.nulls(len(bucket_starts), pa.binary())
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int32),
            "hashes": pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers),
            "doc_ids": (
                null_ids if doc_ids is None else pack_ids(doc_ids[order], bucket_starts)
            ),
        }
    )


def _unpack_hashes(messages: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(messages["hashes"].to_pylist()), np.uint64)


def _pack_window_keys(
    hashes: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    return _pack_messages(
        _document_buckets(doc_ids, buckets), _window_keys(hashes, doc_ids), None
    )


def _min_doc_id_per_hash(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest id for each entry's hash, and a mask selecting one entry per hash."""
    order = np.argsort(hashes)
    group_starts = run_starts(hashes[order])
    group_min_ids = np.minimum.reduceat(doc_ids[order], group_starts)
    min_doc_ids = np.empty_like(doc_ids)
    distinct_mask = np.zeros(len(hashes), bool)
    min_doc_ids[order] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(order))
    )
    distinct_mask[order[group_starts]] = True
    return min_doc_ids, distinct_mask


def _hash_windows(
    docs: pa.RecordBatch, window: int, buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the bucket id, hash and document id of every window."""
    words = TokenizedTexts(docs["text"], WORD_PATTERN)
    starts = words.windows(window)
    word_hashes = words.hashes()
    bucket_ids = (
        rolling_hashes(splitmix64(word_hashes), window)[starts] >> 32
    ) % buckets
    doc_ids = docs["doc_id"].to_numpy()[words.rows[starts]]
    return (
        bucket_ids.astype(np.int32),
        rolling_hashes(word_hashes, window)[starts],
        doc_ids,
    )


def _build_hash_messages(
    docs: pa.RecordBatch, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct hash with its smallest id in ``docs``, then marks for the other ids."""
    hashed_chunks = (
        _hash_windows(docs[rows], window, buckets) for rows in iter_chunks(docs["text"])
    )
    bucket_ids, hashes, doc_ids = map(np.concatenate, zip(*hashed_chunks))
    min_doc_ids, distinct_mask = _min_doc_id_per_hash(hashes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids
    indices = np.flatnonzero(distinct_mask)[
        np.argsort(min_doc_ids[distinct_mask], kind="stable")
    ]
    yield _pack_messages(bucket_ids[indices], hashes[indices], min_doc_ids[indices])
    yield _pack_window_keys(hashes[is_duplicate], doc_ids[is_duplicate], buckets)


def _mark_duplicates(messages: pa.Table, buckets: int) -> pa.Table:
    """Mark all but the smallest document id per hash in a bucket, and pass existing marks through."""
    is_mark = pc.is_null(messages["doc_ids"])
    hash_messages = messages.filter(pc.invert(is_mark))
    hashes = _unpack_hashes(hash_messages)
    doc_ids = unpack_ids(hash_messages["doc_ids"])
    is_duplicate = doc_ids > _min_doc_id_per_hash(hashes, doc_ids)[0]
    marks = pa.table(
        _pack_window_keys(hashes[is_duplicate], doc_ids[is_duplicate], buckets)
    )
    return pa.concat_tables([messages.filter(is_mark).cast(marks.schema), marks])


def _cut_marked(docs: pa.Table, marks: np.ndarray, window: int) -> pa.Table:
    marks = np.sort(marks)

    def deduplicate_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(chunk["text"], WORD_PATTERN)
        starts = words.windows(window)
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        starts = starts[has_id[words.rows[starts]] & (len(marks) > 0)]
        doc_ids = chunk["doc_id"].fill_null(0).to_numpy()[words.rows[starts]]
        keys = _window_keys(rolling_hashes(words.hashes(), window)[starts], doc_ids)
        starts = starts[marks.take(np.searchsorted(marks, keys), mode="clip") == keys]
        removed_spans = words.merge(starts, starts + window)
        deduplicated_texts = rewrite_texts(chunk["text"], removed_spans)
        return pa.record_batch(
            [
                chunk["doc_id"],
                words.counts,
                removed_spans,
                deduplicated_texts,
                chunk["copies"],
            ],
            ["doc_id", "n_words", "removed", "text", "copies"],
        )

    return pa.Table.from_batches(
        [
            deduplicate_chunk(batch[rows])
            for batch in docs.to_batches()
            for rows in iter_chunks(batch["text"])
        ]
    )
