"""Detect and remove benchmark contamination in training documents.

Sliding windows of normalised benchmark words are hashed into a broadcast index. Each task looks up
its documents' window hashes and verifies every candidate word by word, which avoids shuffling the
corpus and rules out hash collisions. Words are alphanumeric runs, with A to Z lower-cased.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlearn.llm.batches import (
    to_list_array,
    make_text_udf,
    concat_ranges,
    to_struct_array,
)
from trendlearn.llm.corpus import (
    ALPHANUMERIC_WORD_PATTERN,
    estimate_num_partitions,
    row_struct,
)
from trendlearn.llm.spans import replace_spans, count_covered_words
from trendlearn.llm.words import WORD_SPANS_TYPE, TokenizedTexts, rolling_hashes
from trendlearn.runtime import checkpoint

WINDOW = 10

# Approximate text size of each broadcast benchmark partition. Each one costs a corpus scan.
PART_BYTES = 32 * 2**20
# A boolean prefilter indexed by the top hash bits lets most windows skip the binary search.
MAX_PREFILTER_BITS = 25

_MATCHES_SCHEMA = f"n_words long, spans {WORD_SPANS_TYPE}, items array<string>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, matched ``spans``, ``items`` and ``n_hit`` for each document.

    A benchmark item (``item_id``, ``text``) yields one window per ``window`` consecutive words, or
    a single window if it is shorter. ``n_hit`` counts the document words covered by a matching
    window. ``items`` lists the ids of the matched items as sorted strings.

    Null and empty texts in either input have no words, and long texts are not truncated. Rows are
    processed independently, regardless of id. Item ids are deduplicated; null ids are omitted, but
    their text still matches. Other columns are ignored. An empty benchmark matches nothing.
    """
    scanned = _with_contamination(docs.select("doc_id", "text"), benchmark, window)
    matches = scanned.select("row.doc_id", "n_words", "spans", "items")
    return matches.withColumn("n_hit", count_covered_words(F.col("spans")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Filter ``docs`` to the rows for which ``find_contamination`` reports no match."""
    return (
        _with_contamination(docs, benchmark, window)
        .where(F.size("spans") == 0)
        .select("row.*")
    )


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``, keeping every row."""
    row = F.col("row").withField(
        "text", replace_spans(F.col("row.text"), F.col("spans"))
    )
    return (
        _with_contamination(docs, benchmark, window)
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``n_words``, ``spans`` and ``items``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    num_parts = estimate_num_partitions(benchmark, PART_BYTES)
    defaults = {
        "spans": F.array().cast(WORD_SPANS_TYPE),
        "items": F.array().cast("array<string>"),
    }
    scanned = docs.select(row_struct()).withColumns(defaults)
    for part in range(num_parts):
        part_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _build_index(part_items.toArrow(), window)
        )
        search_udf = make_text_udf(
            lambda *chunk, index=index: _search_index(index.value, *chunk),
            _MATCHES_SCHEMA,
        )
        matches = scanned.select(
            "row", "items", search_udf("row.text", "spans").alias("found")
        )
        all_items = F.sort_array(F.array_union("items", "found.items")).alias("items")
        scanned = matches.select("row", "found.n_words", "found.spans", all_items)
        if part + 1 < num_parts:
            scanned = checkpoint(scanned)
            index.unpersist()
    return scanned


def _windows_equal(
    get_left: Callable,
    left_starts: np.ndarray,
    get_right: Callable,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the window pairs with identical words. The getters fetch words by index."""
    all_equal = np.ones(len(left_starts), bool)
    for offset in range(width):
        equal = pc.equal(
            get_left(left_starts + offset), get_right(right_starts + offset)
        )
        all_equal &= equal.to_numpy(zero_copy_only=False)
    return all_equal


def _build_index(items: pa.Table, window: int) -> dict:
    """Index the benchmark's words, item ids and, for each width, distinct windows sorted by hash.

    The index holds only plain arrays so that executors can deserialise it without this package.
    """
    words = TokenizedTexts(
        items["text"].combine_chunks(), ALPHANUMERIC_WORD_PATTERN, fold_case=True
    )
    word_hashes = words.hashes()
    widths = np.minimum(words.counts, window)
    tables = {}
    for width in set(widths.tolist()) - {0}:
        starts = words.windows(width)
        starts = starts[widths[words.rows[starts]] == width]
        hashes = rolling_hashes(word_hashes, width)[starts]
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        hash_ties = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        is_duplicate = _windows_equal(
            words.strings,
            starts[hash_ties],
            words.strings,
            starts[hash_ties - 1],
            width,
        )
        distinct = np.delete(np.arange(len(starts)), hash_ties[is_duplicate])
        bits = min(len(hashes).bit_length() + 6, MAX_PREFILTER_BITS)
        prefilter = np.zeros(2**bits, bool)
        prefilter[hashes >> (64 - bits)] = True
        tables[width] = {
            "sieve": prefilter,
            "sieve_shift": 64 - bits,
            "hashes": hashes[distinct],
            "firsts": starts[distinct].astype(np.int32),
            "holder_offsets": np.append(distinct, len(starts)).astype(np.int32),
            "holders": words.rows[starts].astype(np.int32),
        }
    all_words = words.strings(np.arange(len(word_hashes)))
    return {
        "words": all_words,
        "ids": items["item_id"].combine_chunks(),
        "tables": tables,
    }


def _find_verified_matches(
    index: dict, width: int, words: TokenizedTexts, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and benchmark window id of each match of the given width."""
    table = index["tables"][width]
    starts = words.windows(width)
    hashes = rolling_hashes(word_hashes, width)[starts]
    is_candidate = table["sieve"][hashes >> table["sieve_shift"]]
    low, high = (
        np.searchsorted(table["hashes"], hashes[is_candidate], side)
        for side in ("left", "right")
    )
    starts = np.repeat(starts[is_candidate], high - low)
    window_ids = concat_ranges(low, high - low)
    is_match = _windows_equal(
        words.strings, starts, index["words"].take, table["firsts"][window_ids], width
    )
    return starts[is_match], window_ids[is_match]


def _search_index(
    index: dict, texts: pa.Array, previous_spans: pa.ListArray
) -> pa.Array:
    """Return a ``_MATCHES_SCHEMA`` struct per text, merging new spans with ``previous_spans``."""
    words = TokenizedTexts(texts, ALPHANUMERIC_WORD_PATTERN, fold_case=True)
    word_hashes = words.hashes()
    flat_spans = previous_spans.flatten()
    row_offsets = np.repeat(words.first_words[:-1], previous_spans.value_lengths())
    starts = [row_offsets + flat_spans.field("first_word").to_numpy()]
    stops = [starts[0] + flat_spans.field("n_words").to_numpy()]
    row_item_keys = [np.empty(0, np.int64)]
    for width, table in index["tables"].items():
        match_starts, window_ids = _find_verified_matches(
            index, width, words, word_hashes
        )
        starts.append(match_starts)
        stops.append(match_starts + width)
        rows, window_ids = np.divmod(
            np.unique(words.rows[match_starts] << 32 | window_ids), 2**32
        )
        low = table["holder_offsets"][window_ids]
        high = table["holder_offsets"][window_ids + 1]
        item_indices = table["holders"][concat_ranges(low, high - low)]
        row_item_keys.append(np.repeat(rows, high - low) << 32 | item_indices)
    rows, items = np.divmod(np.unique(np.concatenate(row_item_keys)), 2**32)
    ids = index["ids"].take(items)
    has_id = ids.is_valid().to_numpy(zero_copy_only=False)
    return to_struct_array(
        n_words=words.counts,
        spans=words.merge(np.concatenate(starts), np.concatenate(stops)),
        items=to_list_array(rows[has_id], len(texts), ids.drop_null()),
    )
