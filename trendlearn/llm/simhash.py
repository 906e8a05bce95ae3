"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprint, group and deduplicate."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.llm.batches import lengths_to_offsets, make_text_udf, concat_ranges
from trendlearn.llm.components import connected_components
from trendlearn.llm.corpus import WORD_PATTERN, document_key, row_struct
from trendlearn.llm.hamming import hamming_links
from trendlearn.llm.words import TokenizedTexts
from trendlearn.operators.skew import join_lookup
from trendlearn.runtime import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint: the bits set in over half of a text's XXH64 shingle hashes.

    ASCII letters are lowercased, the words of a shingle are joined by a space, and duplicate
    shingles count each time. A text shorter than ``shingle_words`` forms a single shingle. A null
    or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the full-text ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the document's connected component. Fingerprints are
    deduplicated before the search, so a group of exact duplicates costs the same as one document.

    Null and blank texts form one group. Duplicate rows get identical results. A row with a null id
    is linked like any other; its ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces an empty result.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return grouped.select("identity.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per ``near_duplicate_groups`` group, chosen by smallest id."""
    grouped = _with_representatives(docs, shingle_words, max_distance)
    representatives = grouped.where(F.col("identity") == F.col("leader")).select(
        "identity"
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    # Spark drops duplicate rows within each task before the shuffle, and the join reuses that shuffle.
    ranked = docs.select(document_key(), row_struct()).withColumn(
        "copy", F.row_number().over(dedup_window)
    )
    return (
        ranked.where("copy = 1")
        .join(representatives, "identity", "left_semi")
        .select("row.*")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and representative key (``leader``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = checkpoint(docs.select(document_key(), fingerprint))
    sort_key = F.struct(F.col("identity.doc_id").isNull().alias("no_id"), "identity")
    aggregations = [F.min(sort_key).alias("first"), F.count("*").alias("n")]
    distinct = checkpoint(fingerprinted.groupBy("fingerprint").agg(*aggregations))

    components = connected_components(
        hamming_links(distinct.select("fingerprint"), max_distance)
    )
    duplicates = distinct.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    duplicates = duplicates.where(F.col("root").isNotNull() | (F.col("n") > 1))
    duplicates = checkpoint(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    min_keys = checkpoint(
        duplicates.groupBy("root").agg(F.min("first")["identity"].alias("leader"))
    )
    representatives = checkpoint(
        duplicates.join(min_keys, "root").select("fingerprint", "leader")
    )
    joined = join_lookup(fingerprinted, representatives, ["fingerprint"], "left")
    return joined.withColumn("leader", F.coalesce("leader", "identity"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(texts, WORD_PATTERN, fold_case=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first_words[:-1], shingle_counts)
    rows = words.rows[starts]
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    slices = map(
        slice, offsets[starts].tolist(), (offsets[starts + widths[rows]] - 1).tolist()
    )
    shingles = map(words.single_spaced().__getitem__, slices)
    digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    hash_bytes = (
        np.fromiter(digests, np.uint64, len(starts)).view(np.uint8).reshape(-1, 8)
    )

    # Building a histogram per byte is much cheaper than counting each of the 64 bits separately.
    majority_bits = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        histogram = np.bincount(
            256 * rows + hash_bytes[:, byte_index], minlength=256 * len(texts)
        )
        bit_counts = histogram.reshape(-1, 256) @ _BYTE_TO_BITS
        majority_bits[:, byte_index] = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1
        )[:, 0]
    return pa.array(majority_bits.view(np.int64)[:, 0])
