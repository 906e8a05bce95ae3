"""Link 64-bit fingerprints by Hamming distance using multi-index hashing (Norouzi, 2012).

The segment count is chosen so that any matching pair differs by at most two bits in some segment.
The radius-one Hamming balls around those two segment values then overlap. Each fingerprint is
therefore indexed under every value in its balls, and those sharing a bucket are compared in full.
A distance of four gives two hash tables with 32-bit keys, in which random collisions stay rare up
to billions of fingerprints.

A dense cluster of near-duplicates would create a hot bucket with quadratic cost. Its members are
linked through Hamming balls around the full fingerprint instead, which is also exact and needs no
pairwise comparisons.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlearn.llm.components import union_components
from trendlearn.runtime import checkpoint

FINGERPRINT_BITS = 64
MAX_DISTANCE = 6

CROWDED_SEGMENT_VALUE = 16_384
ENTRIES_PER_CELL = 100_000


def hamming_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) linking fingerprints within ``max_distance`` bits.

    ``fingerprints`` must have one row per distinct ``fingerprint`` and is read several times. Tasks
    return spanning forests rather than all matching pairs; the connected components are the same.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    num_segments = max(max_distance // 3 + 1, 2)
    segments = fingerprints.select(
        "fingerprint", F.inline(_segment_values(num_segments))
    )
    bucket_key = F.explode(_segment_hamming_ball()).alias("key")
    entries = segments.select("fingerprint", bucket_key)
    entry_count = fingerprints.count() * (FINGERPRINT_BITS + num_segments)

    value_counts = segments.groupBy("value", "width").count()
    hot_keys = checkpoint(
        value_counts.where(F.col("count") > CROWDED_SEGMENT_VALUE).select(bucket_key)
    )
    if hot_keys.count() == 0:
        return _compare_in_buckets(entries, entry_count, max_distance)
    hot_fingerprints = (
        entries.join(hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    bucket_links = _compare_in_buckets(
        entries.join(hot_keys, "key", "anti"), entry_count, max_distance
    )
    return bucket_links.unionByName(_meet_in_the_middle(hot_fingerprints, max_distance))


def _segment_values(num_segments: int) -> Column:
    """Return each segment's ``value`` and ``width``; the value's high bits hold the segment index."""
    bounds = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]

    def extract_segment(index: int) -> Column:
        width = bounds[index + 1] - bounds[index]
        bits = F.shiftrightunsigned("fingerprint", bounds[index]).bitwiseAND(
            2**width - 1
        )
        return F.struct(
            (bits + (index << 32)).alias("value"), F.lit(width).alias("width")
        )

    return F.array(*map(extract_segment, range(num_segments)))


def _segment_hamming_ball() -> Column:
    masks = F.slice(
        _long_array_literal([0, *(1 << bit for bit in range(32))]),
        1,
        F.col("width") + 1,
    )
    return F.transform(masks, lambda mask: F.col("value").bitwiseXOR(mask))


def _long_array_literal(unsigned: list[int]) -> Column:
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    return F.split(F.lit(" ".join(map(str, signed))), " ").cast("array<long>")


def _compare_in_buckets(
    entries: DataFrame, entry_count: int, max_distance: int
) -> DataFrame:
    """Hash-partition the buckets into groups of bounded size and link matches within each bucket."""
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(entry_count // ENTRIES_PER_CELL, num_partitions)

    def find_links(group: pa.Table) -> pa.Table:
        fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
        endpoints = _spanning_links(group["key"].to_numpy(), fingerprints, max_distance)
        return pa.table(
            [endpoint.view(np.int64) for endpoint in endpoints],
            ["fingerprint", "other"],
        )

    partitioned = entries.withColumn(
        "cell", F.pmod(F.hash("key", F.lit(num_groups)), F.lit(num_groups))
    )
    return partitioned.groupBy("cell").applyInArrow(
        find_links, "fingerprint long, other long"
    )


def _spanning_links(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest by comparing pairs within all buckets, one index offset at a time."""
    order = np.argsort(keys)
    keys = np.append(keys[order], -1)
    fingerprints = fingerprints[order]
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    active, offset = np.arange(len(fingerprints)), 1
    while len(active := active[keys[active] == keys[active + offset]]):
        distances = np.bitwise_count(
            fingerprints[active] ^ fingerprints[active + offset]
        )
        matches = active[distances <= max_distance]
        left = roots[node_ids[matches]]
        right = roots[node_ids[matches + offset]]
        if (left != right).any():
            roots = union_components(roots, left, right)
        offset += 1
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]


def _meet_in_the_middle(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link matching fingerprints at a fixed cost per fingerprint, regardless of cluster size.

    Every matching pair has a midpoint within half of ``max_distance`` of both, rounded down for one
    and up for the other. Any fingerprint within a midpoint's larger radius therefore matches every
    fingerprint within its smaller radius.
    """
    radii = range((max_distance + 1) // 2 + 1)
    masks = [
        sum(1 << bit for bit in bits)
        for r in radii
        for bits in combinations(range(FINGERPRINT_BITS), r)
    ]
    exploded = fingerprints.select(
        "fingerprint", F.explode(_long_array_literal(masks)).alias("flip")
    )
    candidate = F.when(F.bit_count("flip") <= max_distance // 2, F.col("fingerprint"))
    representative = F.min(candidate).over(
        Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    )
    return exploded.select("fingerprint", representative.alias("other")).dropna()
