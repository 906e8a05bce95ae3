"""A bounded-size Bloom filter for prefiltering rows before an exact join with a set of any size."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each hash sets three bits in one 64-bit word. Allocate a word per hash, clamped to 8-64 MB.
MIN_WORD_BITS, MAX_WORD_BITS = 20, 23
_BIT_SHIFTS = (0, 6, 12)


def broadcast_bloom_filter(df: DataFrame, hash_column: str) -> Broadcast:
    """Build and broadcast a Bloom filter of well-mixed 64-bit hashes. Scans ``df`` twice."""
    index_bits = min(max(df.count().bit_length(), MIN_WORD_BITS), MAX_WORD_BITS)
    word_index = F.shiftrightunsigned(hash_column, 64 - index_bits).alias("word")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(({hash_column} >> {n}) & 63))" for n in _BIT_SHIFTS
    )
    word_masks = (
        df.groupBy(word_index).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(2**index_bits, np.int64)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def probe_bloom_filter(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes in the set, possibly with some false positives."""
    index_bits = (len(sieve) - 1).bit_length()
    words = sieve[hashes >> (64 - index_bits)]
    bits = [words >> (hashes >> shift & 63) for shift in _BIT_SHIFTS]
    return np.flatnonzero(np.bitwise_and.reduce(bits) & 1)
