"""Vectorized word tokenization with NumPy, and Rabin-Karp hashes of sliding word windows."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendlearn.llm.batches import (
    to_list_array,
    strings_from_buffer,
    to_struct_array,
    to_utf8_buffer,
)

WORD_SPANS_TYPE = "array<struct<first_word: int, n_words: int, start: int, end: int>>"

# Any odd number works as the base of a polynomial hash modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of every ``width`` consecutive hashes using one prefix sum."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(hashes * inverse_powers)]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively. A null text has no words.

    ``pattern`` must be a repeated character class that excludes only ASCII characters, including
    the space, so words can be matched on raw bytes. ``fold_case`` lowercases ASCII letters first.
    """

    def __init__(self, texts: pa.Array, pattern: str, fold_case: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        padded = pc.binary_join_element_wise(texts, "", " ")
        self.data, self.text_starts = to_utf8_buffer(
            pc.ascii_lower(padded) if fold_case else padded
        )
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        is_word_byte = bytes(byte in word_bytes for byte in range(256))
        self.inside = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        self.edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = self.edges[0::2], self.edges[1::2]
        self.first_words = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first_words)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        return (
            strings_from_buffer(self.data, self.edges)
            .take(2 * indices)
            .cast(pa.string())
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Words of up to 32 bytes are read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining_bytes = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending]) ^ next_blocks
            pending = pending[remaining_bytes > 8]
        for index in pending:
            word = self.data[self.starts[index] : self.ends[index]]
            hashes[index] = xxhash.xxh64_intdigest(word)
        return splitmix64(hashes)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        last_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def single_spaced(self) -> bytes:
        """Concatenate all words, each followed by a single space."""
        spaced = self.data.copy()
        keep_mask = self.inside.copy()
        spaced[self.ends], keep_mask[self.ends] = ord(" "), True
        return spaced[keep_mask].tobytes()

    def places(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.text_starts[self.rows[first_indices]],
                self.starts[first_indices],
                self.ends[last_indices],
            )
        )
        return (start - text_start).astype(np.int32), (end - text_start).astype(
            np.int32
        )

    def merge(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Merge word ranges ``[start, stop)`` into maximal spans per text, as ``WORD_SPANS_TYPE``."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        is_span_start = np.ones(len(starts), bool)
        is_span_start[1:] = (starts[1:] > max_stops[:-1]) | (
            np.diff(self.rows[starts]) != 0
        )
        starts = starts[is_span_start]
        stops = max_stops[np.roll(is_span_start, -1)]
        rows = self.rows[starts]
        char_starts, char_ends = self.places(starts, stops - 1)
        spans = to_struct_array(
            first_word=(starts - self.first_words[rows]).astype(np.int32),
            n_words=(stops - starts).astype(np.int32),
            start=char_starts,
            end=char_ends,
        )
        return to_list_array(rows, len(self.counts), spans)
