"""Batched byte-level BPE tokenization, using a ranks file in tiktoken format."""

import base64
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from trendlearn.llm.batches import strings_from_buffer, to_utf8_buffer

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"

# Pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern always splits before a space that is followed by non-whitespace. This lookup table
# covers the leading bytes of all UTF-8 whitespace characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# No segment between two such splits can contain this, so it can delimit segments in one encode call.
_SEPARATOR = "\0 x"


def load_encoding(ranks_path: str | None = None) -> tiktoken.Encoding:
    """Load a ranks file, by default from ``TOKENIZER_DIR``. End-of-text gets the next free id."""
    if ranks_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a ranks file, or set TOKENIZER_DIR to find {DEFAULT_RANKS_FILE}"
            )
        ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    with open(ranks_path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    next_id = max(ranks.values()) + 1
    special_tokens = {END_OF_TEXT: next_id, _SEPARATOR: next_id + 1}
    name = os.path.basename(ranks_path)
    return tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def token_id_dtype(encoding: tiktoken.Encoding) -> np.dtype:
    """Return uint16 if it fits every token id, otherwise uint32."""
    return np.dtype("<u2" if encoding.eot_token < 2**16 else "<u4")


def encode_texts(
    encoding: tiktoken.Encoding, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text.

    The ids match ``encoding.encode_ordinary`` on each text, but each distinct word is encoded once.
    """
    data, text_starts = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_offsets[~_MAY_BE_SPACE[data[space_offsets + 1]]]] = True
    is_boundary[text_starts[1:] - 1] = False
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = strings_from_buffer(data, boundaries).dictionary_encode()

    delimited = pc.binary_join_element_wise(
        segments.dictionary.cast(pa.string()), "", _SEPARATOR
    )
    joined = to_utf8_buffer(delimited)[0].tobytes().decode()
    ids = encoding.encode_to_numpy(
        joined, allowed_special={_SEPARATOR}, disallowed_special=()
    )
    separator_indices = np.flatnonzero(ids == encoding.max_token_value)
    offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
    ids = np.delete(ids, separator_indices).astype(token_id_dtype(encoding))
    ids_by_segment = pa.LargeListArray.from_arrays(offsets, ids)

    encoded = ids_by_segment.take(segments.indices)
    first_segments = np.searchsorted(boundaries, text_starts)
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[first_segments]
