from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import made_up
from trendlearn.llm import queries
from trendlearn.llm.packing import best_fit_decreasing, load_part, write_packed_tokens
from trendlearn.llm.tokens import encode_texts, load_encoding


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


pieces = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "x",
        "'s",
        "é",
        "7",
        ".",
        "\0",
        "\x85",
        " ",
        " ",
        "　",
        "<|endoftext|>",
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(pieces, max_size=12).map("".join) | st.text(), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoding, texts):
    token_ids, offsets = encode_texts(encoding, pa.array(texts))
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [encoding.encode_ordinary(text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=40), st.integers(16, 19))
def test_assigns_each_item_to_best_fit_sequence(sizes, capacity):
    sequences, starts = best_fit_decreasing(np.array(sizes, int), capacity)
    free_space = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        best_fit = min(
            (space for space in free_space.values() if space >= sizes[item]),
            default=capacity,
        )
        assert (
            free_space.get(sequences[item], capacity)
            == best_fit
            == capacity - starts[item]
        )
        free_space[sequences[item]] = best_fit - sizes[item]


def assert_lossless(segments, output_dir, docs, encoding, seq_len):
    """Verify all document segments against the packed files and return the packing efficiency."""
    parts = {
        part_id: load_part(output_dir, part_id)
        for part_id in {row.part for row in segments}
    }
    actual = Counter()
    for doc_id, piece, part_id, sequence, start, length in segments:
        span = sequence, slice(start, start + length)
        assert parts[part_id].position_ids[span].tolist() == list(range(length))
        actual[doc_id, piece, tuple(parts[part_id].input_ids[span].tolist())] += 1
    expected = Counter()
    for doc_id, text, *_ in docs:
        token_ids = (*encoding.encode_ordinary(text or ""), encoding.eot_token)
        starts = range(0, len(token_ids), seq_len)
        expected.update(
            (doc_id, i // seq_len, token_ids[i : i + seq_len]) for i in starts
        )
    assert actual == expected
    for part in parts.values():
        segment_starts = np.flatnonzero(part.position_ids == 0)
        assert part.cu_seqlens.tolist() == [*segment_starts, part.input_ids.size]
    return sum(row.length for row in segments) / sum(
        part.input_ids.size for part in parts.values()
    )


def test_sample_packing_is_lossless_and_efficient(
    spark, sample_dir, sample, encoding, tmp_path
):
    output_dir = str(tmp_path / "packed tokens")
    segments = queries.packed_token_segments(spark, sample_dir, output_dir).collect()
    assert (
        assert_lossless(segments, output_dir, sample("documents"), encoding, 2048)
        > 0.99
    )


def test_packing_is_independent_of_row_order_and_partitioning(
    frame, awkward_rows, encoding, tmp_path
):
    outputs = []
    for rows, partitions in ((awkward_rows, 1), (awkward_rows[::-1], 4)):
        docs, output_dir = frame(rows, partitions=partitions), tmp_path / str(
            partitions
        )
        segments = write_packed_tokens(docs, str(output_dir), 100, part_bytes=400_000)
        outputs.append(
            {path.name: path.read_bytes() for path in output_dir.glob("*.npy")}
        )
    assert_lossless(segments.collect(), str(output_dir), awkward_rows, encoding, 100)
    assert len(outputs[0]) > 3 and outputs[0] == outputs[1]


def test_skewed_duplicates_are_balanced_across_parts(frame, encoding, tmp_path):
    rows = (
        [(1, made_up.generate_text(1, 12))] * 900 + [(None, None)] * 300 + [(2, "once")]
    )
    output_dir = str(tmp_path / "packed")
    segments = write_packed_tokens(
        frame(rows), output_dir, 100, part_bytes=20_000
    ).collect()
    assert_lossless(segments, output_dir, rows, encoding, 100)
    part_sizes = Counter(row.part for row in segments)
    assert len(part_sizes) > 5 and max(part_sizes.values()) < 1.5 * len(segments) / len(
        part_sizes
    )


def test_empty_table_and_existing_output_dir(frame, tmp_path):
    assert write_packed_tokens(frame([]), str(tmp_path / "new")).count() == 0
    with pytest.raises(FileExistsError):
        write_packed_tokens(frame([]), str(tmp_path))
