from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from trendlearn.llm.batches import lengths_to_offsets
from trendlearn.llm.gaps import pack_ids, unpack_ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=6), max_size=5
    )
)
def test_id_lists_round_trip_in_any_order(id_lists):
    start_offsets = lengths_to_offsets(list(map(len, id_lists)))[:-1]
    packed = pack_ids(np.array([*chain(*id_lists)], np.int64), start_offsets)
    assert unpack_ids(packed).tolist() == [*chain(*id_lists)]
    assert unpack_ids(packed[::-1]).tolist() == [*chain(*id_lists[::-1])]


def test_small_deltas_encode_to_one_byte_each():
    (packed,) = pack_ids(2**40 + 127 * np.arange(1000), np.array([0])).to_pylist()
    assert len(packed) == 6 + 999
