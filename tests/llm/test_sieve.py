import numpy as np
import pyarrow as pa

from trendlearn.llm import sieve


def test_bloom_filter_scales_with_input_and_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MIN_WORD_BITS", 4)
    members, non_members = np.random.default_rng(0).integers(
        2**64, size=(2, 5000), dtype=np.uint64
    )
    hashes_df = spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    bloom_filter = sieve.broadcast_bloom_filter(hashes_df, "hash").value
    assert len(bloom_filter) == 8192
    assert len(sieve.probe_bloom_filter(bloom_filter, members)) == 5000
    assert len(sieve.probe_bloom_filter(bloom_filter, non_members)) < 25
