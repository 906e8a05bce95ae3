import gzip
import io
import random

import pytest

from trendlearn.llm import warc_format
from trendlearn.llm.warc_format import Archive

# Synthetic record. The block is random so that compression does not shrink it.
BLOCK = random.Random(0).randbytes(100_000)
RECORD = b"WARC/1.1\r\nContent-Length: 100000\r\n\r\n" + BLOCK + b"\r\n\r\n"


@pytest.fixture(autouse=True)
def every_member_is_large(monkeypatch):
    monkeypatch.setattr(warc_format, "UNCHECKED_MEMBER_BYTES", 1000)


def test_large_record_is_fully_decompressed():
    member = gzip.compress(RECORD)
    record = Archive(io.BytesIO(2 * member), 2 * len(member)).record_at(0)
    assert (record.block, record.successor) == (BLOCK, len(member))


@pytest.mark.parametrize("content", [RECORD, BLOCK], ids=["many records", "no record"])
def test_whole_file_gzip_is_rejected_early(content):
    data = gzip.compress(20 * content)
    stream = io.BytesIO(data)
    assert Archive(stream, len(data)).record_at(0) is None
    assert stream.tell() < 2 * len(RECORD)
