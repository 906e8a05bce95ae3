"""All archives in these tests are synthetic, including the nested and corrupt ones."""

import gzip
from datetime import datetime, timezone
from email import message_from_bytes
from itertools import accumulate

import pytest
from pyspark.errors import PythonException

from tests.compare import assert_same_rows, rows_of
from tests.llm import by_hand, made_up
from trendlearn.llm import queries, warc_reader
from trendlearn.llm.warc_pages import build_page_index, restore_pages, write_warc
from trendlearn.llm.warc_reader import read_warc


def make_warc_record(block: bytes) -> bytes:
    fields = (
        f"WARC-Type: resource\r\nNote: two\r\n lines\r\nContent-Length: {len(block)}"
    )
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"


def stored_in_gzip(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=0)


def expected_index(pages):
    for page_id, _, html in pages:
        size = len((html or "").encode())
        canonical_id = min(
            {other_id for other_id, _, other_html in pages if other_html == html}
            - {None},
            default=None,
        )
        is_revisit = size >= 100 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, size, by_hand.sha256(html or ""), *type_and_reference


def test_sample_pages(spark, sample_dir, sample):
    result = queries.archived_pages(spark, sample_dir)
    assert_same_rows(rows_of(result), list(expected_index(sample("pages"))))


def test_writes_standard_gzipped_warc_records(frame, tmp_path):
    html = "é" * 50
    captured_at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    pages = frame(
        [(n, f"http://example.com/{n}", html) for n in (1, 2)], made_up.PAGES_SCHEMA, 1
    )
    write_warc(pages, str(tmp_path / "out"), captured_at=captured_at)
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    _, response, revisit = gzip.decompress(path.read_bytes()).split(b"WARC/1.1\r\n")
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 100"
    for record, body in ((response, html.encode()), (revisit, b"")):
        block = http_headers + b"\r\n\r\n" + body
        header = message_from_bytes(record)
        assert record.endswith(b"\r\n\r\n" + block + b"\r\n\r\n")
        assert header["Content-Length"] == str(len(block))
        assert header["WARC-Date"] == "2024-05-01T00:00:00Z"
        assert header["WARC-Payload-Digest"] == f"sha256:{by_hand.sha256(html)}"
    assert header["WARC-Refers-To"] == message_from_bytes(response)["WARC-Record-ID"]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "out"))


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(
    spark, frame, tmp_path, every_size_is_large, compress
):
    nested = (make_warc_record(b"inner") * 30).decode()
    texts = [
        None,
        "",
        *["x" * 99, "é" * 50] * 2,
        "\r\n\r\n\0😀",
        nested,
        "long " * 9000,
    ]
    pages = [(20 - n, f"http://example.com/{n}", html) for n, html in enumerate(texts)]
    pages += [(n, "http://example.com/hot", nested) for n in range(30, 45)]
    pages += [
        pages[5],
        (None, None, nested),
        (None, None, "y" * 200),
        (50, "a\r\n\r\nb: c", "z"),
    ]
    write_warc(
        frame(pages, made_up.PAGES_SCHEMA),
        str(tmp_path / "web archive"),
        compress=compress,
    )
    records = read_warc(spark, str(tmp_path / "web archive"), range_bytes=9000)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(
        rows_of(build_page_index(records).select(columns)), list(expected_index(pages))
    )
    normalised_urls = {None: "about:blank", "a\r\n\r\nb: c": "a%0D%0A%0D%0Ab: c"}
    expected = [
        (page_id, normalised_urls.get(url, url), html or "")
        for page_id, url, html in pages
    ]
    assert_same_rows(rows_of(restore_pages(records)), expected)


@pytest.mark.parametrize("pack", [bytes, stored_in_gzip])
@pytest.mark.parametrize("range_bytes", [173, 10**6])
def test_records_inside_payloads_are_rejected(spark, tmp_path, pack, range_bytes):
    inner = pack(make_warc_record(b"inner"))
    unterminated_record = make_warc_record(b"tail")[:-4]
    blocks = [
        b"",
        inner * 9,
        b"WARC/1.0\r\n" * 5,
        unterminated_record,
        bytes(range(256)),
        inner,
    ]
    members = [pack(make_warc_record(block)) for block in blocks]
    path = tmp_path / "nested.warc"
    size = path.write_bytes(b"".join(members))
    assert (
        len(warc_reader._find_candidate_records(str(path), size, 0, size))
        >= len(blocks) + 10
    )
    records = read_warc(spark, str(path), range_bytes).orderBy("offset").collect()
    offsets = accumulate(map(len, members), initial=0)
    assert [(row.offset, row.payload) for row in records] == list(zip(offsets, blocks))
    assert records[0].fields == {
        "warc-type": "resource",
        "note": "two lines",
        "content-length": "0",
    }


def test_truncated_file_raises_if_strict_else_returns_complete_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut short")[:-6]
    )
    with pytest.raises(
        PythonException, match=f"record at byte {len(make_warc_record(b'whole'))}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    valid_records = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in valid_records] == [b"whole"]


def test_empty_table(spark, frame, tmp_path):
    write_warc(frame([], made_up.PAGES_SCHEMA), str(tmp_path / "none"))
    assert build_page_index(read_warc(spark, str(tmp_path / "none"))).count() == 0
