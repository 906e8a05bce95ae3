"""Parse a single WARC record (ISO 28500) at a file offset, uncompressed or as a gzip member."""

import io
import re
import zlib
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
RECORD_END = b"\r\n\r\n"

# Parsing limits that bound the work spent on text that only resembles the start of a header.
MAX_FIELDS = 1024
MAX_LINE_BYTES = 2**24
# Above this size, a gzip member is only decompressed up to the record size its header declares.
UNCHECKED_MEMBER_BYTES = 2**25

_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n", re.DOTALL)


class Record(NamedTuple):
    """Header ``fields`` keyed by lowercase name, the content ``block``, and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int

    def payload(self) -> bytes:
        """Return the content block, stripping the HTTP header if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(RECORD_END)[2]
        return self.block


class Archive:
    """An open WARC file of ``size`` bytes. Every record in it starts with ``magic``."""

    def __init__(self, stream: BinaryIO, size: int):
        self.stream, self.size = stream, size
        self.magic = (
            GZIP_MAGIC if stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
        )

    def find_magic(self, start: int, stop: int) -> list[int]:
        """Return all offsets in ``[start, stop)`` at which a record could start."""
        self.stream.seek(start)
        data = self.stream.read(stop - start + len(self.magic) - 1)
        return [
            start + match.start() for match in re.finditer(re.escape(self.magic), data)
        ]

    def record_at(self, offset: int, with_block: bool = True) -> Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        self.stream.seek(offset)
        if self.magic == PLAIN_MAGIC:
            return _read_record(self.stream, self.size, with_block)
        member = _decompress_gzip_member(self.stream)
        record = _read_record(io.BytesIO(member), len(member), with_block)
        is_single_record = record is not None and record.successor == len(member)
        return (
            record._replace(successor=self.stream.tell()) if is_single_record else None
        )


def _decompress_gzip_member(stream: BinaryIO) -> bytes:
    """Decompress the current gzip member and seek to its end. Return empty bytes if it is corrupt.

    A large member that extends past its first record, such as a file gzipped as a whole, is treated
    as corrupt before it can exhaust memory.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunks = []
    size, limit = 0, UNCHECKED_MEMBER_BYTES
    try:
        while not decompressor.eof and (data := stream.read(2**14)):
            chunks.append(decompressor.decompress(data))
            size += len(chunks[-1])
            if size > limit and size > (
                limit := _declared_record_size(b"".join(chunks))
            ):
                return b""
    except zlib.error:
        return b""
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else b""


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    fields, name = {}, None
    for _ in range(MAX_FIELDS):
        line = stream.readline(MAX_LINE_BYTES)
        if line == b"\r\n":
            return fields
        if field_match := _FIELD_PATTERN.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            break
    return None


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """The fields of a well-formed header, which has a ``content-length``."""
    if stream.read(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        return None
    fields = _read_fields(stream) or {}
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _declared_record_size(prefix: bytes) -> int:
    """Return the declared size of the record starting with ``prefix``, or 0 for an invalid header."""
    stream = io.BytesIO(prefix)
    fields = _read_header(stream)
    return (
        stream.tell() + int(fields["content-length"]) + len(RECORD_END) if fields else 0
    )


def _read_record(stream: BinaryIO, size: int, with_block: bool) -> Record | None:
    fields = _read_header(stream)
    if fields is None:
        return None
    length = int(fields["content-length"])
    block_end = stream.tell() + length
    if block_end + len(RECORD_END) > size:
        return None
    block = stream.read(length) if with_block else None
    stream.seek(block_end)
    is_terminated = stream.read(len(RECORD_END)) == RECORD_END
    return Record(fields, block, block_end + len(RECORD_END)) if is_terminated else None
