"""Binary file I/O for Spark tasks on any Arrow filesystem: local, HDFS, S3, GCS or Azure."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs


def _get_fs_and_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified, unescaped path, as printed by Spark, to an Arrow filesystem and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(?:(\w+):)?(//[^/]*)?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), fs_path
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{authority or '//'}{quote(fs_path)}")


def open_reader(path: str) -> BinaryIO:
    """Open a buffered, seekable binary reader."""
    filesystem, fs_path = _get_fs_and_path(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 2**16)


@contextmanager
def open_to_publish(path: str) -> Iterator[BinaryIO]:
    """Open a file for atomic writing, so that failed or duplicate task attempts are safe."""
    filesystem, fs_path = _get_fs_and_path(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
