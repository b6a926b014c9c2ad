"""File system utilities that work the same on the driver and on executors.

Paths are plain strings in Spark's format: ``/mnt/share/x``, ``hdfs://host/x``, ``s3a://b/x``.
"""

import json
import os
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?P<host>//[^/]*)?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ConcurrentWrite(RuntimeError):
    """Raised when a write is rejected because another job committed to the same location first."""


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify ``path`` with the default file system so Spark and tasks resolve it identically."""
    path = os.fspath(path).rstrip("/")
    if _URI_PATTERN.fullmatch(path):
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path on {default_fs}, not {path!r}")
    return default_fs.rstrip("/") + path


def get_mounted_path(path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is not on a mounted file system."""
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None:
        return os.path.abspath(path)
    return uri["path"] if uri["scheme"] == "file" else None


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if mounted_path := get_mounted_path(path):
        return fs.LocalFileSystem(), mounted_path
    scheme, host, fs_path = _URI_PATTERN.fullmatch(path).groups(default="//")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{host}{quote(fs_path)}"
    )


def make_folder(path: str) -> None:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path, recursive=True)


def _get_file_info(path: str) -> fs.FileInfo:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    return _get_file_info(path).type != fs.FileType.NotFound


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List the files and folders directly inside ``folder``, sorted by name."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return sorted(
        filesystem.get_file_info(fs.FileSelector(fs_path)),
        key=lambda entry: entry.base_name,
    )


def list_partitions(folder: str) -> list[str]:
    """List the ``<column>=<value>`` partition folder names directly inside ``folder``."""
    return [entry.base_name for entry in list_entries(folder) if "=" in entry.base_name]


def is_file(path: str) -> bool:
    return _get_file_info(path).is_file


def list_files(path: str) -> list[fs.FileInfo]:
    """List the files directly inside ``path``, or just ``path`` itself if it is a file."""
    entries = [_get_file_info(path)] if is_file(path) else list_entries(path)
    return [entry for entry in entries if entry.is_file]


def open_input(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_output(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def require_replaceable(path: str) -> None:
    """Raise if the export target ``path`` exists and cannot be replaced atomically."""
    if _exists_on_hdfs(path):
        raise FileExistsError(
            f"HDFS cannot replace {path} in one step; export to a new place"
        )


def move(source: str, target: str) -> None:
    """Atomically rename a completed file to its final path.

    HDFS cannot rename over an existing file, so there an earlier task attempt's output is kept.
    """
    filesystem, fs_path = _resolve_filesystem(source)
    if _exists_on_hdfs(target):
        filesystem.delete_file(fs_path)
    else:
        filesystem.move(fs_path, _resolve_filesystem(target)[1])


def _exists_on_hdfs(path: str) -> bool:
    return _resolve_filesystem(path)[0].type_name == "hdfs" and exists(path)


def write_bytes(path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    move(_write_temp_file(path, content), path)


def create_file_if_absent(path: str, content: bytes) -> bool:
    """Write like ``write_bytes`` unless ``path`` exists. Return whether this call created it.

    With hard links or HDFS, exactly one concurrent writer succeeds. Without either, as on an
    object store, two writers within one request of each other can both appear to succeed.
    """
    temp_path = _write_temp_file(path, content)
    if mounted_path := get_mounted_path(path):
        with suppress(OSError):
            os.link(get_mounted_path(temp_path), mounted_path)
            os.unlink(get_mounted_path(temp_path))
            return True
    if exists(path):
        filesystem, fs_path = _resolve_filesystem(temp_path)
        filesystem.delete_file(fs_path)
        return False
    move(temp_path, path)
    return read_bytes(path) == content


def _write_temp_file(path: str, content: bytes) -> str:
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with open_output(temp_path) as stream:
        stream.write(content)
    return temp_path


def write_json(path: str, value: Any) -> None:
    write_bytes(path, json.dumps(value, indent=1).encode())


def read_bytes(path: str) -> bytes:
    with open_input(path) as stream:
        return stream.read()


def read_json(path: str) -> Any:
    return json.loads(read_bytes(path))


class AppendOnlyLog:
    """A log of write-once JSON records named ``0.json``, ``1.json`` and so on."""

    def __init__(self, folder: str):
        self._folder = folder

    def __len__(self) -> int:
        """Count records by exponential search, since a listing would grow with the history."""

        def is_missing(index: int) -> bool:
            return not exists(self._path(index))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    def __getitem__(self, index: int) -> Any:
        return read_json(self._path(index))

    def add(self, index: int, record: Any) -> None:
        """Append ``record`` at ``index``. Raises ``ConcurrentWrite`` if that index exists."""
        if index > len(self):
            raise ValueError(f"{self._folder} expects record {len(self)}, not {index}")
        make_folder(self._folder)
        if not create_file_if_absent(
            self._path(index), json.dumps(record, indent=1).encode()
        ):
            raise ConcurrentWrite(
                f"another job has written {self._path(index)} meanwhile"
            )

    def extend(self, build_next: Callable[[Any], Any], initial: Any = None) -> Any:
        """Append and return the result of ``build_next`` on the last record; retry on conflict."""
        while True:
            count = len(self)
            record = build_next(self[count - 1] if count else initial)
            with suppress(ConcurrentWrite):
                self.add(count, record)
                return record

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index}.json"


@contextmanager
def temporary_folder(parent: str, prefix: str = "_staging") -> Iterator[str]:
    """Create a uniquely named folder inside ``parent`` and delete it on exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    make_folder(folder)
    try:
        yield folder
    finally:
        if exists(folder):
            filesystem, fs_path = _resolve_filesystem(folder)
            filesystem.delete_dir(fs_path)
