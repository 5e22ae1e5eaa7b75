"""File operations that Spark does not provide, run inside executor tasks.

Spark's file sources skip empty files and names that start with a dot or an underscore, cannot open ZIP archives,
and do not report whether an XML file is well-formed. This module therefore lists folders, copies such files to
names Spark accepts, fetches small files, decompresses archive members and validates XML. No function loads a large
file fully into memory, and none parses records.
"""

import hashlib
import io
import lzma
import posixpath
import shutil
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from typing import BinaryIO, NamedTuple
from xml.parsers import expat

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

from closebook.stores import get_filesystem, get_output_filesystem

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough that a batch of a few thousand blocks fits easily in memory when Spark reads them back.
BLOCK_BYTES = 16 << 10
LISTING_COLUMNS = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)
MEMBER_COLUMNS = "file_no int, location string, member_no int, starts_at bigint"
BLOCK_COLUMNS = "file_no int, member_no int, member string, first_line bigint, content binary, is_damaged boolean"
CHECKED_COLUMNS = "location string, member_no int, member string, status string, size_bytes bigint, lines bigint, digest binary"
ELEMENT_COLUMNS = "file_no int, elements bigint"

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ARROW_TYPES = {"int": "int32", "bigint": "int64", "boolean": "bool"}
_ROWS_PER_BATCH, _FILES_PER_BATCH = 256, 64
_READ_AHEAD_BYTES = 256 << 10
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A read from storage failed. This fails the task, whereas corrupt data only marks its archive as damaged."""


class LineBlock(NamedTuple):
    """A block of complete lines from an archive member. An empty block at line 0 marks the member as opened."""

    member_no: int = 0
    member: str | None = None
    first_line: int = 0
    content: bytes = b""
    is_damaged: bool = False


class MemberCheckResult(NamedTuple):
    """The result of an archive member's integrity check. A damaged member has no size, line count or digest."""

    member_no: int
    member: str | None = None
    status: str = "damaged"
    size_bytes: int | None = None
    lines: int | None = None
    digest: bytes | None = None


def list_folders(
    batches: Iterable[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder in a listing with its contents."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_LISTING_SCHEMA)
        yield from walk(
            root, batch.filter(batch["is_folder"])["path"].to_pylist(), recursive
        )


def walk(
    root: str, folders: Iterable[str], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the entries of ``folders`` under ``root``, one batch per folder. Timestamps are in UTC."""
    (filesystem, base), pending = get_filesystem(root), list(folders)
    while pending:
        infos = filesystem.get_file_info(
            arrow_fs.FileSelector(f"{base}/{pending.pop()}", allow_not_found=True)
        )
        infos = [
            entry
            for entry in infos
            if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
        ]
        columns = [
            [entry.path[len(base) + 1 :] for entry in infos],
            [(entry.mtime_ns or 0) // 1000 for entry in infos],
            [entry.size for entry in infos],
            [not entry.is_file for entry in infos],
        ]
        yield (entries := pa.record_batch(columns, schema=_LISTING_SCHEMA))
        if recursive:
            pending += entries.filter(entries["is_folder"])["path"].to_pylist()


def write_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path`` under ``root``. Task retries are idempotent."""
    filesystem, base = get_output_filesystem(root)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target = posixpath.normpath(f"{base}/{path}")
            if not target.startswith(f"{base}/"):
                raise ValueError(f"The path {path!r} leads out of the landing folder.")
            filesystem.create_dir(posixpath.dirname(target))
            with filesystem.open_output_stream(target, compression=None) as file:
                file.write(content.as_py())
        yield batch.select(["path"])


def fetch_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add a ``content`` column with the bytes of each listed file under ``root``. The files must be small."""
    filesystem, base = get_filesystem(root)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_file(f"{base}/{path}") as file:
            return file.read()

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            yield chunk.append_column(
                "content",
                pa.array(map(read_bytes, chunk["path"].to_pylist()), pa.binary()),
            )


def write_stand_ins(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Copy each ``original`` (a location or raw bytes) to a ``location`` in ``folder`` with a name Spark accepts."""
    filesystem, base = get_output_filesystem(folder)

    def copy_file(original: str | bytes) -> str:
        name = uuid.uuid4().hex
        with (
            _open(original) if isinstance(original, str) else io.BytesIO(original)
        ) as source:
            with filesystem.open_output_stream(
                f"{base}/{name}", compression=None
            ) as target:
                shutil.copyfileobj(source, target)
        return f"{folder}/{name}"

    for batch in batches:
        locations = pa.array(
            [copy_file(original.as_py()) for original in batch["original"]], pa.string()
        )
        yield batch.drop_columns("original").append_column("location", locations)


def list_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List each archive's members, one row per member. Only the ZIP central directory is read."""

    def iter_members() -> Iterator[tuple]:
        for file_no, location in _iter_rows(batches):
            with _open(location) as file:
                yield from (
                    (file_no, location, *member) for member in read_zip_directory(file)
                )

    return _to_record_batches(iter_members(), MEMBER_COLUMNS)


def read_zip_directory(file: BinaryIO) -> list[tuple[int, int]]:
    """Return each member's 1-based number and byte offset, or a single member 0 if the directory is unreadable."""
    try:
        members = zipfile.ZipFile(file).infolist()
    except _CORRUPT_ARCHIVE_ERRORS:
        return [(0, 0)]
    return [
        (member_no, member.header_offset % sys.maxsize)
        for member_no, member in enumerate(members, 1)
    ]


def inflate_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the listed members into line blocks. Rows for the same archive must be contiguous."""

    def iter_blocks() -> Iterator[tuple]:
        for (file_no, location), members in groupby(
            _iter_rows(batches), key=lambda row: row[:2]
        ):
            with _open(location) as file:
                yield from (
                    (file_no, *block)
                    for block in decompress_members(file, [row[2] for row in members])
                )

    return _to_record_batches(iter_blocks(), BLOCK_COLUMNS)


def decompress_members(
    file: BinaryIO, member_nos: Iterable[int]
) -> Iterator[LineBlock]:
    """Yield line blocks for the given members that end in ``.csv``. The others are only checked for corruption.

    Corruption may not be detected until a member's end, so callers must check for a damaged block before using any.
    """
    try:
        archive = zipfile.ZipFile(file)
        for member_no in member_nos:
            member, line_no = archive.infolist()[member_no - 1], 1
            is_csv = _is_csv_member(member)
            with archive.open(member) as stream:
                if is_csv:
                    yield LineBlock(member_no, member.filename)
                while data := stream.read(BLOCK_BYTES):
                    if is_csv:
                        data += stream.readline()
                        yield LineBlock(member_no, member.filename, line_no, data)
                        line_no += data.count(b"\n")
    except _CORRUPT_ARCHIVE_ERRORS:
        yield LineBlock(is_damaged=True)


def check_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Check the integrity of the listed members. Rows for the same archive must be contiguous."""

    def iter_results() -> Iterator[tuple]:
        for location, members in groupby(_iter_rows(batches), key=lambda row: row[1]):
            with _open(location) as file:
                yield from (
                    (location, *result)
                    for result in check(file, [row[2] for row in members])
                )

    return _to_record_batches(iter_results(), CHECKED_COLUMNS)


def check(file: BinaryIO, member_nos: Iterable[int]) -> Iterator[MemberCheckResult]:
    """Check each member by fully decompressing it. Unlike ``decompress_members``, continue after a damaged one."""
    try:
        archive = zipfile.ZipFile(file)
    except _CORRUPT_ARCHIVE_ERRORS:
        return map(MemberCheckResult, member_nos)
    return (_check_member(archive, member_no) for member_no in member_nos)


def _check_member(archive: zipfile.ZipFile, member_no: int) -> MemberCheckResult:
    member = archive.infolist()[member_no - 1]
    digest = hashlib.sha256()
    size = 0
    lines = 0
    has_partial_line = False
    try:
        with archive.open(member) as stream:
            while data := stream.read(_READ_AHEAD_BYTES):
                digest.update(data)
                size, lines, has_partial_line = (
                    size + len(data),
                    lines + data.count(b"\n"),
                    not data.endswith(b"\n"),
                )
    except _CORRUPT_ARCHIVE_ERRORS:
        return MemberCheckResult(member_no, member.filename)
    status = "records" if _is_csv_member(member) else "other"
    return MemberCheckResult(
        member_no,
        member.filename,
        status,
        size,
        lines + has_partial_line,
        digest.digest(),
    )


def _is_csv_member(member: zipfile.ZipInfo) -> bool:
    return member.filename.lower().endswith(".csv")


def count_elements(
    batches: Iterable[pa.RecordBatch], tag: str
) -> Iterator[pa.RecordBatch]:
    """Count each file's ``tag`` elements; null unless it is well-formed UTF-8 XML with no entity declarations."""

    def count_in_file(location: str) -> int | None:
        element_count = [0]
        parser = expat.ParserCreate("utf-8")

        def on_element(name: str, attributes: dict) -> None:
            element_count[0] += name == tag

        def on_declaration(version: str, encoding: str | None, standalone: int) -> None:
            if encoding and encoding.lower() not in ("utf-8", "us-ascii"):
                raise ValueError(encoding)

        def on_entity(name: str, *definition) -> None:
            raise ValueError(name)

        parser.StartElementHandler, parser.XmlDeclHandler = on_element, on_declaration
        parser.EntityDeclHandler = on_entity
        with _open(location) as file:
            try:
                parser.ParseFile(file)
            except (expat.ExpatError, ValueError):
                return None
        return element_count[0]

    return _to_record_batches(
        (
            (file_no, count_in_file(location))
            for file_no, location in _iter_rows(batches)
        ),
        ELEMENT_COLUMNS,
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            name: _ARROW_TYPES.get(dtype, dtype)
            for name, dtype in map(str.split, columns.split(","))
        }
    )
    return (
        pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )


class _RangedFile(io.RawIOBase):
    """A seekable reader that fetches only the requested byte ranges from storage."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("There is nothing before the start of a file.")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(read_size, self._position) if read_size > 0 else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def _open(location: str) -> Iterator[BinaryIO]:
    filesystem, path = get_filesystem(location)
    with filesystem.open_input_file(path) as file:
        yield io.BufferedReader(_RangedFile(file), _READ_AHEAD_BYTES)
