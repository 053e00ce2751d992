"""Executor-side file I/O: decompressing ZIP members and reading CSV headers.

Spark has no reader for either, so the flight jobs run these steps in Python tasks. They only do
I/O; row parsing and type casting are left to the JVM. The module is pickled by value with the
tasks, so the library does not need to be installed on the executors.
"""

import csv
import hashlib
import io
import lzma
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import IO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNPACKED = "unpacked"
NO_CSV = "no_csv"
BAD_ARCHIVE = "bad_archive"

COPY_BYTES = 1 << 20
BLOCK_BYTES = 64 << 10
MAX_NAME_LENGTH = 200

# Exceptions that the zipfile module raises for corrupt, encrypted and unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

OUTCOME_SCHEMA = pa.schema(
    [
        ("archive_name", pa.string()),
        ("status", pa.string()),
        ("member", pa.string()),
        ("csv_bytes", pa.int64()),
        ("csv_crc32", pa.int64()),
    ]
)
BLOCK_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("archive_name", "status", "header", "lines")]
)

Batches = Iterable[pa.RecordBatch]


class ArchiveOutcome(NamedTuple):
    """An archive's status and the metadata of its CSV member, if any."""

    status: str
    member: str | None = None
    csv_bytes: int | None = None
    csv_crc32: int | None = None


def csv_file_name(archive_name: str) -> str:
    """Return a safe CSV file name that is unique to the archive."""
    name = quote(archive_name, safe="")
    if name[:1] in ("", "_", ".") or len(name) > MAX_NAME_LENGTH:
        # Hash names that Spark would treat as hidden or that the file system would reject.
        name = f"archive@{hashlib.sha256(archive_name.encode()).hexdigest()}"
    return f"{name}.csv"


def unpack(archives: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    """Extract each archive's CSV into ``folder`` unless already present, and yield the outcomes."""
    file_system, directory = resolve_file_system(folder)
    file_system.create_dir(directory)
    for batch in archives:
        rows = []
        for name, body in _iter_archives(batch):
            outcome = _inspect_archive(body)
            target = f"{directory}/{csv_file_name(name)}"
            if (
                outcome.member
                and file_system.get_file_info(target).size != outcome.csv_bytes
            ):
                temp_path = f"{directory}/_unfinished-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as output:
                    is_valid = _copy_member(body, output)
                if is_valid:
                    file_system.move(temp_path, target)
                else:
                    file_system.delete_file(temp_path)
                    outcome = ArchiveOutcome(BAD_ARCHIVE)
            rows.append({"archive_name": name, **outcome._asdict()})
        yield pa.RecordBatch.from_pylist(rows, OUTCOME_SCHEMA)


def inflate(archives: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each archive's CSV text in blocks of whole ``lines``, then a row with its ``status``.

    Corruption may only be detected at the end of a member, so the blocks are valid only if that
    status is ``UNPACKED``.
    """
    for batch in archives:
        for name, body in _iter_archives(batch):
            for block in _iter_blocks(body):
                yield pa.RecordBatch.from_pylist(
                    [{"archive_name": name, **block}], BLOCK_SCHEMA
                )


def locate_columns(
    files: Batches, columns: Sequence[str], comment: str | None
) -> Iterator[pa.RecordBatch]:
    """Add each column's first position in the header of each ``path``, or -1 if it is missing.

    Matching is case-insensitive. ``positions`` is null for a file without a header. Reading stops
    after the header.
    """
    for batch in files:
        headers = (
            _read_header(path, comment) for path in batch.column("path").to_pylist()
        )
        positions = [header and _positions(header, columns) for header in headers]
        yield batch.append_column(
            "positions", pa.array(positions, pa.list_(pa.int32()))
        )


def _positions(header: str, columns: Sequence[str]) -> list[int]:
    names = next(csv.reader([header.lower()]))
    return [
        names.index(name) if name in names else -1 for name in map(str.lower, columns)
    ]


def _read_header(path: str, comment: str | None) -> str | None:
    file_system, resolved_path = resolve_file_system(path)
    with io.BufferedReader(file_system.open_input_stream(resolved_path)) as stream:
        for line in map(_decode_header, stream):
            if line.strip() and not (comment and line.startswith(comment)):
                return line
    return None


def _iter_archives(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    for name, body in zip(batch.column("archive_name"), batch.column("body")):
        yield name.as_py(), body.as_py()


def _first_csv(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    return next(
        (info for info in archive.infolist() if info.filename.endswith(".csv")), None
    )


@contextmanager
def _open_member(body: bytes) -> Iterator[IO[bytes]]:
    with zipfile.ZipFile(io.BytesIO(body)) as archive, archive.open(
        _first_csv(archive)
    ) as member:
        yield member


def _inspect_archive(body: bytes) -> ArchiveOutcome:
    """Read the CSV member's metadata from the ZIP central directory, without decompressing it."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            info = _first_csv(archive)
    except _ZIP_ERRORS:
        return ArchiveOutcome(BAD_ARCHIVE)
    return (
        ArchiveOutcome(UNPACKED, info.filename, info.file_size, info.CRC)
        if info
        else ArchiveOutcome(NO_CSV)
    )


def _copy_member(body: bytes, output: IO[bytes]) -> bool:
    """Decompress the CSV member into ``output``; return False if it is corrupt."""
    for chunk in _iter_chunks(body):
        if chunk is None:
            return False
        output.write(chunk)
    return True


def _iter_chunks(body: bytes) -> Iterator[bytes | None]:
    """Yield the member's bytes in chunks, then None if it is corrupt.

    Writes happen outside this generator, so storage errors are not mistaken for corruption.
    """
    try:
        with _open_member(body) as member:
            while chunk := member.read(COPY_BYTES):
                yield chunk
    except _ZIP_ERRORS:
        yield None


def _iter_blocks(body: bytes) -> Iterator[dict[str, str]]:
    if (status := _inspect_archive(body).status) != UNPACKED:
        yield {"status": status}
        return
    try:
        with _open_member(body) as member:
            header = next(filter(None, map(_decode_header, member)), "")
            while block := member.read(BLOCK_BYTES) + member.readline():
                yield {"header": header, "lines": block.decode(errors="replace")}
    except _ZIP_ERRORS:
        yield {"status": BAD_ARCHIVE}
    else:
        yield {"status": status, "header": header}


def _decode_header(line: bytes) -> str:
    return line.decode("utf-8-sig", errors="replace").rstrip("\r\n")


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path (not percent-encoded)."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
