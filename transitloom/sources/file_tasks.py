"""File I/O that runs inside Spark tasks, on Arrow record batches.

Spark's text source cannot number lines, read only a header, take its input paths from a
DataFrame, carry state between lines or write a file with a given name. These functions cover only
those cases; fields are parsed in DataFrame expressions. Files are streamed, never fully loaded.
"""

import gzip
import io
import re
import shutil
import sys
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = "folder string, file_name string, path string, modified_micros bigint"
SPAN_SCHEMA = (
    "first_line bigint, section_line binary, latest_marker binary, lines array<binary>"
)
MEMBER_SCHEMA = "delivery_id bigint, block bigint, member binary"

_CHUNK_BYTES = 4 << 20
_FILES_PER_BATCH = 10_000
_MEMBERS_PER_BATCH = 32
_ROWS_PER_COPY = 1000
_FASTEST_COMPRESSION = 1
_URI = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_file_system_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class CorruptFileError(OSError):
    """Raised when a file is not a valid, complete gzip stream."""


def list_files(batches: Batches) -> Batches:
    """List the ``.gz`` files in the path of each ``(folder, path)`` row, non-recursively."""
    for row in _rows(batches):
        filesystem, path = _resolve_uri(row["path"])
        entries = filesystem.get_file_info(fs.FileSelector(path))
        gzip_files = (
            entry for entry in entries if entry.is_file and entry.path.endswith(".gz")
        )
        for file_batch in batched(gzip_files, _FILES_PER_BATCH):
            yield pa.record_batch(
                {
                    "folder": [row["folder"]] * len(file_batch),
                    "file_name": [entry.base_name for entry in file_batch],
                    "path": [
                        f"{row['path']}/{entry.base_name}" for entry in file_batch
                    ],
                    "modified_micros": [entry.mtime_ns // 1000 for entry in file_batch],
                }
            )


def read_lines(batches: Batches) -> Batches:
    """Expand each ``path`` into one row per line, with a 1-based ``line_no`` and ``line_bytes``."""
    for row in _rows(batches):
        next_line_no = 1
        for lines in _read_line_chunks(row.pop("path")):
            file_columns = {
                name: pa.repeat(value, len(lines)) for name, value in row.items()
            }
            line_numbers = pa.arange(next_line_no, next_line_no + len(lines))
            yield pa.record_batch(
                {**file_columns, "line_no": line_numbers, "line_bytes": lines}
            )
            next_line_no += len(lines)


def read_spans(
    batches: Batches, section_mark: str, label_mark: str, max_lines: int
) -> Batches:
    """Expand each ``path`` into spans of at most ``max_lines`` consecutive ``lines``.

    A line prefixed with either marker starts a new span. Each span carries its starting line number
    (``first_line``), the current ``section_line`` and the ``latest_marker`` of either type.
    """
    for row in _rows(batches):
        next_line_no, section, marker = 1, None, None
        for lines in _read_line_chunks(row.pop("path")):
            mask = pc.or_(
                pc.starts_with(lines, section_mark), pc.starts_with(lines, label_mark)
            )
            marker_indices = set(pc.indices_nonzero(mask).to_pylist())
            starts, span_markers = (
                sorted(marker_indices.union(range(0, len(lines), max_lines))),
                [],
            )
            for start in starts:
                if start in marker_indices:
                    marker = lines[start].as_py()
                    section = (
                        marker if marker.startswith(section_mark.encode()) else section
                    )
                span_markers.append((section, marker))
            sections, latest_markers = zip(*span_markers, strict=True)
            yield pa.record_batch(
                {
                    **{
                        name: pa.repeat(value, len(starts))
                        for name, value in row.items()
                    },
                    "first_line": [next_line_no + start for start in starts],
                    "section_line": pa.array(sections, pa.binary()),
                    "latest_marker": pa.array(latest_markers, pa.binary()),
                    "lines": pa.ListArray.from_arrays([*starts, len(lines)], lines),
                }
            )
            next_line_no += len(lines)


def add_fault(batches: Batches) -> Batches:
    """Add a ``fault`` column with the decompression error for each ``path``, or null if valid."""
    for batch in batches:
        errors = [_check_file(path) for path in batch["path"].to_pylist()]
        yield batch.append_column("fault", pa.array(errors, pa.string()))


def add_first_line(batches: Batches) -> Batches:
    """Add a ``first_line`` column for each ``path``, without decompressing the whole file."""
    for batch in batches:
        first_lines = [_read_first_line(path) for path in batch["path"].to_pylist()]
        yield batch.append_column("first_line", pa.array(first_lines, pa.binary()))


def add_line_count(batches: Batches) -> Batches:
    """Add a ``line_count`` column for each ``path``."""
    for batch in batches:
        counts = [
            sum(map(len, _read_line_chunks(path))) for path in batch["path"].to_pylist()
        ]
        yield batch.append_column("line_count", pa.array(counts, pa.int64()))


def compress_text(batches: Batches) -> Batches:
    """Compress sorted ``(delivery_id, block, line)`` rows into one gzip ``member`` per block."""
    schema = pa.schema(
        {"delivery_id": pa.int64(), "block": pa.int64(), "member": pa.binary()}
    )
    members = (
        (
            *key,
            gzip.compress(
                _join_lines([lines for _, lines in parts]), _FASTEST_COMPRESSION
            ),
        )
        for key, parts in groupby(_group_lines_by_block(batches), key=itemgetter(0))
    )
    for member_batch in batched(members, _MEMBERS_PER_BATCH):
        yield pa.record_batch(list(zip(*member_batch, strict=True)), schema=schema)


def write_members(batches: Batches) -> Batches:
    """Concatenate the chunks in sorted ``(path, piece)`` rows into one file per path."""
    for uri, rows in groupby(_rows(batches), key=itemgetter("path")):
        with _open_atomic_output(uri) as target:
            for row in rows:
                target.write(row["piece"] or gzip.compress(b""))
        yield pa.record_batch({"path": [uri]})


def merge_csv_parts(batches: Batches) -> Batches:
    """Merge the CSV part files in each ``pieces`` directory into ``path``, keeping one header."""
    for row in _rows(batches):
        filesystem, parts_dir = _resolve_uri(row["pieces"])
        entries = filesystem.get_file_info(fs.FileSelector(parts_dir))
        part_paths = [entry.path for entry in entries if entry.path.endswith(".csv")]
        with _open_atomic_output(row["path"]) as target:
            for i, part_path in enumerate(
                sorted(part_paths, key=lambda path: (len(path), path))
            ):
                with io.BufferedReader(
                    filesystem.open_input_stream(part_path)
                ) as source:
                    if i:
                        source.readline()
                    shutil.copyfileobj(source, target, _CHUNK_BYTES)
        yield pa.record_batch({"path": [row["path"]]})


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_COPY):
            yield from batch.slice(start, _ROWS_PER_COPY).to_pylist()


def _group_lines_by_block(batches: Batches) -> Iterator[tuple[tuple, pa.Array]]:
    for batch in batches:
        keys = batch["delivery_id"], batch["block"]
        run_ends = {
            end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield tuple(key[start].as_py() for key in keys), batch["line"][start:end]


def _join_lines(parts: list[pa.Array]) -> bytes:
    lines = pa.concat_arrays(parts).drop_null()
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), b"\r\n")
    return text[0].as_py() + b"\r\n"


def _check_file(uri: str) -> str | None:
    try:
        with _open_gzip(uri) as source:
            source.seek(0, io.SEEK_END)
    except CorruptFileError as error:
        return str(error)
    return None


def _read_first_line(uri: str) -> bytes:
    with _open_gzip(uri) as source:
        return _normalize_line_endings(source.readline())


def _read_line_chunks(uri: str) -> Iterator[pa.Array]:
    with _open_gzip(uri) as source:
        while chunk := source.read(_CHUNK_BYTES):
            complete_lines = _normalize_line_endings(chunk + source.readline())
            yield pc.split_pattern(
                pa.array([complete_lines], pa.binary()), b"\n"
            ).flatten()


def _normalize_line_endings(text: bytes) -> bytes:
    """Convert CRLF to LF and strip the final newline."""
    return text.replace(b"\r\n", b"\n").removesuffix(b"\n")


@contextmanager
def _open_gzip(uri: str) -> Iterator[gzip.GzipFile]:
    filesystem, path = _resolve_uri(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as raw, gzip.open(
            raw
        ) as source:
            yield source
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptFileError(f"{uri} is not a complete gzip file: {error}") from error


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks are safe."""
    filesystem, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.part"
    with filesystem.open_output_stream(temp_path, compression=None) as target:
        yield target
    filesystem.move(temp_path, path)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow filesystem and path."""
    scheme, authority, path = _URI.fullmatch(uri).groups(default="")
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root not in _file_system_cache:
        _file_system_cache[root] = fs.FileSystem.from_uri(root)
    filesystem, prefix = _file_system_cache[root]
    return filesystem, prefix.rstrip("/") + path
