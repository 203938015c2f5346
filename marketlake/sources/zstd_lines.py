"""Streaming decompression of zstd text files inside a Spark task.

Spark's text reader cannot report which file is corrupt, and it silently accepts invalid UTF-8. Its
binary reader loads a whole file into memory and is limited to 2 GB. The task therefore streams
each file itself. It only splits lines; parsing is left to Spark.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs

_READ_BYTES = 1 << 16
_BUFFER_BYTES = 1 << 23


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow filesystem and path."""
    scheme, location = uri.split(":", 1)
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def list_files(folder_uri: str, suffix: str, _: Iterator) -> Iterator[pa.RecordBatch]:
    """Yield the ``file_name`` and ``size`` of the folder's top-level files with the suffix."""
    filesystem, folder = open_folder(folder_uri)
    entries = filesystem.get_file_info(fs.FileSelector(folder))
    matches = [
        entry for entry in entries if entry.is_file and entry.base_name.endswith(suffix)
    ]
    yield pa.record_batch(
        {
            "file_name": pa.array([entry.base_name for entry in matches], pa.string()),
            "size": pa.array([entry.size for entry in matches], pa.int64()),
        }
    )


def unpack_files(
    folder_uri: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress each listed ``file_name`` and yield its numbered lines.

    Each file ends with a sentinel row with ``line_id`` 0, whose text is empty for a valid file and
    null for a corrupt one. Storage errors are not treated as corruption: they fail the task, which
    Spark retries.
    """
    filesystem, folder = open_folder(folder_uri)
    for listing in listings:
        for file_name in listing["file_name"].to_pylist():
            sentinel_text, next_line_id = b"", 1
            path = f"{folder}/{file_name}"
            with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as stream:
                try:
                    for lines in _split_lines(_decompress(stream)):
                        yield _to_record_batch(file_name, next_line_id, lines)
                        next_line_id += len(lines)
                except (zstandard.ZstdError, pa.ArrowInvalid):
                    sentinel_text = None
            yield _to_record_batch(file_name, 0, [sentinel_text])


def _decompress(stream: pa.NativeFile) -> Iterator[bytes]:
    """Decompress concatenated frames, raising ``ZstdError`` on invalid or truncated input."""
    decompressor = zstandard.ZstdDecompressor()
    frame = None
    while data := stream.read(_READ_BYTES):
        while data:
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(data)
            data = b""
            if frame.eof:
                data, frame = frame.unused_data, None
    if frame:
        raise zstandard.ZstdError("the last frame is cut short")


def _split_lines(chunks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Yield lists of complete lines, split on LF, CR or CRLF regardless of chunk boundaries."""
    pending = []
    for chunk in chunks:
        # A trailing CR may be the start of a CRLF, so buffer it until the next chunk.
        end = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if end:
            yield b"".join([*pending, chunk[:end]]).splitlines()
            pending = []
        pending.append(chunk[end:])
    if last_lines := b"".join(pending).splitlines():
        yield last_lines


def _to_record_batch(
    file_name: str, start_id: int, lines: list[bytes | None]
) -> pa.RecordBatch:
    """Build a batch of numbered lines. The string cast raises ``ArrowInvalid`` on invalid UTF-8."""
    return pa.record_batch(
        {
            "line_id": pa.array(range(start_id, start_id + len(lines)), pa.int64()),
            "file_name": pa.repeat(file_name, len(lines)),
            "line_text": pa.array(lines, pa.binary()).cast(pa.string()),
        }
    )
