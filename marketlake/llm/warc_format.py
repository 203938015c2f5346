"""The bytes of a Zstandard-compressed WARC 1.1 file, written and read inside a task.

The file begins with a skippable frame that holds the dictionary. Every record is a frame of its
own, so a reader that knows a record's offset needs only that frame and the dictionary.
"""

import struct
from collections.abc import Iterable, Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard

FILE_SUFFIX = ".warc.zst"

# The magic number of the dictionary's frame, and the profile of a revisit with an equal payload.
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 1 << 14


def build_page_record(page: dict, date: str) -> bytes:
    """The response record of a page, or its revisit record if it has an ``original``."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], page["digest"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _serialize_record(
        fields, _serialize_headers("HTTP/1.1 200 OK", http) + (page["payload"] or b"")
    )


def build_warcinfo_record(file_name: str, folder: str, date: str) -> bytes:
    """The record with which a file describes itself."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: marketlake\r\nformat: WARC File Format 1.1\r\n"
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """The frame that opens a file; nothing if there is no dictionary."""
    return (
        dictionary
        and _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )


def read_records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and HTTP payload of each record. A damaged or cut file raises an error."""
    decoder, data = _create_decompressor(stream)
    while data := data or stream.read(_READ_BYTES):
        frame = decoder.decompressobj()
        parts = [frame.decompress(data)]
        while not frame.eof:
            if not (data := stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
        data = frame.unused_data
        yield _parse_record(b"".join(parts))


def read_records_at(
    file: pa.NativeFile, frames: Iterable[tuple[int, int]]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """As :func:`read_records`, but only the frames with these offsets and lengths."""
    decoder, _ = _create_decompressor(file)
    for offset, length in frames:
        yield _parse_record(decoder.decompress(file.read_at(length, offset)))


def _create_decompressor(
    stream: pa.NativeFile,
) -> tuple[zstandard.ZstdDecompressor, bytes]:
    """A decoder with the file's dictionary, and any bytes that were read of the first record."""
    data, dictionary = stream.read(8), b""
    if data.startswith(_DICTIONARY_MAGIC):
        (length,) = struct.unpack("<I", data[4:])
        data, dictionary = b"", stream.read(length)
        if len(dictionary) < length:
            raise ValueError("the archive ends inside its dictionary")
    return zstandard.ZstdDecompressor(_load_dictionary(dictionary)), data


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")
    return fields, rest[:length].partition(_BLANK_LINE)[2]


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _make_record_id(*identity: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(identity))}>"


def _escape_uri(url: str | None) -> str:
    """Escaped, so that no URL can break out of its header line."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
