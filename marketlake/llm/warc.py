"""Archive web pages as WARC files with per-record Zstandard dictionary compression.

Compressing records individually allows random access but cannot exploit redundancy across records.
A dictionary trained on a sample of the records recovers most of the lost compression ratio.
Duplicate payloads are stored once, and the other pages are written as revisit records.

Each task streams its pages to its own files. A file is renamed to its final name only once it is
complete, and retries are idempotent: they write the same bytes under the same names.
"""

import itertools
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from marketlake.folders import Folder, frees_scratch, materialize
from marketlake.llm.sampling import uniform
from marketlake.llm.warc_format import (
    FILE_SUFFIX,
    create_compressor,
    build_dictionary_frame,
    build_warcinfo_record,
    build_page_record,
    read_records,
    read_records_at,
)
from marketlake.sources.zstd_lines import open_folder

DICTIONARY_BYTES = 110 << 10
# Limits on the dictionary training sample: number of records, and bytes per payload.
SAMPLE_RECORDS = 1000
SAMPLE_PAYLOAD_BYTES = 32 << 10

_BUFFER_BYTES = 1 << 22
_RECORD_TYPE = pa.struct(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_RECORD_DDL = """page_id long, url string, record_type string, record_id string,
    refers_to_record string, payload_digest string, payload binary"""


@frees_scratch
def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    the response record and the rest become revisit records. Files roll over at ``file_bytes``.
    Returns the archive index: ``page_id``, ``file_name``, and the frame's ``offset`` and ``length``.

    Null html is written as an empty payload and a null URL as ``about:blank``; null ids sort first.
    Rows with the same id and payload are all written, with the same record type and id. Extra
    columns are ignored. If there are too few pages to train a dictionary, files are written without
    one. Empty input produces an empty folder.
    """
    folder = Folder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        length(payload).alias("payload_bytes"),
    )
    originals = materialize(
        hashed_pages.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        .filter(col("pages") > 1)
        .drop("pages")
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    records = hashed_pages.join(originals, "digest", "left").withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(~is_revisit, col("payload")),
        }
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = _train_dictionary(records, pages.count(), date)
    write_partition = partial(
        _write_files, folder.uri, dictionary, date, file_bytes, level
    )
    return records.sortWithinPartitions("page_id", "digest", "url").mapInArrow(
        write_partition, "page_id long, file_name string, offset long, length long"
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from a folder written by :func:`write_warc`.

    Each row has ``page_id``, ``url``, ``record_type``, ``record_id`` and the ``payload_digest`` from
    its header. Responses include ``payload``; revisits reference a response in ``refers_to_record``.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{FILE_SUFFIX}")
        .load(path)
    )
    file_names = listing.select(col("_metadata.file_name"))
    return file_names.mapInArrow(
        partial(_read_files, Folder(spark, path).uri), _RECORD_DDL
    )


def fetch_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records referenced by the given index rows, with the schema of :func:`read_warc`.

    Each task loads a file's dictionary once and then reads only the requested frames. Duplicate
    index rows produce duplicate records. Rows with a null ``file_name``, ``offset`` or ``length``
    are skipped, and extra columns are ignored.
    """
    frames = (
        index.select("file_name", "offset", "length")
        .dropna()
        .repartitionByRange("file_name", "offset")
        .sortWithinPartitions("file_name", "offset")
    )
    return frames.mapInArrow(
        partial(_fetch_indexed_records, Folder(index.sparkSession, path).uri),
        _RECORD_DDL,
    )


def _train_dictionary(records: DataFrame, num_records: int, date: str) -> bytes:
    sample_key = uniform(10, "page_id", "url")
    sample = (
        records.filter(sample_key * num_records < SAMPLE_RECORDS)
        .withColumn("payload", substring("payload", 1, SAMPLE_PAYLOAD_BYTES))
        .orderBy(sample_key, "digest")
        .limit(SAMPLE_RECORDS)
    )
    training_records = [
        build_page_record(page, date) for page in sample.toArrow().to_pylist()
    ]
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, training_records)) // 20)
    try:
        return zstandard.train_dictionary(
            dictionary_size, training_records, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few records, in which case a dictionary would not help anyway.
        return b""


def _write_files(
    folder_uri: str,
    dictionary: bytes,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, folder = open_folder(folder_uri)
    compress = create_compressor(dictionary, level).compress
    pages = (page for batch in batches for page in batch.to_pylist())
    for file_index, first_page in enumerate(pages):
        file_name = (
            f"pages-{TaskContext.get().partitionId():06}-{file_index:04}{FILE_SUFFIX}"
        )
        temp_path = f"{folder}/.{uuid4().hex}.open"
        page_ids, offsets, lengths = [], [], []
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            bytes_written = stream.write(build_dictionary_frame(dictionary))
            bytes_written += stream.write(
                compress(build_warcinfo_record(file_name, folder_uri, date))
            )
            for page in itertools.chain([first_page], pages):
                page_ids.append(page["page_id"])
                offsets.append(bytes_written)
                lengths.append(stream.write(compress(build_page_record(page, date))))
                bytes_written += lengths[-1]
                if bytes_written >= file_bytes:
                    break
        fs.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch(
            [
                pa.array(page_ids, pa.int64()),
                pa.repeat(file_name, len(page_ids)),
                offsets,
                lengths,
            ],
            ["page_id", "file_name", "offset", "length"],
        )


def _read_files(
    folder_uri: str, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = open_folder(folder_uri)
    for file_name in (
        name for listing in listings for name in listing["file_name"].to_pylist()
    ):
        with fs.open_input_stream(
            f"{folder}/{file_name}", None, _BUFFER_BYTES
        ) as stream:
            yield from _batch_records(read_records(stream))


def _fetch_indexed_records(
    folder_uri: str, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = open_folder(folder_uri)
    entries = (entry for batch in index for entry in batch.to_pylist())
    for file_name, file_entries in itertools.groupby(entries, itemgetter("file_name")):
        frames = map(itemgetter("offset", "length"), file_entries)
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            yield from _batch_records(read_records_at(file, frames))


def _batch_records(
    records: Iterator[tuple[dict[str, str], bytes]],
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for headers, payload in records:
        if headers["WARC-Type"] in ("response", "revisit"):
            rows.append(_record_to_row(headers, payload))
            batch_bytes += len(payload) + 512
        if batch_bytes >= _BUFFER_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RECORD_TYPE))


def _record_to_row(headers: dict[str, str], payload: bytes) -> tuple:
    return (
        int(headers["Page-ID"]) if "Page-ID" in headers else None,
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        headers["WARC-Record-ID"],
        headers.get("WARC-Refers-To"),
        headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload if headers["WARC-Type"] == "response" else None,
    )
