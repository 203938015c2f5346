import struct

import pyarrow as pa
import pytest
import zstandard

from marketlake.llm import queries
from marketlake.llm.queries_sql import WARC_ROUND_TRIP
from marketlake.llm.warc import fetch_records, read_warc, write_warc
from marketlake.llm.warc_format import read_records
from tests.llm.corpus import (
    assert_matches_sql,
    with_conflicting_columns,
    random_text,
    write_tables,
)
from tests.rows import NOON, collect_dicts, make_df, values

PAGE_SCHEMA = "page_id long, url string, html string"


def html(seed: int) -> str:
    return f"<html><nav>{random_text(0, 80)}</nav><p>{random_text(seed, 30)}</p></html>"


def test_sample_pages_round_trip_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), WARC_ROUND_TRIP, data_dir
    )


def test_duplicate_and_edge_case_payloads_round_trip_matches_sql(spark, tmp_path):
    payloads = [None, "", "é" * 50, "x" * 99, "\r\n\r\nWARC/1.1\r\n\0" * 9, html(1)] * 3
    payloads += [html(2)] * 40 + [random_text(3, 400_000)]
    rows = [
        (30 - i, f"http://example.org/{i}", text) for i, text in enumerate(payloads)
    ]
    input_dir = write_tables(
        tmp_path, pages=with_conflicting_columns(make_df(PAGE_SCHEMA, rows))
    )
    assert_matches_sql(
        queries.warc_round_trip(spark, input_dir), WARC_ROUND_TRIP, input_dir
    )


def test_records_decompress_independently_with_file_dictionary(spark, tmp_path):
    pages = make_df(
        PAGE_SCHEMA, [(i, f"http://example.org/{i}", html(i)) for i in range(600)]
    )
    index = collect_dicts(
        write_warc(pages.coalesce(1), str(tmp_path), NOON, file_bytes=80_000)
    )
    assert len(index) == 600 and len({row["file_name"] for row in index}) > 1
    size_without_dictionary = 0
    for row in index:
        data = (tmp_path / row["file_name"]).read_bytes()
        magic, length = struct.unpack("<II", data[:8])
        assert magic == 0x184D2A5D
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + length])
        )
        record = decompressor.decompress(
            data[row["offset"] : row["offset"] + row["length"]]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(f"\r\n\r\n{html(row['page_id'])}\r\n\r\n".encode())
        size_without_dictionary += len(zstandard.compress(record))
    assert (
        sum(file.stat().st_size for file in tmp_path.iterdir())
        < 0.7 * size_without_dictionary
    )

    for truncated_length in (100, len(data) - 3):
        with pytest.raises(ValueError, match="ends inside"):
            list(read_records(pa.BufferReader(data[:truncated_length])))
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path), NOON)


@pytest.mark.parametrize("count", [3, 600], ids=["no dictionary", "several files"])
def test_index_lookup_reads_only_requested_records(spark, tmp_path, count):
    pages = make_df(
        PAGE_SCHEMA, [(i, f"http://example.org/{i}", html(i)) for i in range(count)]
    )
    index = write_warc(pages.coalesce(1), str(tmp_path), NOON, file_bytes=80_000)
    expected = collect_dicts(
        read_warc(spark, str(tmp_path)).filter("page_id % 2 = 0"), "page_id"
    )
    # Simulate corruption in a record that is not requested.
    (corrupt_entry,) = collect_dicts(index.filter("page_id = 1"))
    with (tmp_path / corrupt_entry["file_name"]).open("r+b") as file:
        file.seek(corrupt_entry["offset"])
        file.write(bytes(corrupt_entry["length"]))

    edge_case_entries = index.filter("page_id = 0").union(
        make_df(index.schema.toDDL(), [(9,)])
    )
    requested = with_conflicting_columns(
        index.filter("page_id % 2 = 0").union(edge_case_entries)
    )
    assert collect_dicts(fetch_records(requested, str(tmp_path)), "page_id") == [
        expected[0],
        *expected,
    ]
    assert fetch_records(index.limit(0), str(tmp_path)).collect() == []


def test_writes_malformed_urls_null_ids_and_duplicate_rows(spark, tmp_path):
    # The second URL simulates a header injection.
    rows = [(None, None, html(1)), (1, "http://a/é b\r\nWARC-Type: x", html(1))]
    write_warc(
        make_df(PAGE_SCHEMA, rows + [(2, "", html(2))] * 2),
        str(tmp_path / "the archive"),
        NOON,
    )
    records = read_warc(spark, str(tmp_path / "the archive"))
    assert values(records, "page_id", "url", "record_type", "payload") == [
        (None, "about:blank", "response", html(1).encode()),
        (1, "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x", "revisit", None),
        *[(2, "about:blank", "response", html(2).encode())] * 2,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path, pages=make_df(PAGE_SCHEMA, []))
    assert queries.warc_round_trip(spark, input_dir).collect() == []
