import pytest
import zstandard

from marketlake.sources.book_files import (
    list_book_files,
    scan_books_zstd,
    without_damaged_files,
)
from marketlake.sources.scrapes import (
    scan_market_meta,
    scan_markets_csv,
    scan_trades_csv,
)
from tests.rows import collect_dicts, utc, values

TRADE_HEADER = "timestamp,market_id,nonusdc_side,taker_direction,price,usd_amount,token_amount,transactionHash"


def test_markets_csv_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    token = "0" + "9" * 77
    path = tmp_path / "markets.csv"
    path.write_bytes(
        "volume,token2,extra,question,id,token1,closedTime,createdAt,neg_risk,condition_id\n"
        f'1.5,2,x," Rain, ""heavy"" \\ or\r\nsnö? ",7,{token},,2024-05-01 10:00:00.25,True,0xab\n'
        'oops,"",x,Next,8,1,2024-05-01T12:00:00+02:00,2024-05-01T10:00:00Z,,0xcd\n'.encode()
    )
    first, second = collect_dicts(scan_markets_csv(spark, str(path)), "id")
    assert first == {
        "id": 7,
        "condition_id": "0xab",
        "token1": token,
        "token2": "2",
        "question": ' Rain, "heavy" \\ or\r\nsnö? ',
        "created_at": utc("2024-05-01 10:00:00.25"),
        "closed_time": None,
        "volume": 1.5,
        "neg_risk": True,
        "unreadable": None,
    }
    assert second["unreadable"]["bad_values"] == ["volume=oops"]
    assert (second["volume"], second["token2"], second["neg_risk"]) == (
        None,
        None,
        None,
    )
    assert second["created_at"] == second["closed_time"] == utc("2024-05-01 10:00")


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = tmp_path / "trades.csv"
    path.write_text(TRADE_HEADER.replace("usd_amount", "dollars") + "\n")
    with pytest.raises(ValueError, match="usd_amount"):
        scan_trades_csv(spark, str(path))


def test_large_trades_csv_is_split_into_partitions_and_preserves_whitespace(
    spark, tmp_path, settings
):
    path = tmp_path / "trades.csv"
    path.write_text(
        TRADE_HEADER + "\n" + "2024-05-01 10:00:00,7,token1\t, BUY,0.5,1,2,tx\n" * 500
    )
    settings({"spark.sql.files.maxPartitionBytes": 4096})
    history_df = scan_trades_csv(spark, str(path))
    assert history_df.rdd.getNumPartitions() > 3
    assert (
        values(history_df, "nonusdc_side", "taker_direction")
        == [("token1\t", " BUY")] * 500
    )


def test_reads_market_categories_from_csv(spark, tmp_path):
    path = tmp_path / "meta.csv"
    path.write_text("eligible,category,market_id\ntrue,sports,7\n")
    assert scan_market_meta(spark, str(path), "csv").collect() == [(7, "sports")]


def test_list_book_files_ranks_by_name_and_ignores_subdirectories(spark, tmp_path):
    (tmp_path / "retry").mkdir()
    for name in [
        "2.jsonl.zst",
        "10.jsonl.zst",
        "_[x] y.jsonl.zst",
        "3.zst",
        "retry/1.jsonl.zst",
    ]:
        (tmp_path / name).touch()
    expected = [(1, "10.jsonl.zst"), (2, "2.jsonl.zst"), (3, "_[x] y.jsonl.zst")]
    assert (
        values(list_book_files(spark, str(tmp_path)), "file_rank", "file_name")
        == expected
    )
    assert (
        values(list_book_files(spark, str(tmp_path), 2), "file_rank", "file_name")
        == expected[:2]
    )


@pytest.mark.parametrize(
    "task_bytes", [1 << 20, 100], ids=["small files", "large files"]
)
def test_zstd_scan_reads_valid_files_and_flags_corrupt_files(
    spark, tmp_path, task_bytes
):
    compress = zstandard.compress
    many_lines = [f"{i * 7919 % 100003} é" for i in range(300)]
    valid_files = {
        "no bytes": (b"", []),
        "no lines": (compress(b""), []),
        "line ends": (compress(b"a\r\nb\rc\n\nd\x0be"), ["a", "b", "c", "", "d\x0be"]),
        "frames": (
            compress(b"a\r")
            + compress(b"\nb\xc3")
            + compress(b"")
            + compress(b"\xa9\n"),
            ["a", "bé"],
        ),
        "many": (compress("\n".join(many_lines).encode()), many_lines),
    }
    # These corruption cases are synthetic.
    corrupt_files = {
        "plain": b"a\n",
        "cut": compress("\n".join(many_lines).encode())[:-5],
        "second frame cut": compress(b"a\n") + compress(b"b\n")[:3],
        "stray byte": compress(b"a\n") + b"\n",
        "not utf-8": compress(b"a\n\xff\n"),
        "half a character": compress(b"a\n\xc3"),
    }
    folder = tmp_path / "scrape 100%"
    folder.mkdir()
    for name, content in (
        {name: case[0] for name, case in valid_files.items()} | corrupt_files
    ).items():
        (folder / f"{name}.jsonl.zst").write_bytes(content)

    lines_df = scan_books_zstd(
        str(folder), list_book_files(spark, str(folder)), task_bytes
    )
    lines_by_file = {}
    for row in collect_dicts(lines_df, "line_id"):
        lines_by_file.setdefault(
            row["file_name"].removesuffix(".jsonl.zst"), []
        ).append(row["line_text"])
    assert {name: lines_by_file[name] for name in valid_files} == {
        name: ["", *case[1]] for name, case in valid_files.items()
    }
    assert {name: lines_by_file[name][0] for name in corrupt_files} == dict.fromkeys(
        corrupt_files
    )
    valid_lines = values(without_damaged_files(lines_df), "line_text")
    assert valid_lines == sorted(
        line for _, lines in valid_files.values() for line in lines
    )
