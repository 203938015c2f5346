from marketlake.llm import queries
from marketlake.llm.line_dedup import drop_common_lines
from marketlake.llm.queries_sql import LINE_DEDUP
from tests.llm.corpus import (
    assert_matches_sql,
    with_conflicting_columns,
    documents,
    write_tables,
)
from tests.rows import values

BOILERPLATE_LINE = "All rights are reserved"


def test_sample_corpus_matches_sql(spark, data_dir):
    assert_matches_sql(queries.line_dedup(spark, data_dir), LINE_DEDUP, data_dir)


def test_edge_case_lines_match_sql(spark, tmp_path):
    long_text = "\n".join(f"line number {i} of a long text" for i in range(20_000))
    texts = [
        *[
            None,
            "",
            "\n",
            BOILERPLATE_LINE,
            f"\t{BOILERPLATE_LINE.upper()} \r\n\nown\n{BOILERPLATE_LINE}\n",
            f"\x0b{BOILERPLATE_LINE}\x0c",
        ],
        *[f"\xa0{BOILERPLATE_LINE}", f"{BOILERPLATE_LINE} ", f"\0{BOILERPLATE_LINE}"],
        *[f"{'😀' * 19}\n{'😀' * 20}\n  {'x' * 19}  "] * 3,
        *["Été is not lower-cased", "ÉTé IS NOT LOWER-CASED", "été is not lower-cased"],
        *["\n".join(["often, but in only two documents"] * 5)] * 2,
        *[
            long_text,
            f"{long_text}\nlast",
            f"first\n{long_text}",
            f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        ],
    ]
    input_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(documents(texts))
    )
    assert_matches_sql(queries.line_dedup(spark, input_dir), LINE_DEDUP, input_dir)


def test_line_frequency_counts_distinct_non_null_doc_ids(spark):
    rare_line = "Only two ids hold this line"
    rows = [
        (1, f"a\n{BOILERPLATE_LINE}\n{rare_line}"),
        (1, f"a\n{BOILERPLATE_LINE}\n{rare_line}"),
        (1, f"{BOILERPLATE_LINE}\nb"),
    ]
    rows += [
        (2, BOILERPLATE_LINE),
        (3, f"{BOILERPLATE_LINE}\n{rare_line}"),
        (None, f"{rare_line}\n{BOILERPLATE_LINE}"),
    ]
    assert values(
        drop_common_lines(documents(rows)), "doc_id", "text", "n_lines", "n_dropped"
    ) == [
        (None, rare_line, 2, 1),
        (1, f"a\n{rare_line}", 3, 1),
        (1, f"a\n{rare_line}", 3, 1),
        (1, "b", 2, 1),
        (2, "", 1, 1),
        (3, f"{BOILERPLATE_LINE}\n{rare_line}", 2, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents([])).collect() == []
