"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.compare import assert_same_table
from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    blob block bucket cell copies count cutoff digest doc draw dropped features fingerprint fold
    hash id key label lines locator node original path payload position priority probability range
    record row score serial shard size slot stratum target weight
""".split()


def random_text(
    seed: int, num_words: int = 60, vocabulary: int = 5000, prefix: str = "w"
) -> str:
    """Generate random words. Different seeds are unlikely to share n-grams of several words."""
    rng = random.Random(f"{prefix}{seed}")
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        prefix + word_id.translate(digits_to_letters) for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, num_edits: int = 1) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(rows: list) -> DataFrame:
    """Build a documents DataFrame from tuples, or from texts with their index as ``doc_id``."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_df(DOCUMENT_SCHEMA, rows_with_ids)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal ones, then repartition."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).repartition(
        3
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual_df`` has the schema and rows of ``sql`` run on ``data_dir``'s tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        assert_same_table(actual_df.toArrow(), connection.sql(sql).to_arrow_table())
