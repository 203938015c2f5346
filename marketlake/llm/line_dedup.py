"""Removing lines that many documents share, such as menus, notices and signatures.

Only built-in functions are used. Lines travel as hashes and positions. Documents are counted per
hash in two aggregations, so a line that a third of all documents hold meets in no single task.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from marketlake.folders import frees_scratch, materialize
from marketlake.llm.rows import fingerprint, select_id_and_text

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop each common line everywhere but in the greatest ``doc_id`` that holds it.

    Texts are split at line feeds. Lines are compared by :func:`line_key`, and are common if that
    has ``min_length`` code points and occurs under ``min_documents`` different ids. Returns for
    every row its ``doc_id``, the remaining ``text``, ``n_lines`` before dropping and ``n_dropped``.

    A null or empty text is one empty line. Rows that share an id count as one document and are
    each returned. Rows without an id count as none, and lose their common lines. Other columns are
    ignored. No documents give no rows.
    """
    # The hash tells apart different texts under one id.
    identity = struct("doc_id", xxhash64("text").alias("text_hash"))
    docs = select_id_and_text(docs).fillna({"text": ""}).withColumn("row", identity)
    lines = col("lines")
    kept = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    reassembled = array_join(
        transform(kept, lambda position: get(lines, position)), "\n"
    )
    return (
        docs.join(
            _find_dropped_positions(docs, min_documents, min_length), "row", "left"
        )
        .withColumn("lines", split("text", "\n"))
        .select(
            "doc_id",
            when(isnull("dropped"), col("text")).otherwise(reassembled).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        )
    )


def line_key(line: Column) -> Column:
    """The line without ASCII blanks at either end, and with only A to Z in lower case."""
    stripped = btrim(line, lit(_ASCII_WHITESPACE))
    is_ascii = length(line) == octet_length(line)
    # Both branches agree on ASCII, where ``lower`` is several times faster.
    return when(is_ascii, lower(stripped)).otherwise(
        translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    )


@frees_scratch
def _find_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """For each ``row`` that loses lines, the positions that are ``dropped``."""
    line, doc_id = col("line"), col("row.doc_id")
    lines = materialize(
        docs.select("row", posexplode(split("text", "\n")).alias("position", "line"))
        .filter(length(btrim(line, lit(_ASCII_WHITESPACE))) >= min_length)
        .withColumn("key", line_key(line))
        .select("row", "position", fingerprint(col("key")).alias("hash"))
        .select("row", "position", "hash.*")
    )
    common = materialize(
        lines.groupBy("high", "low")
        .agg(count_distinct(doc_id).alias("documents"), F.max(doc_id).alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    return (
        lines.join(common, ["high", "low"])
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("row")
        .agg(collect_set("position").alias("dropped"))
    )
