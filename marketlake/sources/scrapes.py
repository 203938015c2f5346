"""Readers for the scraped market and trade history CSV files and the category lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    btrim,
    col,
    concat,
    from_csv,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from marketlake.schemas import MARKET_META, RAW_MARKETS, RAW_TRADES, Columns, to_ddl

# Maps column names to CSV headers where the two differ.
CSV_HEADERS = {
    "created_at": "createdAt",
    "closed_time": "closedTime",
    "ts": "timestamp",
    "transaction_hash": "transactionHash",
}

# RFC 4180: a quote is escaped by doubling it. Timestamps without a time zone are read as UTC.
CSV_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}

# Parse error column added to scanned rows. It is null unless a timestamp, number or boolean fails
# to parse, in which case it holds ``bad_values`` (each as ``header=text``) and the ``raw_row``.
UNREADABLE = "unreadable"


def scan_markets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the market listing. Token IDs stay strings, and questions may contain line breaks."""
    return _scan_csv(spark, path, RAW_MARKETS, multi_line=True)


def scan_trades_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read the trade history.

    Set ``multi_line`` only if fields contain line breaks, as it makes large files unsplittable.
    """
    return _scan_csv(spark, path, RAW_TRADES, multi_line)


def scan_market_meta(
    spark: SparkSession, path: str, source_format: str = "parquet"
) -> DataFrame:
    """Read ``market_id`` and ``category`` from a table in any of Spark's file formats."""
    meta = spark.read.format(source_format).options(**CSV_DIALECT).load(path)
    return meta.select(
        *[col(name).cast(data_type) for name, data_type in MARKET_META.items()]
    )


def _scan_csv(
    spark: SparkSession, path: str, columns: Columns, multi_line: bool
) -> DataFrame:
    """Read columns by header name. Empty and malformed fields are null; see :data:`UNREADABLE`.

    Spark applies a CSV schema by position, so the schema is built in the actual header order. A
    file whose header differs from the first file's fails the read instead of being misparsed.
    """
    options = CSV_DIALECT | {"multiLine": multi_line, "enforceSchema": False}
    headers = spark.read.options(**options).csv(path).columns
    header_to_column = {CSV_HEADERS.get(name, name): name for name in columns}
    if missing := [header for header in header_to_column if header not in headers]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    schema = {
        header: columns.get(header_to_column.get(header), "string")
        for header in headers
    }
    reader = spark.read.options(**options, columnNameOfCorruptRecord="_raw_row")
    df = reader.schema(to_ddl(schema | {"_raw_row": "string"})).csv(path)

    # Spark keeps the raw text only for corrupt records, so valid rows are not parsed twice.
    raw_row = btrim("_raw_row", lit("\r\n"))
    raw_fields = from_csv(
        raw_row, to_ddl(dict.fromkeys(headers, "string")), CSV_DIALECT
    )
    parse_errors = [
        when(isnull(header), concat(lit(f"{header}="), col("_texts")[header]))
        for header in header_to_column
        if schema[header] != "string"
    ]
    bad_values = array_except(array(*parse_errors), array(lit(None)))
    error_details = struct("bad_values", raw_row.alias("raw_row"))
    return (
        df.withColumn("_texts", raw_fields)
        .withColumn("bad_values", when(isnotnull("_texts"), bad_values))
        .select(
            *[col(header).alias(name) for header, name in header_to_column.items()],
            when(array_size("bad_values") > 0, error_details).alias(UNREADABLE),
        )
    )
