"""Streaming readers for the live feeds, which a collector writes to folders as log files.

The streaming jobs accept any streaming DataFrame with the feed's schema, so these readers can be
replaced with a message queue source.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import Columns, to_ddl

# Maximum input size per micro-batch, so that a backlog is committed incrementally.
BATCH_BYTES = 32 << 30

# By default Spark skips files a week older than the newest it has seen, which would drop late logs.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_feed(
    spark: SparkSession,
    path: str,
    columns: Columns,
    source_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files from a folder or glob with an explicit schema, up to ``max_files`` per batch."""
    limits = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.format(source_format).schema(to_ddl(columns))
    return reader.options(timeZone="UTC", **ANY_FILE_AGE, **limits).load(path)
