"""Readers for scraped order books, stored as one zstd-compressed JSON Lines file per market."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    substring_index,
)

from marketlake.folders import Folder, frees_scratch, materialize
from marketlake.schemas import BOOK_LINES, to_ddl
from marketlake.session import set_default
from marketlake.sources import zstd_lines
from marketlake.sources.feeds import ANY_FILE_AGE

BOOK_FILE_SUFFIX = ".jsonl.zst"

# Bounds on the compressed bytes parsed per task. The decompressed text is about six times larger.
MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_book_files(spark: SparkSession, folder: str, limit: int = 0) -> DataFrame:
    """List the ``file_name``, ``file_rank`` and ``size`` of the folder's top-level book files.

    Files, including empty ones, are ranked from 1 by name in code point order. A positive
    ``limit`` keeps only the first that many, for a trial run. No file is opened. The listing runs
    in a task because Spark's own listing skips empty files and names starting with a dot or an
    underscore.
    """
    if limit < 0:
        raise ValueError(f"the file limit must not be negative, got {limit}")
    source = Folder(spark, folder)
    if not source.exists():
        raise FileNotFoundError(f"no such folder: {folder}")
    list_folder = partial(zstd_lines.list_files, source.uri, BOOK_FILE_SUFFIX)
    single_partition = spark.range(1, numPartitions=1)
    files = materialize(
        single_partition.mapInArrow(list_folder, "file_name string, size bigint")
    )
    if limit:
        files = files.orderBy("file_name").limit(limit)
    rank = row_number().over(Window.orderBy("file_name"))
    return files.select("file_name", rank.alias("file_rank"), "size")


def scan_books_zstd(
    folder: str, files: DataFrame, task_bytes: int | None = None
) -> DataFrame:
    """Read the lines of the listed files, in the format of :func:`zstd_lines.unpack_files`.

    The result includes partial output from corrupt files; :func:`without_damaged_files` drops it.

    zstd files are not splittable, so each is decompressed by a single task. Parsing is far more
    expensive, so lines from files larger than ``task_bytes`` are repartitioned across tasks. Lines
    from other files are never shuffled. By default, the bytes are divided evenly between tasks.
    """
    spark = files.sparkSession
    cores = spark.sparkContext.defaultParallelism
    decompress = partial(zstd_lines.unpack_files, Folder(spark, folder).uri)
    total_size, max_size = (
        size or 0 for size in files.agg(F.sum("size"), F.max("size")).first()
    )
    task_bytes = task_bytes or min(
        max(total_size // cores, MIN_TASK_BYTES), MAX_TASK_BYTES
    )
    num_tasks = max(cores, math.ceil(total_size / task_bytes))

    def read_lines(selected_files: DataFrame) -> DataFrame:
        # Assign files round-robin in size order to balance the bytes per task.
        task_id = (monotonically_increasing_id() + spark_partition_id()) % num_tasks
        by_size = selected_files.sortWithinPartitions("size", "file_name")
        by_task = by_size.withColumn("task", task_id.cast("int")).repartitionById(
            num_tasks, "task"
        )
        return by_task.select("file_name").mapInArrow(decompress, to_ddl(BOOK_LINES))

    if max_size <= task_bytes:
        return read_lines(files)
    is_large = col("size") > task_bytes
    repartitioned = read_lines(files.filter(is_large)).repartition(
        num_tasks, "file_name", "line_id"
    )
    return read_lines(files.filter(~is_large)).union(repartitioned)


@frees_scratch
def without_damaged_files(lines: DataFrame) -> DataFrame:
    """Drop sentinel rows and all lines of corrupt files from :func:`scan_books_zstd` output."""
    lines = materialize(lines)
    corrupt_files = lines.filter((col("line_id") == 0) & isnull("line_text"))
    valid_lines = lines.filter(col("line_id") > 0).join(
        corrupt_files, "file_name", "left_anti"
    )
    return valid_lines.select(*BOOK_LINES)


def is_ignored_by_file_source() -> Column:
    """Return a predicate for the empty or hidden files that :func:`watch_book_files` skips."""
    return (col("size") == 0) | col("file_name").rlike("^[._]")


def watch_book_files(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` and ``size`` of each book file that lands in the folder."""
    # By default Spark lists a batch's files with one task each, which is slower than loading them.
    set_default(
        spark, _LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism
    )
    reader = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter=f"*{BOOK_FILE_SUFFIX}", **ANY_FILE_AGE)
        # Disable partition discovery, which could fail the stream if there are subfolders.
        .option("recursiveFileLookup", True)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    name = substring_index("path", "/", -1)
    is_top_level = col("path") == concat(
        lit(f"{Folder(spark, folder).uri.rstrip('/')}/"), name
    )
    new_files = reader.load(folder).filter(is_top_level)
    return new_files.select(name.alias("file_name"), col("length").alias("size"))
