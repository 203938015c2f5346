"""Hadoop file system helpers and scratch space under the shared checkpoint directory."""

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_scope", default=None)


@dataclass(frozen=True)
class Folder:
    """A folder accessed via the Hadoop FileSystem API, with Spark's URI schemes and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a small folder, or an empty list if it is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def read_note(self, name: str) -> str | None:
        """Read a small text file from the folder, or return None if it does not exist."""
        fs, path = self._locate(name)
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file to the folder, creating the folder if needed."""
        fs, path = self._locate(name)
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _locate(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(
            posixpath.join(self.path, *parts)
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class WorkFolder(Folder):
    """A randomly named working folder. This is the only kind of path the library deletes."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, (parent / uuid4().hex).path)

    def discard(self, *parts: str) -> None:
        """Recursively delete the given subpath, or the whole folder if none is given."""
        fs, path = self._locate(*parts)
        fs.delete(path, True)


def create_scratch_folder(spark: SparkSession) -> WorkFolder:
    """A new folder under ``spark.checkpoint.dir``, where every executor can reach it."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = WorkFolder(
        Folder(spark, checkpoint_dir) / f"marketlake-{sc.applicationId}"
    )
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    tracked_folders = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate files."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope():
            return materialize(operator(rows, *args, **kwargs), result_folder)

    return wrapper


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write the DataFrame to a new Parquet folder (in scratch space by default) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = (folder or create_scratch_folder(spark)).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def frozen(rows: DataFrame, folder: WorkFolder | None = None) -> Iterator[DataFrame]:
    """Yield a snapshot of the DataFrame, isolated from source changes and deleted on exit."""
    folder = folder or create_scratch_folder(rows.sparkSession)
    try:
        yield materialize(rows, folder)
    finally:
        folder.discard()
