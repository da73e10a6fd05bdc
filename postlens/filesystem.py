"""Driver-side and executor-side file utilities for any file system that Spark can access."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrameReader, SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Location:
    """A file or directory at any path accepted by a Spark reader or writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path
        self._hadoop_path: JavaObject = getattr(
            spark._jvm, "org.apache.hadoop.fs.Path"
        )(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        qualified_path = self._files.makeQualified(self._hadoop_path)
        return Location(self._spark, qualified_path.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f"_{self._hadoop_path.getName()}.draft"
        stream = self._files.create(temp_file._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)


class WorkDirectory(Location):
    """A new, uniquely named directory. This is the only kind of location the library deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[Location]:
    """Yield a staging directory and rename it to `path` on success. `path` must not exist."""
    target = Location(spark, path)
    if target.exists():
        raise FileExistsError(path)
    staging_dir = WorkDirectory(target.parent, "_draft")
    staging_dir.make_folder()
    try:
        yield staging_dir
        staging_dir.move_to(target)
    finally:
        staging_dir.remove()


def create_directory_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for many directories, avoiding Spark's default of one listing task each.

    Sets `LISTING_PARALLELISM_KEY` to one task per core unless the session already configures it.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark.read


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_on_executor(uri: str) -> NativeFile:
    """Open a file for reading on an executor, where no SparkSession is available."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def list_on_executor(uri: str) -> list[str]:
    """Return sorted URIs of non-hidden entries, or an empty list if the directory is missing."""
    fs, path = _resolve_filesystem(uri)
    entries = fs.get_file_info(FileSelector(path, allow_not_found=True))
    names = sorted(entry.base_name for entry in entries)
    return [f"{uri}/{quote(name)}" for name in names if not name.startswith((".", "_"))]


@contextmanager
def create_in_task(uri: str) -> Iterator[NativeFile]:
    """Write a file atomically on an executor, so the task is safe to retry."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)
