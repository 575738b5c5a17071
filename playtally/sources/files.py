"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any path."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def count_children(spark: SparkSession, folder: str) -> int:
    """Count a folder's direct children without fetching their names."""
    fs, hadoop_path = _locate(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file directly inside a folder, keyed by name."""
    fs, hadoop_path = _locate(spark, folder)
    return {
        child.getPath().getName(): child.getLen()
        for child in fs.listStatus(hadoop_path)
    }


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    """Return a folder's recursive file count, total bytes and first file's modification time."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return 0, 0, 0
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    while status.isDirectory() and (children := fs.listStatus(status.getPath())):
        status = children[0]
    return summary.getFileCount(), summary.getLength(), status.getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(data)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, hadoop_path = _locate(spark, source)
    if exists(spark, target) or not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}.")


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a staging folder, then swap that folder into ``path``.

    Readers see the old data until the swap, and still see it if the write fails. After the swap,
    the old data is retained at ``_versions/<name>-<id>/previous`` for rollback.
    """
    recover_folder_swap(spark, path)
    parent, _, name = path.rpartition("/")
    staging = OwnedFolder(spark, f"{parent}/_versions", name)
    try:
        write(f"{staging.path}/next")
    except Exception:
        staging.remove()
        raise
    if exists(spark, path):
        move(spark, path, f"{staging.path}/previous")
        move(spark, f"{staging.path}/next", path)
    else:
        move(spark, f"{staging.path}/next", path)
        staging.remove()


def recover_folder_swap(spark: SparkSession, path: str) -> None:
    """Complete the swap if ``replace_folder`` was interrupted between its two moves."""
    if exists(spark, path):
        return
    parent, _, name = path.rpartition("/")
    for version in list_child_names(spark, f"{parent}/_versions"):
        staging = f"{parent}/_versions/{version}"
        if version.rpartition("-")[0] == name and list_child_names(spark, staging) == [
            "next",
            "previous",
        ]:
            move(spark, f"{staging}/next", path)


class OwnedFolder:
    """A uniquely named folder created by this run. A run only deletes folders that it owns."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = qualify_path(spark, f"{parent}/{label}-{uuid4().hex}")
        make_folder(spark, self.path)

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        fs, hadoop_path = _locate(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)
