"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under a path or glob, without listing the rest."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)

    def search(status) -> str | None:
        if status.isFile():
            return status.getPath().getName()
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            child = children.next()
            if not child.getPath().getName().startswith(("_", ".")) and (
                name := search(child)
            ):
                return name
        return None

    return next(filter(None, map(search, fs.globStatus(hadoop_path) or ())), None)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


class ManagedDirectory:
    """A new, uniquely named directory. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent}/{prefix}-{uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
