"""Directory and marker file operations on any Hadoop filesystem available to the session."""

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every node."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` and its parent directories if they do not exist."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it can never be partially written."""
    filesystem, hadoop_path = locate(spark, path)
    filesystem.create(hadoop_path, True).close()


def count_numbered_entries(spark: SparkSession, path: str) -> int:
    """Count the entries in ``path`` whose names start with a digit; 0 if it does not exist."""
    filesystem, hadoop_path = locate(spark, path)
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("[0-9]*")
    return (
        len(filesystem.listStatus(hadoop_path, glob_filter))
        if filesystem.exists(hadoop_path)
        else 0
    )
