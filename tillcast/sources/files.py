"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this file last, so its presence means the table is complete.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def is_empty_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an empty folder, ignoring markers and hidden files."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.isDirectory(path):
        return False
    return all(
        status.getPath().getName().startswith(("_", "."))
        for status in file_system.listStatus(path)
    )


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether a write to ``location`` has been committed."""
    return exists(spark, f"{location}/{SUCCESS_MARKER}")


def completed_at(spark: SparkSession, location: str) -> int:
    """Return the last commit time of ``location`` in epoch milliseconds, or 0 if it has no success marker."""
    file_system, marker = _resolve_hadoop_path(spark, f"{location}/{SUCCESS_MARKER}")
    return (
        file_system.getFileStatus(marker).getModificationTime()
        if file_system.exists(marker)
        else 0
    )


def create_marker(spark: SparkSession, location: str) -> None:
    file_system, marker = _resolve_hadoop_path(spark, location)
    file_system.create(marker).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    file_system, path = _resolve_hadoop_path(spark, location)
    return [
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    ]


def list_committed_folders(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """List the folders under ``location`` that match ``pattern`` and contain a success marker."""
    file_system, marker_glob = _resolve_hadoop_path(
        spark, f"{location}/{pattern}/{SUCCESS_MARKER}"
    )
    return [
        marker.getPath().getParent().toString()
        for marker in file_system.globStatus(marker_glob) or []
    ]
