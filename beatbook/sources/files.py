"""Read-only file system helpers built on the Hadoop FileSystem that Spark uses."""

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

from beatbook.workspace import join_path

# Spark adds this file to the output folder as the final step of a write.
SUCCESS_MARKER = "_SUCCESS"


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    """Return the Hadoop ``FileStatus`` of each file or folder matching the glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.globStatus(path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    return bool(_glob_status(spark, path))


def has_non_spark_files(spark: SparkSession, folder: str, *partition_by: str) -> bool:
    """Return whether ``folder`` contains anything other than Spark output."""
    entry_count = len(_glob_status(spark, join_path(folder, "*")))
    data_glob = f"{partition_by[0]}=*" if partition_by else "part-*"
    if entry_count and entry_count > len(
        _glob_status(spark, join_path(folder, f"{{{data_glob},_*,.*.crc}}"))
    ):
        return True
    should_recurse = bool(entry_count and partition_by)
    return should_recurse and has_non_spark_files(
        spark, join_path(folder, data_glob), *partition_by[1:]
    )


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_child_names(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the names of the direct children of ``folder`` that match the glob pattern."""
    return (
        entry.getPath().getName()
        for entry in _glob_status(spark, join_path(folder, pattern))
    )


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map file name to size in bytes for each matching file directly inside ``folder``."""
    entries = _glob_status(spark, join_path(folder, pattern))
    return {entry.getPath().getName(): entry.getLen() for entry in entries}


def list_completed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct subfolders of ``folder`` that have a success marker."""
    markers = _glob_status(spark, join_path(folder, f"*/{SUCCESS_MARKER}"))
    return sorted(marker.getPath().getParent().getName() for marker in markers)
