"""File system utilities that PySpark has no public API for.

They use the Hadoop FileSystem API, so they work with any storage that Spark can read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def new_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of `parent` that is deleted on JVM exit."""
    path = f"{parent.rstrip('/')}/marginflow-{uuid4().hex}"
    make_folder(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named subfolder of `parent` that is deleted when the block exits."""
    path = f"{parent.rstrip('/')}/work-{uuid4().hex}"
    make_folder(spark, path)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def input_size_within_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether a DataFrame's total input size is within the limit, without running a job."""

    def is_within_limit(plan) -> bool:
        leaves = plan.collectLeaves()
        sizes = (
            leaves.apply(index).computeStats().sizeInBytes()
            for index in range(leaves.size())
        )
        return sum(int(str(size)) for size in sizes) <= limit_bytes

    # Only the optimized plan reflects partition pruning, but it is slower to compute.
    execution = df._jdf.queryExecution()
    return is_within_limit(execution.analyzed()) or is_within_limit(
        execution.optimizedPlan()
    )
