"""Intermediate tables in the cluster's shared scratch folder, `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marginflow.settings import default_setting
from marginflow.sources import files

COMPRESSION = "zstd"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marginflow-"))
    return sc.getCheckpointDir()


_session_folder = cache(files.new_temporary_folder)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this session's scratch folder."""
    return f"{_session_folder(spark, _get_checkpoint_dir(spark))}/{label}-{uuid4().hex[:12]}"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit, except those staged with `keep=True`."""
    with files.short_lived_folder(
        spark, _session_folder(spark, _get_checkpoint_dir(spark))
    ) as folder:
        token = _work_folder.set(folder)
        try:
            yield
        finally:
            _work_folder.reset(token)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Extend `passing_tables` with shuffle file cleanup after each step, for large multi-step jobs."""
    with passing_tables(spark), default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        yield


def stage(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and read it back.

    The result is computed only once, survives executor loss, and has size statistics for join
    strategy selection. The table is deleted when the enclosing `passing_tables` block exits. With
    `keep=True`, or outside such a block, it lasts as long as the session.
    """
    spark = df.sparkSession
    folder = None if keep else _work_folder.get()
    path = (
        f"{folder}/{label}-{uuid4().hex[:12]}" if folder else scratch_path(spark, label)
    )
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
