"""Performance tuning settings stored in the Spark session config. They do not affect results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.marginflow.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.marginflow.maxGroupRows"
MAX_TASK_ROWS = "spark.marginflow.maxTaskRows"
MAX_BATCH_BYTES = "spark.marginflow.maxBatchBytes"

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = Lock()


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size of a join side that can be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(16 * 1024 * 1024)))


def auto_broadcast_bytes(spark: SparkSession) -> int:
    """Return Spark's automatic broadcast join threshold; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows of one group per task; larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum billed records per task; larger periods are split across tasks."""
    return int(spark.conf.get(MAX_TASK_ROWS, "100000"))


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch from one inbox; at least one file is always read."""
    return int(spark.conf.get(MAX_BATCH_BYTES, str(64 * 1024**3)))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a config default while any thread is inside the block, unless the user set the key."""
    ref_key = (spark, key)
    with _ref_counts_lock:
        is_managed = ref_key in _ref_counts or spark.conf.get(key, None) is None
        if is_managed:
            _ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_managed:
            with _ref_counts_lock:
                _ref_counts[ref_key] -= 1
                if not _ref_counts[ref_key]:
                    del _ref_counts[ref_key]
                    spark.conf.unset(key)
