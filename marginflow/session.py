"""SparkSession builders and default configuration for marginflow jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A period close runs hundreds of stages, many alike; cache generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# In local mode, per-task and per-plan overhead outweighs the data processing itself.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # JIT compilation competes with tasks for CPU; limiting inlining halves its cost.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m "
        "-XX:MetaspaceSize=384m "
        "-XX:MaxInlineLevel=6 -XX:InlineSmallCode=1000 -XX:FreqInlineSize=100"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings. `spark-submit` sets master and resources."""
    builder = SparkSession.builder.appName("marginflow")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def local_session(
    cores: int | str = "*", memory: str = "8g", partitions: int = 8
) -> SparkSession:
    """Build a local-mode session for development and tests."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(partitions),
    }
    return build_session(LOCAL_SETTINGS | resource_settings)
