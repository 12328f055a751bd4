"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return the same columns as their input.

Every stage processes full texts, passes extra columns through, and returns an empty DataFrame for
empty input. Identical rows count as duplicates, so the second stage keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.decontamination import drop_contaminated
from marginflow.llm.frames import unique_column_name
from marginflow.llm.jaccard import drop_near_duplicates
from marginflow.llm.language import filter_known_languages, train_profiles
from marginflow.llm.mixing import cyclic_weights, plan_mix, explode_copies
from marginflow.llm.queries import read_table
from marginflow.llm.secret_examples import generate_synthetic_findings
from marginflow.llm.secret_scan import redact_secrets, train_secret_forest
from marginflow.sources.scratch import stage, working_tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Null texts are dropped. Documents with a null `lang` are not trained on, but are still scored.
    """
    return filter_known_languages(docs, train_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Documents are ordered by id (nulls last), then text. Documents with no words are kept.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Shorter items must match in full. Null and empty texts are kept, and an empty benchmark drops
    nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for the texts that changed.

    No rows are dropped. Rows with no credentials or no text are returned unchanged.
    """
    forest = train_secret_forest(generate_synthetic_findings(spark))
    original_col = unique_column_name(docs, "original")
    redacted = redact_secrets(
        docs.withColumn(original_col, F.col("text")), forest, path_col="source"
    )
    new_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
    return redacted.withColumn("n_chars", new_length.otherwise(F.col("n_chars"))).drop(
        original_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, indexed by `copy`, to match the source weights.

    A null source is treated as a separate source, and a null text has zero words. An existing
    `copy` column is overwritten.
    """
    plan_cols = ("size", "source_size", "target", "copies")
    aliases = {name: unique_column_name(docs, f"own_{name}") for name in plan_cols}
    mix = explode_copies(
        plan_mix(docs.withColumnsRenamed(aliases), cyclic_weights(docs))
    )
    return mix.drop(*plan_cols).withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` table, materializing each stage to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark):
        for name, transform in STAGES:
            docs = stage(
                transform(spark, docs, sf_dir), name, keep=name == STAGES[-1][0]
            )
    return docs
