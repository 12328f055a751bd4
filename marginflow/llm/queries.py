"""Report queries that run each operator on a full table in a folder and return one row per item."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginflow.llm.decontamination import find_contamination
from marginflow.llm.jaccard import near_duplicates
from marginflow.llm.language import identify_language, train_profiles
from marginflow.llm.mixing import cyclic_weights, plan_mix
from marginflow.llm.neighbours import nearest_neighbours
from marginflow.llm.repeats import remove_repeats
from marginflow.llm.secret_examples import generate_synthetic_findings
from marginflow.llm.secret_scan import scan_secrets, train_secret_forest
from marginflow.llm.toxicity import score_toxicity, estimate_toxic_prior, train_toxicity
from marginflow.llm.urls import apply_url_rules
from marginflow.operators.joins import lookup_small
from marginflow.sources.scratch import stage

URL_RULES = """
SELECT * FROM VALUES
    ('allow', 'org', '/'),
    ('block', 'example.org', '/es/'),
    ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'),
    ('block', 'com', '/de/')
AS rules(verdict, host, path)
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at Jaccard >= 0.8."""
    components_df = near_duplicates(read_table(spark, folder, "documents"))
    return components_df.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` fold from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions_df = identify_language(
        documents, train_profiles(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and the `URL_RULES` rule that applied, if any."""
    verdicts_df = apply_url_rules(
        read_table(spark, folder, "pages"), spark.sql(URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 200+ bytes and report each document's removal counts and output hash."""
    deduplicated_df = remove_repeats(read_table(spark, folder, "documents"))
    removed_bytes = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated_df.select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding labels in the 20% `held_out` fold from training.

    Documents labelled toxic are the positive examples, and the whole corpus is the unlabelled set.
    The other labels are used only to estimate the toxic class prior.
    """
    documents = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, of=5)
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    labels = stage(labels.select("doc_id", "toxic"), "labels")
    labelled_df = lookup_small(
        documents.select("doc_id", "text"), labels, ["doc_id"], "inner"
    )
    model = train_toxicity(
        labelled_df.filter("toxic = 1"), documents, estimate_toxic_prior(labelled_df)
    )
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document, with source weights cycling 1, 2, 3."""
    documents = read_table(spark, folder, "documents")
    sampled_words = F.col("size") * F.col("copies")
    return plan_mix(documents, cyclic_weights(documents)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the locations of secrets in each document and a hash of its redacted text."""
    forest = train_secret_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(
        read_table(spark, folder, "documents"), forest, path_col="source"
    )
    return scanned_df.select(
        "doc_id",
        "n_candidates",
        F.size("findings").cast("long").alias("n_secrets"),
        "findings",
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )
