"""Toxicity classification with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Clean text is not labelled, so there are no negative examples. Unlabelled text is a mixture with a
known fraction of toxic documents, the class *prior*. The risk on clean text is therefore the risk
on unlabelled text minus the prior times the risk on toxic examples. The true value cannot be
negative; a negative estimate indicates overfitting, and training takes a gradient ascent step.

The model is linear in binary *term* features: a text's words and their stems, which generalise to
inflected forms. A toxic term therefore contributes the same weight regardless of text length.

Each example is a *cluster* of texts with the same MinHash (the `family` column), which exact
duplicates always share and near-duplicates usually do. Without this deduplication, the benign words
of one heavily duplicated toxic text would look like the strongest signals among the examples, and
its toxic terms would look like common words in the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import settings
from marginflow.llm.arrays import (
    sizes_to_offsets,
    map_slices,
    to_list_array,
    sizes_to_parent_indices,
    split_batches,
    to_struct_array,
)
from marginflow.llm.frames import with_struct_fields
from marginflow.llm.words import NOT_ALPHANUMERIC, Words, distinct_per_text
from marginflow.operators.joins import lookup, lookup_small
from marginflow.sources.files import input_size_within_limit
from marginflow.sources.scratch import stage, working_tables

Batches = Iterator[pa.RecordBatch]

_STEM_BYTES = (4, 5, 6, 7)
_CLUSTER_SHINGLE_WORDS = 5
# Unlabelled texts with at least this score are pseudo-labelled as toxic for the next round.
_TRUSTED_SCORE = 0.9
# A term's L2 penalty is this divided by its evidence, so weakly supported terms get small weights.
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class Examples:
    """A sparse binary feature matrix for `count` texts, in coordinate (COO) format.

    If set, `repeats` is the number of examples with identical features that each row represents.
    """

    count: int
    rows: np.ndarray
    features: np.ndarray
    repeats: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pd.Index) -> "Examples":
        """Vectorise texts; feature `i` is set if a text contains the term hash `vocabulary[i]`."""
        n_features = max(len(vocabulary), 1)
        flat_indices = []
        for hashes, sizes in _hash_terms(texts):
            features = vocabulary.get_indexer(hashes.view(np.int64))
            flat_indices.append(
                (sizes_to_parent_indices(sizes) * n_features + features)[features >= 0]
            )
        return cls(
            len(texts), *np.divmod(np.unique(np.concatenate(flat_indices)), n_features)
        )

    @classmethod
    def listed(cls, groups: pa.Table) -> "Examples":
        """Build examples from a table of `features` lists and their `repeats` counts."""
        feature_lists = groups["features"].combine_chunks()
        rows = sizes_to_parent_indices(feature_lists.value_lengths().to_numpy())
        return cls(
            len(feature_lists),
            rows,
            feature_lists.flatten().to_numpy(),
            groups["repeats"].to_numpy(),
        )

    @property
    def total(self) -> int:
        """The total number of examples, including repeats."""
        return self.count if self.repeats is None else int(self.repeats.sum())

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid score of each text. The last weight is the bias."""
        logits = (
            np.bincount(self.rows, weights[self.features], self.count) + weights[-1]
        )
        return (1 + np.tanh(logits / 2)) / 2

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every text as negative."""
        scores = self.scores(weights)
        sample_weights = (1 if self.repeats is None else self.repeats) / self.total
        logit_grads = scores * (1 - scores) * sample_weights
        feature_grads = np.bincount(
            self.features, logit_grads[self.rows], len(weights) - 1
        )
        return (scores * sample_weights).sum(), np.append(
            feature_grads, logit_grads.sum()
        )


@dataclass(frozen=True)
class StoredExamples:
    """A set of `total` examples backed by a DataFrame of `features` and `repeats`."""

    total: int
    groups: DataFrame

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute `Examples.mean_score` over the DataFrame, collecting only per-task sums."""
        total = self.total

        def sum_partition(batches: Batches) -> Batches:
            sums = np.zeros(len(weights) + 1)
            for batch in batches:
                examples = Examples.listed(pa.Table.from_batches([batch]))
                sums += np.append(*examples.mean_score(weights)) * (
                    examples.total / total
                )
            yield pa.record_batch({"sums": [sums.tobytes()]})

        n_partitions = self.groups.sparkSession.sparkContext.defaultParallelism
        rows = (
            self.groups.coalesce(n_partitions)
            .mapInArrow(sum_partition, "sums binary")
            .collect()
        )
        sums = sum(np.frombuffer(row.sums) for row in rows)
        return sums[0], sums[1:]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per term hash in the vocabulary, followed by the bias."""

    vocabulary: np.ndarray
    weights: np.ndarray


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 50_000,
    min_evidence: float = 4.0,
    rounds: int = 2,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model to confirmed toxic texts and an unlabelled corpus with toxic fraction `prior`.

    Terms are counted once per cluster, in both the corpus and the toxic texts. A term exclusive to
    toxic texts has a lift of `1 / prior` over the corpus. The vocabulary contains every term whose
    lift is at least the square root of that and whose log-likelihood ratio is at least
    `min_evidence`.

    Weights are fitted on all clusters of both datasets, grouped by their terms. A dataset with up
    to `max_examples` groups is aggregated in memory; a larger one takes a Spark job per step.

    Toxic terms tend to co-occur, so each of the `rounds` after the first also self-trains on the
    previous round's high-confidence positives, picking up terms that are rare in confirmed texts.

    Null text is treated as empty, and duplicates count as one example. Without toxic examples,
    unlabelled text or a positive prior, the model scores every text near 0.
    """
    if not 0 <= prior <= 1 or min_evidence <= 0 or rounds < 1:
        raise ValueError(
            "prior must lie between 0 and 1; min_evidence and rounds must be positive"
        )
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    with working_tables(toxic.sparkSession):
        confirmed, unlabelled = stage(
            toxic.select(text), "confirmed"
        ), unlabelled.select(text)
        if confirmed.isEmpty() or unlabelled.isEmpty() or not prior:
            return ToxicityModel(np.empty(0, np.int64), np.array([-10.0]))
        deduplicated, n_unlabelled = _deduplicate_by_cluster(unlabelled)
        corpus_counts = stage(_document_frequencies(deduplicated, "all"), "terms")
        base_rate = (F.zeroifnull("all") + 0.5) / (n_unlabelled + 1)

        def fit(texts: DataFrame) -> ToxicityModel:
            by_cluster = texts.withColumn(
                "family", _minhash_cluster_key("text")
            ).groupBy("family")
            examples = stage(
                by_cluster.agg(F.min("text").alias("text")).drop("family"), "toxic"
            )
            counts = lookup(
                _document_frequencies(examples, "toxic"), corpus_counts, ["term"]
            )
            doc_freq = F.col("toxic")
            n_toxic = examples.count()
            candidates = counts.where(doc_freq / n_toxic >= base_rate / prior**0.5)
            scored = candidates.select(
                "term", _log_likelihood_ratio(doc_freq, n_toxic, base_rate)
            )
            significant = scored.where(F.col("evidence") >= min_evidence)
            terms = significant.orderBy(F.desc("evidence"), "term").toArrow()
            vocabulary = terms["term"].to_numpy()
            decay = _WEIGHT_DECAY / terms["evidence"].to_numpy()
            positives = _build_examples(examples, vocabulary, max_examples)
            corpus_examples = _build_examples(unlabelled, vocabulary, max_examples)
            return ToxicityModel(
                vocabulary, fit_non_negative(positives, corpus_examples, prior, decay)
            )

        model = fit(confirmed)
        for _ in range(rounds - 1):
            pseudo_labelled = score_toxicity(unlabelled, model, _TRUSTED_SCORE).where(
                "predicted = 1"
            )
            model = fit(
                confirmed.union(stage(pseudo_labelled.select("text"), "trusted"))
            )
    return model


def estimate_toxic_prior(
    labelled: DataFrame, label_col: str = "toxic", text_col: str = "text"
) -> float:
    """Estimate the `train_toxicity` prior as the fraction of label 1 in a random corpus sample.

    As in training, each cluster counts once. Null labels are ignored; returns 0 if none remain.
    """
    is_toxic = (F.col(label_col) == 1).cast("int").alias("toxic")
    by_cluster = labelled.select(_minhash_cluster_key(text_col), is_toxic).groupBy(
        "family"
    )
    toxic_rates = by_cluster.agg(F.avg("toxic").cast("decimal(10,9)").alias("share"))
    return float(toxic_rates.agg(F.avg("share")).first()[0] or 0)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 if `score >= threshold`, otherwise 0.

    Texts are not truncated. Null or empty text scores the same as text with no vocabulary terms.
    Returns one row per input row.
    """
    vocab_index = pd.Index(model.vocabulary)

    def predict(texts: pa.Array) -> pa.Array:
        scores = Examples.of(texts, vocab_index).scores(model.weights)
        return to_struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    @F.arrow_udf("score double, predicted int")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return map_slices(predict, texts)

    return with_struct_fields(documents, toxicity_udf(text_col))


def fit_non_negative(
    positives: Examples | StoredExamples,
    unlabelled: Examples | StoredExamples,
    prior: float,
    decay: np.ndarray,
    steps: int = 300,
    step_size: float = 0.1,
) -> np.ndarray:
    """Minimise the non-negative positive-unlabelled risk with sigmoid loss, using Adam.

    Term weights are clipped at zero so that benign words cannot offset toxic ones. `decay` is the
    L2 penalty of each feature, in units of one misclassified positive example.
    """
    weights = np.append(np.zeros(len(decay)), -2.0)
    l2_penalty = np.append(decay * prior / positives.total, 0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        toxic_risk, toxic_grad = positives.mean_score(weights)
        corpus_risk, corpus_grad = unlabelled.mean_score(weights)
        clean_risk = corpus_risk - prior * toxic_risk
        clean_grad = corpus_grad - prior * toxic_grad
        grad = clean_grad - prior * toxic_grad if clean_risk >= 0 else -clean_grad
        grad += l2_penalty * weights

        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        weights -= step_size * first_moment / (1 - 0.9**step) / scale
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _hash_terms(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return term hashes and per-text counts, for whole words and for each stem length."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    return [(words.hashes(), words.counts), *map(words.stem_hashes, _STEM_BYTES)]


def _minhash_cluster_key(text_col: str) -> Column:
    """Return the minimum shingle hash of each text, or 0 if it has no words."""

    def compute_minhashes(texts: pa.Array) -> pa.Array:
        hashes, sizes = Words.split(texts, NOT_ALPHANUMERIC).shingles(
            _CLUSTER_SHINGLE_WORDS
        )
        minhashes = np.zeros(len(sizes), np.int64)
        non_empty = np.flatnonzero(sizes)
        minhashes[non_empty] = np.minimum.reduceat(
            hashes.view(np.int64), sizes_to_offsets(sizes)[non_empty]
        )
        return pa.array(minhashes)

    @F.arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return map_slices(compute_minhashes, texts)

    return minhash_udf(text_col).alias("family")


def _deduplicate_by_cluster(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the lexicographically smallest text of each cluster, and the number of clusters.

    Duplicates are selected by digest, so a task does not need a second Python worker. As long as
    those digests are small enough to broadcast, no other text is shuffled.
    """
    keyed = texts.withColumn("digest", F.xxhash64("text"))
    members = stage(keyed.select(_minhash_cluster_key("text"), "digest"), "members")
    cluster_sizes = members.groupBy("family").count()
    dup_clusters = cluster_sizes.where("count > 1").select("family")
    dup_digests = stage(
        lookup(members.distinct(), dup_clusters, ["family"], "left_semi"), "copied"
    )
    singletons = lookup_small(keyed, dup_digests, ["digest"], "left_anti")
    duplicates = lookup_small(keyed, dup_digests, ["digest"], "inner")
    representatives = duplicates.groupBy("family").agg(F.min("text").alias("text"))
    return (
        singletons.select("text").union(representatives.select("text")),
        cluster_sizes.count(),
    )


def _document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    """Count the texts that contain each term hash."""

    def count_texts(batches: Batches) -> Batches:
        for batch in batches:
            chunk_terms = (
                _hash_terms(chunk["text"]) for chunk in split_batches([batch])
            )
            distinct = (
                [distinct_per_text(*group)[0] for group in groups]
                for groups in chunk_terms
            )
            for hash_chunks in zip(*distinct):
                hashes, counts = np.unique(
                    np.concatenate(hash_chunks), return_counts=True
                )
                yield pa.record_batch({"term": hashes.view(np.int64), "texts": counts})

    counts = texts.mapInArrow(count_texts, "term long, texts long")
    return counts.groupBy("term").agg(F.sum("texts").alias(output_col))


def _log_likelihood_ratio(hits: Column, trials: int, base_rate: Column) -> Column:
    """Return the binomial log-likelihood ratio if the hit rate exceeds `base_rate`, else null."""
    rate, misses = hits / trials, trials - hits
    miss_term = F.when(
        misses > 0, misses * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    return F.when(rate > base_rate, hits * F.log(rate / base_rate) + miss_term).alias(
        "evidence"
    )


def _build_examples(
    texts: DataFrame, vocabulary: np.ndarray, max_in_memory: int
) -> Examples | StoredExamples:
    """Group clusters by their features, collecting to the driver if within row and size limits."""
    vocab_index = pd.Index(vocabulary)

    def extract_features(batch: pa.Array) -> pa.Array:
        examples = Examples.of(batch, vocab_index)
        sizes = np.bincount(examples.rows, minlength=examples.count)
        return to_list_array(examples.features.astype(np.int32), sizes)

    @F.arrow_udf("array<int>")
    def features_udf(batch: pa.Array) -> pa.Array:
        return map_slices(extract_features, batch)

    vectorised = texts.select(
        _minhash_cluster_key("text"), features_udf("text").alias("features")
    )
    clusters = vectorised.groupBy("family").agg(F.max("features").alias("features"))
    groups = stage(
        clusters.groupBy("features").agg(F.count("*").alias("repeats")), "features"
    )
    n_groups, total = groups.agg(F.count("*"), F.sum("repeats")).first()
    is_small = input_size_within_limit(
        groups, settings.max_broadcast_bytes(texts.sparkSession)
    )
    if is_small and n_groups <= max_in_memory:
        return Examples.listed(groups.orderBy("features").toArrow())
    return StoredExamples(total, groups)
