"""Mix sources to target weights with Pareto order sampling (Rosén, 1997).

A source whose target is 2.3 times its size contributes two guaranteed copies of every document,
plus a sample for the remaining 0.3. For that sample, documents are ranked by the ratio of random
odds to their inclusion odds. The lowest ranks are selected until the sample reaches its fixed
size. Both sample sizes and targets are measured in words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.llm.frames import enrich_from_lookup, unique_column_name
from marginflow.llm.words import word_count
from marginflow.operators.joins import lookup_small
from marginflow.operators.running import sliced_running_totals
from marginflow.sources.scratch import stage, working_tables


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    inclusion_odds: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add `size` in words, the source's `source_size` and `target`, and the number of `copies`.

    `weights` must have `source` and `weight` columns. A budget of `share` times the total word
    count is allocated to sources by weight. Each target is capped at `max_copies` times the
    source's size, and the excess is redistributed to the other sources by weight. A source's
    selected word count is within half a document of its target.

    `inclusion_odds` is a document's sampling weight relative to others in its source. It defaults
    to `log1p` of the size, so short fragments are sampled less often than full texts.

    Null is treated as a regular source. A source without a positive weight contributes nothing,
    and weights for a repeated source are summed. Null text has size 0. Documents with null or
    non-positive odds are sampled last. Random values depend only on `seed`, id and text, so runs
    are reproducible and duplicate rows act as one larger document. Returns one row per input row.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies at least 1")
    size_col = unique_column_name(documents, "size")
    with_size = documents.withColumn(size_col, word_count(F.col(text_col)))
    size = F.col(size_col)
    odds = F.log1p(size) if inclusion_odds is None else inclusion_odds
    rank = _pareto_rank(F.xxhash64(F.lit(seed), id_col, text_col), odds)

    with working_tables(documents.sparkSession):
        ranked = stage(
            with_size.select(source_col, size, rank).toDF("source", "size", "rank"),
            "ranks",
        )
        targets = stage(
            _compute_source_targets(ranked, weights, share, max_copies), "targets"
        )
        cutoffs = stage(_compute_rank_cutoffs(ranked, targets), "cutoffs")
        plan = stage(
            lookup_small(targets, cutoffs, ["source"], nulls_match=True),
            "mix",
            keep=True,
        )

    def build_result(source_plan: Column) -> Column:
        is_sampled = F.coalesce(rank <= source_plan.cutoff, F.lit(False))
        return F.struct(
            size.alias("size"),
            source_plan.source_size.alias("source_size"),
            source_plan.target.alias("target"),
            (source_plan.certain + is_sampled.cast("long")).alias("copies"),
        )

    join_keys = {"source": F.col(source_col)}
    return enrich_from_lookup(
        with_size, plan, join_keys, build_result, likely_small=True
    ).drop(size_col)


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3), source_col: str = "source"
) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources sorted by code point, with nulls last."""
    sources = stage(
        documents.select(F.col(source_col).alias("source")).distinct(), "sources"
    )
    single_group = sources.withColumn("all", F.lit(0))
    order_by = [F.asc_nulls_last("source")]
    numbered = sliced_running_totals(
        single_group, ["all"], order_by, {"number": F.lit(1)}
    )
    weight = F.lit(list(cycle))[((F.col("number") - 1) % len(cycle)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of the `plan_mix` output `copies` times, adding a 1-based `copy` index."""
    copy_indices = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return mix_plan.withColumn(
        "copy", F.explode(F.when(F.col("copies") > 0, copy_indices))
    )


def _pareto_rank(random_bits: Column, odds: Column) -> Column:
    """Map random odds / `odds` monotonically to (0, 1). Null or non-positive odds rank above 1."""
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / float(1 << 52)
    return F.when(odds > 0, uniform / (uniform + (1 - uniform) * odds)).otherwise(
        1 + uniform
    )


def _compute_source_targets(
    ranked: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, guaranteed copies (`certain`) and words to sample (`to_draw`)."""
    sizes = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(8 * F.sqrt(F.count("*"))).alias("slices"),
    )
    positive_weights = weights.filter("weight > 0").groupBy("source")
    source_weights = positive_weights.agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted = lookup_small(sizes, source_weights, ["source"], nulls_match=True)
    sources = stage(weighted.withColumn("weight", F.zeroifnull("weight")), "sources")

    max_words = F.col("source_size") * float(max_copies)
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, max_words, share), max_words
    )
    full_copies = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    sample_words = target - full_copies * F.col("source_size")
    return sources.withColumns(
        {"target": target, "certain": full_copies, "to_draw": sample_words}
    )


def _solve_words_per_weight(
    sources: DataFrame, max_words: Column, share: float
) -> float:
    """Solve for words per unit weight by water-filling, so uncapped sources absorb the excess."""
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        remaining_words, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size") * share
            - F.zeroifnull(F.sum(F.when(is_capped, max_words))),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(~is_capped),
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return words_per_weight
        words_per_weight = max(remaining_words / uncapped_weight, words_per_weight)
        prev_n_uncapped = n_uncapped


def _compute_rank_cutoffs(ranked: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the highest rank included in each source's sample.

    To avoid sorting a whole source, word counts are summed into rank buckets, on the order of
    sqrt(n) for n documents. Only the bucket where the sample reaches its target size is sorted.
    """
    sample_targets = targets.filter("to_draw > 0").select("source", "slices", "to_draw")
    bucketed = lookup_small(
        ranked, sample_targets, ["source"], "inner", nulls_match=True
    ).withColumn("slice", F.floor(F.col("rank") * F.col("slices")))

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    cutoff_buckets = (
        bucketed.groupBy("source", "to_draw", "slice")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("top"))
        .withColumn("room", F.col("to_draw") - sum_preceding_words("slice"))
        .withColumn(
            "floor", F.lag("top").over(Window.partitionBy("source").orderBy("slice"))
        )
        .filter("room > 0 AND room <= size")
        .select("source", "slice", "room", "floor")
    )
    cutoff_buckets = stage(cutoff_buckets, "slices")
    candidates = lookup_small(
        bucketed, cutoff_buckets, ["source", "slice"], "inner", nulls_match=True
    )
    return (
        candidates.groupBy("source", "room", "floor", "rank")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", sum_preceding_words("rank") + F.col("size") / 2 <= F.col("room")
        )
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("fits"), F.col("rank")).otherwise(F.col("floor"))).alias(
                "cutoff"
            )
        )
    )
