"""Predict a functional area for postings that were booked without one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import total
from marginflow.operators.columns import derive_columns, aggregate_by
from marginflow.operators.joins import lookup
from marginflow.sources.scratch import stage

CODE_COLUMNS = ("gl_account", "cost_center", "profit_center")

# Mixture weight of each context (a set of grouping columns). Cost center is the most predictive;
# the empty context covers all postings and is the fallback for unseen codes.
CONTEXT_WEIGHTS = {
    ("gl_account", "cost_center", "profit_center"): 4.0,
    ("cost_center", "profit_center"): 4.0,
    ("cost_center",): 2.0,
    ("profit_center",): 0.2,
    ("gl_account",): 0.1,
    (): 0.01,
}
# A context with this many labelled postings contributes half its weight.
SMOOTHING_PSEUDOCOUNT = 5


def predict_functional_areas(postings: DataFrame) -> DataFrame:
    """Predict the functional area for each code combination on profit-and-loss accounts.

    The model is a weighted mixture of area frequencies in progressively coarser contexts, and
    `confidence` is the predicted area's share of the total score. It is trained on all years
    except the latest, which is held out for evaluation.
    """
    pnl_postings = postings.filter(
        F.col("gl_account").between(*rules.PNL_ACCOUNT_RANGE)
    )
    counts = aggregate_by(
        pnl_postings, [*CODE_COLUMNS, "fisc_year", "func_area"], postings="count(*)"
    )
    counts = stage(counts, "area-counts")
    latest_year = counts.agg(F.max("fisc_year")).first()[0]
    is_training = F.col("func_area").isNotNull() & (
        F.col("fisc_year") < F.lit(latest_year)
    )

    combinations = aggregate_by(
        counts,
        CODE_COLUMNS,
        training_rows=total("postings", where=is_training),
        unlabelled_rows=total("postings", where=F.col("func_area").isNull()),
    )
    candidates = lookup(
        _explode_contexts(combinations),
        _compute_smoothed_frequencies(counts.filter(is_training)),
        ["context"],
    )
    scores = aggregate_by(
        candidates, [*combinations.columns, "func_area"], score="sum(weight * vote)"
    )
    # Round scores to 12 decimal places so floating-point summation order cannot break ties.
    ranking = F.when(
        F.col("score").isNotNull(), F.struct(-F.round("score", 12), "func_area")
    )
    return aggregate_by(
        scores,
        combinations.columns,
        predicted_area=F.min(ranking).getField("func_area"),
        confidence="round(max(score) / sum(score), 9)",
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per context, adding the context key and weight."""
    contexts = (
        F.struct(
            F.array(F.lit("+".join(columns)), *columns).alias("context"),
            F.lit(weight).alias("weight"),
        )
        for columns, weight in CONTEXT_WEIGHTS.items()
    )
    return df.select("*", F.inline(F.array(*contexts)))


def _compute_smoothed_frequencies(training: DataFrame) -> DataFrame:
    area_counts = aggregate_by(
        _explode_contexts(training), ["context", "func_area"], postings="sum(postings)"
    )
    context_total = F.sum("postings").over(Window.partitionBy("context"))
    return derive_columns(
        area_counts, vote=F.col("postings") / (context_total + SMOOTHING_PSEUDOCOUNT)
    ).drop("postings")
