"""Predict at mid-year which customers will end the year with an operating loss."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import LOSS_THRESHOLD, total
from marginflow.functions.periods import fiscal_year
from marginflow.operators.columns import derive_columns, aggregate_by
from marginflow.sources.scratch import stage

MEASURES = (
    "operating_profit",
    "fdm_after_curve",
    "gross_revenue",
    "cold_drink_operations",
)

# `asinh` acts as a signed log transform, so the largest customers don't dominate.
FEATURES = {
    "profit_size": "asinh(operating_profit / 1000)",
    "margin_size": "asinh(fdm_after_curve / 1000)",
    "equipment_size": "asinh(cold_drink_operations / 1000)",
    "profit_rate": "operating_profit / (abs(gross_revenue) + abs(operating_profit) + 1000)",
}


def build_half_year_samples(fact: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return first-half totals and the `year_loss` label per year and customer.

    Only customers that exist in `outlets` and were active in the first half are included.
    """
    in_first_half = F.substring("fisc_per", 5, 3).between("001", "006")
    # Round to cents so floating-point summation order cannot change the model.
    first_half_totals = {
        name: F.round(total(name, where=in_first_half), 2) for name in MEASURES
    }
    samples = aggregate_by(
        fact,
        [fiscal_year().alias("fisc_year"), "customer"],
        is_case=F.bool_or(in_first_half),
        first_half_profit=total("operating_profit", where=in_first_half),
        year_loss=total("operating_profit") < LOSS_THRESHOLD,
        **first_half_totals,
    )
    return (
        samples.filter("is_case").drop("is_case").join(outlets, "customer", "left_semi")
    )


def predict_loss_risk(samples: DataFrame, year: int) -> DataFrame:
    """Predict `risk` for each sample in `year` with a logistic regression fit on the prior year.

    If the prior year has only one class or no samples, fall back to its smoothed loss rate.
    """
    samples = stage(
        samples.filter(F.col("fisc_year").isin(year - 1, year)), "half-years"
    )
    samples = derive_columns(samples, label="double(year_loss)", **FEATURES)
    training, current = (
        samples.filter(F.col("fisc_year") == y) for y in (year - 1, year)
    )
    num_samples, num_losses = training.agg(
        F.count("*"), F.count_if("year_loss")
    ).first()
    risk = (
        _fit_risk_model(training)
        if 0 < num_losses < num_samples
        else F.lit((num_losses + 1) / (num_samples + 2))
    )
    return current.select(
        "customer", "first_half_profit", "year_loss", risk.alias("risk")
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return the loss probability as a column expression."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training
    )
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(vectors)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)
