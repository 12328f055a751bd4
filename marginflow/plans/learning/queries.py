"""Queries that fit models on the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans.books import Books
from marginflow.plans.learning import (
    elasticity,
    forecast,
    functional_area,
    loss_risk,
    segments,
)
from marginflow.sources.inputs import Inputs


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual volume per material for the latest three periods."""
    inputs = Inputs(spark, folder)
    return forecast.backtest(inputs.records, inputs.calendar)


def outlet_mix_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five customer segments by the mix of drink categories bought."""
    inputs = Inputs(spark, folder)
    return segments.segment_customers(
        segments.category_shares(inputs.records, inputs.materials)
    )


def functional_area_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the functional area per account, cost center and profit center."""
    return functional_area.predict_functional_areas(Inputs(spark, folder).postings)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each material's elasticity of ordered quantity with respect to net price."""
    return elasticity.estimate_price_elasticity(Inputs(spark, folder).records)


def customer_loss_risk(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Predict each customer's risk of a full-year operating loss from first-half results."""
    books = Books.open(spark, folder)
    fact = books.customer_fact(*loss_risk.MEASURES)
    return loss_risk.predict_loss_risk(
        loss_risk.build_half_year_samples(fact, books.inputs.outlets), year
    )
