"""Analytics queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans.analytics import budgeting, customers, exits, sales
from marginflow.plans.books import Books
from marginflow.sources.inputs import Inputs


def customer_profit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by annual operating profit and add cumulative profit."""
    fact_df = Books.open(spark, folder).customer_fact(*customers.RANKING_MEASURES)
    return customers.rank_customers_by_profit(fact_df)


def channel_cost_to_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost to serve per unit case for each channel and service model."""
    books = Books.open(spark, folder)
    fact_df = books.customer_fact(*customers.COST_TO_SERVE_MEASURES)
    return customers.cost_to_serve(fact_df, books.inputs.outlets)


def worst_materials_by_sales_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five materials with the largest margin loss per sales group and year."""
    books = Books.open(spark, folder)
    fact_df = books.customer_fact("material", *customers.MARGIN_MEASURES)
    return customers.top_loss_making_materials(fact_df, books.inputs.outlets)


def customer_exit_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate successive rounds of dropping loss-making customers and reallocating shared costs."""
    return exits.simulate_exit_cascade(
        Books.open(spark, folder).customer_fact(*exits.MEASURES)
    )


def price_volume_mix_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each material's year-over-year revenue change into volume, mix and price effects."""
    return sales.revenue_bridge(Inputs(spark, folder).records)


def approx_buying_outlets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct buyers of each brand, per period and year to date."""
    inputs = Inputs(spark, folder)
    return sales.estimate_distinct_buyers(inputs.records, inputs.materials)


def approx_net_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate net price quantiles per material and year."""
    return sales.net_price_quantiles(Inputs(spark, folder).records)


def budget_spread_to_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate budget volume by customer and brand to fit both sales group and brand budgets."""
    inputs = Inputs(spark, folder)
    return budgeting.allocate_budget(
        inputs.records, inputs.feeds, inputs.outlets, inputs.materials
    )
