"""Volume queries over all periods of the input tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans import jobs
from marginflow.plans.books import Books
from marginflow.plans.volume import budget, mix
from marginflow.sources.inputs import Inputs


def vol_mix_customer_material(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume shares by period, customer and material."""
    return jobs.CUSTOMER_MIX.trial(spark, folder)


def vol_mix_sales_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume shares at each level of the sales hierarchy."""
    return jobs.HIERARCHY_MIX.trial(spark, folder).drop(*mix.HIERARCHY_TOTALS)


def vol_mix_brand_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Return each material's share of its brand's year-to-date volume."""
    return jobs.BRAND_MIX.trial(spark, folder)


def running_volume_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-to-date and all-time cumulative cases per finished drink."""
    inputs = Inputs(spark, folder)
    return mix.compute_running_volume(inputs.records, inputs.materials).select(
        "material", "fisc_per", "period_vol_pc", "ytd_vol_pc", "cumulative_vol_pc"
    )


def budget_volume_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales group's share of budget volume."""
    return Books.open(spark, folder).budget_mix()


def sales_group_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales group codes and descriptions in use, for joining budget files to outlets."""
    return budget.get_sales_group_codes(Inputs(spark, folder).outlets)


def budget_vs_actual_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual and budget volume by sales group, per period and year to date."""
    books = Books.open(spark, folder)
    cells = mix.build_hierarchy_cells(
        books.inputs.records, books.inputs.outlets, books.costs()
    )
    return budget.compare_budget_to_actual(books.budget_mix(), cells)
