"""Actual volume mix. A cell is one row at the (period, customer, material) grain.

Marketing volume includes all cases; financial volume excludes free goods. Records are aggregated
to cells first. Totals across customers are aggregated separately and joined back, because a window
partitioned by period or sales group would send all of that group's cells to a single task.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import exact_product, quantity_total, ratio, total
from marginflow.functions.periods import fiscal_year, year_to_date_window
from marginflow.functions.records import (
    is_domestic_drink,
    is_external_customer,
    is_finished_good,
    is_free_goods,
)
from marginflow.operators.columns import derive_columns, aggregate_by, sums
from marginflow.operators.joins import lookup, lookup_small
from marginflow.operators.placement import TASK_COL, Placement, keys_with_task
from marginflow.plans.costing.standard import MATERIAL_PERIOD_KEYS, unit_case_factors
from marginflow.sources.scratch import stage

CELL_KEY = ("fisc_per", "customer", "material")

# Marketing volume share columns for the period and for each sales hierarchy level.
PERIOD_MIX = "mix_total_mktg_uc"
LEVEL_MIXES = {
    "sales_grp": "mix_salesgrp_mktg_uc",
    "trade_grp": "mix_tradegrp_mktg_uc",
    "bus_type_ext": "mix_gtmt_mktg_uc",
}

# Hierarchy table totals: output column -> (volume column, grouping columns within a period).
HIERARCHY_TOTALS = {
    "total_fin_uc": ("financial", ()),
    "salesgrp_fin_uc": ("financial", ("sales_grp",)),
    "total_mktg_uc": ("marketing", ()),
    "salesgrp_mktg_uc": ("marketing", ("sales_grp",)),
    "tradegrp_mktg_uc": ("marketing", ("trade_grp",)),
    "gtmt_mktg_uc": ("marketing", ("bus_type_ext",)),
}


def cell_totals(records: DataFrame) -> DataFrame:
    """Pre-aggregate records by cell and sale type. The result is valid input for every mix."""
    keys = [*CELL_KEY, "material_type", "sales_doc_type"]
    return aggregate_by(records, keys, records="count(*)", **sums("physical_case_qty"))


def _aggregate_unit_cases(
    records: DataFrame, keys: Sequence[str], costs: DataFrame
) -> DataFrame:
    """Sum exact `financial` and `marketing` unit cases per key; null if there is no cost version."""
    keys = keys_with_task(records, keys)
    physical_cases = aggregate_by(
        records,
        keys,
        financial=total("physical_case_qty", where=~is_free_goods()),
        marketing=total("physical_case_qty"),
    )
    return lookup_small(
        physical_cases, unit_case_factors(costs), MATERIAL_PERIOD_KEYS
    ).select(
        *keys,
        exact_product("financial", "uc_factor").alias("financial"),
        exact_product("marketing", "uc_factor").alias("marketing"),
    )


def compute_customer_material_mix(
    records: DataFrame, costs: DataFrame, placement: Placement | None = None
) -> DataFrame:
    """Compute each cell's share of finished-goods volume by period, customer and material.

    With a `placement`, the cells are shuffled only once and the output is clustered by period.
    """
    sales = records.filter(
        is_finished_good() & is_domestic_drink() & is_external_customer()
    )
    # Totals have one row per costed material and period, so the cost table bounds their size.
    period_window = Window.partitionBy("fisc_per")
    totals = (
        _aggregate_unit_cases(sales, MATERIAL_PERIOD_KEYS, costs)
        .dropna(subset="marketing")
        .select(
            *MATERIAL_PERIOD_KEYS,
            F.col("financial").alias("material_financial"),
            F.col("marketing").alias("material_marketing"),
            F.sum("financial").over(period_window).alias("period_financial"),
            F.sum("marketing").over(period_window).alias("period_marketing"),
        )
    )
    # Skew is bounded: a customer has at most one cell per material in a period.
    if placement:
        sales = replace(placement, keys=("customer",)).place(sales)
    customer_window = Window.partitionBy(
        *keys_with_task(sales, ["customer", "fisc_per"])
    )
    cells = derive_columns(
        _aggregate_unit_cases(sales, CELL_KEY, costs),
        customer_financial=F.sum("financial").over(customer_window),
        customer_marketing=F.sum("marketing").over(customer_window),
    )
    return lookup_small(cells, totals, MATERIAL_PERIOD_KEYS, bounded_by=costs).select(
        *CELL_KEY,
        F.col("financial").cast("double").alias("financial_vol_uc"),
        ratio("financial", "period_financial").alias("mix_total_uc"),
        ratio("financial", "customer_financial").alias("mix_cust_total_uc"),
        ratio("financial", "material_financial").alias("mix_mat_total_uc"),
        F.col("marketing").cast("double").alias("marketing_vol_uc"),
        ratio("marketing", "period_marketing").alias("mix_total_mktg_uc"),
        ratio("marketing", "customer_marketing").alias("mix_cust_total_marketing_uc"),
        ratio("marketing", "material_marketing").alias("mix_mat_total_marketing_uc"),
    )


def build_hierarchy_cells(
    records: DataFrame,
    outlets: DataFrame,
    costs: DataFrame,
    placement: Placement | None = None,
) -> DataFrame:
    """Return unit cases and the customer's sales hierarchy for cells that have a cost version."""
    sales = records.filter(is_domestic_drink() & is_external_customer())
    sales = lookup(
        sales, outlets.select("customer", *rules.SALES_HIERARCHY), ["customer"]
    )
    if placement:
        sales = placement.place(sales)
    cells = _aggregate_unit_cases(sales, [*CELL_KEY, *rules.SALES_HIERARCHY], costs)
    return cells.dropna(subset="marketing").drop(TASK_COL)


def compute_sales_hierarchy_mix(
    records: DataFrame,
    outlets: DataFrame,
    costs: DataFrame,
    placement: Placement | None = None,
) -> DataFrame:
    """Compute each costed cell's share of its period, sales group, trade group and business type.

    Each `mix_<total>` column is returned alongside its denominator, `<total>`. With a `placement`,
    the output is clustered by period.
    """
    cells = stage(build_hierarchy_cells(records, outlets, costs, placement), "cells")
    group_keys = ["fisc_per", *rules.SALES_HIERARCHY]
    groups = aggregate_by(
        cells, group_keys, financial="sum(financial)", marketing="sum(marketing)"
    )
    totals = groups.select(
        *group_keys,
        *(
            F.sum(volume)
            .over(Window.partitionBy("fisc_per", *keys))
            .cast("double")
            .alias(name)
            for name, (volume, keys) in HIERARCHY_TOTALS.items()
        ),
    )
    df = lookup_small(
        cells, stage(totals, "group-totals"), group_keys, nulls_match=True
    )
    shares = {
        f"mix_{name}": ratio(volume, name)
        for name, (volume, _) in HIERARCHY_TOTALS.items()
    }
    df = derive_columns(
        df,
        financial_vol_uc="double(financial)",
        marketing_vol_uc="double(marketing)",
        **shares,
    )
    return df.drop("financial", "marketing")


def compute_running_volume(records: DataFrame, materials: DataFrame) -> DataFrame:
    """Compute period, year-to-date and all-time cumulative cases for each finished drink."""
    drinks = materials.filter(is_finished_good() & is_domestic_drink())
    volumes = aggregate_by(
        records, MATERIAL_PERIOD_KEYS, period_vol_pc=quantity_total("physical_case_qty")
    )
    cumulative_window = Window.partitionBy("material").orderBy("fisc_per")
    return derive_columns(
        lookup_small(
            volumes, drinks.select("material", "major_brand"), ["material"], "inner"
        ),
        cumulative_vol_pc=F.sum("period_vol_pc").over(cumulative_window),
        ytd_vol_pc=F.sum("period_vol_pc").over(year_to_date_window("material")),
    )


def compute_brand_mix_ytd(
    records: DataFrame, materials: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute each drink's year-to-date volume and brand share at the period's unit case factors.

    `records` must include all periods since the start of the fiscal year.
    """
    df = compute_running_volume(records, materials)
    df = lookup_small(df, unit_case_factors(costs), MATERIAL_PERIOD_KEYS)
    volume = exact_product("ytd_vol_pc", "uc_factor")
    brand_volume = F.sum(volume).over(Window.partitionBy("fisc_per", "major_brand"))
    return df.select(
        "fisc_per",
        "material",
        fiscal_year().alias("fisc_year"),
        "major_brand",
        volume.cast("double").alias("mktg_vol_uc_ytd"),
        brand_volume.cast("double").alias("total_brand_qty_uc_ytd"),
        ratio(volume, brand_volume).alias("mix_brand_uc_ytd"),
    )
