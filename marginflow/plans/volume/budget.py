"""Budget volume mix and budget-to-actual comparison per sales group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import quantity_total, ratio
from marginflow.functions.periods import year_to_date_window
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    union_by_name,
    aggregate_by,
    sums,
)
from marginflow.sources.inputs import feed


def get_sales_group_codes(outlets: DataFrame) -> DataFrame:
    """Return the customer master's sales group code and description pairs, with outlet counts."""
    assigned_outlets = outlets.dropna(subset="sales_grp")
    return aggregate_by(
        assigned_outlets, ["sales_grp", "sales_grp_desc"], outlets="count(*)"
    )


def budget_mix(feeds: DataFrame, outlets: DataFrame) -> DataFrame:
    """Compute each sales group's budget share within its period, trade group and business type.

    Budget files identify sales groups by description. The code is looked up in the customer master,
    falling back to the description. The window functions run on one pre-aggregated row per group.
    """
    key = ["fisc_per", "bus_type_ext", "trade_grp", "sales_grp_desc"]
    group_totals = aggregate_by(
        feed(feeds, "budget"), key, marketing_vol_uc=quantity_total("mgsv_ucs")
    )
    codes = aggregate_by(
        get_sales_group_codes(outlets), ["sales_grp_desc"], code="min(sales_grp)"
    )

    def compute_share(*partition_cols: str) -> Column:
        partition_total = F.sum("marketing_vol_uc").over(
            Window.partitionBy("fisc_per", *partition_cols)
        )
        return ratio("marketing_vol_uc", partition_total)

    return group_totals.join(codes, "sales_grp_desc", "left").select(
        *key,
        F.coalesce("code", "sales_grp_desc").alias("sales_grp"),
        "marketing_vol_uc",
        compute_share().alias("mix_total_mktg_uc"),
        compute_share("trade_grp").alias("mix_tradegrp_mktg_uc"),
        compute_share("bus_type_ext").alias("mix_gtmt_mktg_uc"),
    )


def compute_budget_shares(budget: DataFrame) -> DataFrame:
    """Aggregate the output of `budget_mix` to one `budget_share` per period and sales group code."""
    non_null_shares = budget.dropna(subset="mix_total_mktg_uc")
    return aggregate_by(
        non_null_shares,
        ["fisc_per", "sales_grp"],
        budget_share="sum(mix_total_mktg_uc)",
    )


def compare_budget_to_actual(
    budget: DataFrame, hierarchy_cells: DataFrame
) -> DataFrame:
    """Compare budget and actual unit cases per period and sales group, with year-to-date totals."""
    key = ["fisc_per", "sales_grp"]
    combined = union_by_name(
        budget.selectExpr(*key, "marketing_vol_uc AS budget_uc"),
        hierarchy_cells.selectExpr(*key, "marketing AS actual_uc"),
    )
    measures = ("budget_uc", "actual_uc")
    return derive_columns(
        derive_columns(
            aggregate_by(combined, key, **sums(*measures)), **as_doubles(*measures)
        ),
        attainment=ratio("actual_uc", "budget_uc"),
        **{
            f"{measure}_ytd": F.sum(measure).over(year_to_date_window("sales_grp"))
            for measure in measures
        },
    )
