"""Aggregate billed price conditions: on-invoice discounts, rebates and memos.

`item_amounts` sums all condition types per billing item with a single join and aggregation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import money_total, total
from marginflow.operators.columns import derive_columns, aggregate_by
from marginflow.operators.placement import keys_with_task
from marginflow.operators.skew import join_parents

BILLING_ITEM_KEY = ("bill_docnum", "bill_itemnum")
INVOICE_GROUP_KEY = (
    "fisc_per",
    "customer",
    "bill_docnum",
    "sales_docnum",
    "sales_itemnum",
    "plant",
    "material",
    "profit_center",
)
INVOICE_DISCOUNTS = ("fixed_disc_oninv", "variable_disc_oninv", "pickup_disc_oninv")
INVOICE_AMOUNTS = ("base_price_adj", *INVOICE_DISCOUNTS)
REBATE_AMOUNTS = ("var_disc_rms", "dmi_rms", "rms_total")
MEMO_AMOUNTS = (*rules.MEMO_MATERIALS, "total_memo")

# Condition types for each amount column. All on-invoice types except one include tax.
TAXED_TYPES = {
    "base_price_adj": (rules.BASE_PRICE_CONDITION,),
    "fixed_disc_oninv": rules.FIXED_DISCOUNT_CONDITIONS,
    "variable_disc_oninv": (rules.VARIABLE_DISCOUNT_CONDITION,),
    "pickup_disc_oninv": (rules.PICKUP_DISCOUNT_CONDITION,),
}
INVOICE_TYPES = TAXED_TYPES | {
    "untaxed_disc": (rules.UNTAXED_FIXED_DISCOUNT_CONDITION,)
}
REBATE_TYPES = {
    "var_disc_rms": rules.VARIABLE_REBATE_CONDITIONS,
    "dmi_rms": rules.INCENTIVE_REBATE_CONDITIONS,
}
MEMO_TYPES = {"memo": (rules.MEMO_CONDITION,)}
ALL_TYPES = INVOICE_TYPES | REBATE_TYPES | MEMO_TYPES


def _is_condition_type(*condition_types: str) -> Column:
    return F.col("condition_type").isin(*condition_types)


def is_item_level_period() -> Column:
    """Check whether the period's conditions are at sales item rather than document grain."""
    return F.col("fisc_per") >= rules.ITEM_LEVEL_CONDITIONS_FROM


def item_amounts(
    items: DataFrame,
    conditions: DataFrame,
    types: Mapping[str, tuple[str, ...]] = ALL_TYPES,
) -> DataFrame:
    """Sum condition values by posted item and the condition's material and profit center.

    An amount is null if the item has no matching condition. The join and aggregation share one
    shuffle, unless a skewed item's conditions must be split across tasks.
    """
    matching_conditions = conditions.filter(
        _is_condition_type(*(code for codes in types.values() for code in codes))
    )
    value = F.zeroifnull("condition_val")
    aggregates = {
        name: F.sum(F.when(_is_condition_type(*codes), value))
        for name, codes in types.items()
    }
    posted_items = items.filter(
        F.col("posting_status") == rules.POSTED_STATUS
    ).selectExpr(
        *BILLING_ITEM_KEY,
        "fisc_per",
        "customer",
        "sales_docnum",
        "sales_itemnum",
        "plant",
        "material AS item_material",
        "reversed IS NULL AND canceled IS NULL AS is_live",
    )
    keys = [*posted_items.columns, "material", "profit_center"]
    return aggregate_by(
        join_parents(matching_conditions, posted_items, BILLING_ITEM_KEY),
        keys,
        **aggregates,
    )


def _filter_any_not_null(
    amounts: DataFrame, types: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    return amounts.filter(" OR ".join(f"{name} IS NOT NULL" for name in types))


def invoice_totals(amounts: DataFrame) -> DataFrame:
    """Sum base price adjustments and on-invoice discounts for active documents, net of tax."""
    df = _filter_any_not_null(amounts, INVOICE_TYPES).filter("is_live")
    df = df.withColumn(
        "sales_itemnum", F.when(is_item_level_period(), F.col("sales_itemnum"))
    )
    net_amounts = {
        name: total(name).cast("double") / rules.VAT_FACTOR for name in TAXED_TYPES
    }
    net_amounts["fixed_disc_oninv"] += total("untaxed_disc").cast("double")
    return aggregate_by(df, keys_with_task(df, INVOICE_GROUP_KEY), **net_amounts)


def rebates(amounts: DataFrame) -> DataFrame:
    """Sum rebates (variable discounts, marketing incentives) per billing document and material."""
    totals = aggregate_by(
        _filter_any_not_null(amounts, REBATE_TYPES),
        ["bill_docnum", F.col("item_material").alias("material")],
        **{name: money_total(name) for name in REBATE_TYPES},
    )
    return derive_columns(totals, rms_total="var_disc_rms + dmi_rms")


def aggregate_billed_memos(amounts: DataFrame) -> DataFrame:
    """Sum credit and debit memos per period and customer. Pre-cutover memos come from uploads."""
    aggregates = {
        name: money_total("memo", where=F.col("material") == material)
        for name, material in rules.MEMO_MATERIALS.items()
    }
    memos = _filter_any_not_null(amounts, MEMO_TYPES).filter(
        F.col("fisc_per") >= rules.BILLED_MEMOS_FROM
    )
    return derive_columns(
        aggregate_by(memos, ["fisc_per", "customer"], **aggregates),
        total_memo=" + ".join(aggregates),
    )
