"""Subtotals of the profit-and-loss (P&L) statement, from gross revenue to operating profit.

Billing lines and adjustment rows use the same expressions, and missing input columns default to 0.
Discounts and costs are positive, except for delivery and warehouse costs, which are negative.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marginflow import rules
from marginflow.operators.columns import derive_columns
from marginflow.plans.pricing.conditions import INVOICE_DISCOUNTS

# Maps each uploaded discount type to its target measure.
MEASURE_BY_DISCOUNT_TYPE = {
    **{name: f"dfr_{name}" for name in rules.DISCOUNT_TYPES},
    "delivery_penalty": "dfr_del_pen_disc",
}

ON_INVOICE_MEASURES = (*INVOICE_DISCOUNTS, "promo_disc_oninv")
OFF_INVOICE_MEASURES = (
    *MEASURE_BY_DISCOUNT_TYPE.values(),
    "dfr_ctm",
    "dfr_sales_curve",
)
REVENUE_INPUTS = (
    "net_share",
    "excise_from_copa",
    "base_price_adj",
    "revenue_adj",
    "ipp_discount",
    *ON_INVOICE_MEASURES,
    *OFF_INVOICE_MEASURES,
    "dfr_from_rms",
    "ipp_equip_rental",
    "ipp_freight_charge",
    "other_rev",
)
REVENUE_EXPRS = {
    "base_price_excl_excise": "net_share - base_price_adj",
    "base_price": "base_price_excl_excise + excise_from_copa + revenue_adj",
    "base_price_adj_w_ipp": "base_price_adj + ipp_discount",
    "gross_revenue": "net_share + excise_from_copa + revenue_adj + ipp_discount",
    "gross_wholesale_price": f"gross_revenue * {rules.VAT_FACTOR}",
    "total_disc_oninv": " + ".join(ON_INVOICE_MEASURES),
    "total_disc_offinv": " + ".join(OFF_INVOICE_MEASURES) + " - dfr_from_rms",
    "total_discounts": "total_disc_oninv + total_disc_offinv",
    "nsr_after_curve": "gross_revenue - total_discounts",
    "nsr_before_curve": "nsr_after_curve + dfr_sales_curve",
    "other_rev_cust": "ipp_equip_rental + ipp_freight_charge",
    "other_rev_non_cust": "other_rev - other_rev_cust",
    "revenue_after_curve": "nsr_after_curve + other_rev",
    "revenue_before_curve": "revenue_after_curve - dfr_sales_curve",
}
# Waterfall steps in order from base price to net sales revenue, followed by the two surcharges.
GROSS_TO_NET = (
    "base_price_excl_excise",
    "excise_from_copa",
    "revenue_adj",
    "base_price",
    "base_price_adj",
    "ipp_discount",
    "base_price_adj_w_ipp",
    "gross_revenue",
    "gross_wholesale_price",
    *ON_INVOICE_MEASURES,
    "total_disc_oninv",
    *MEASURE_BY_DISCOUNT_TYPE.values(),
    "dfr_from_rms",
    "dfr_ctm",
    "dfr_sales_curve",
    "dfr_memos",
    "total_disc_offinv",
    "total_discounts",
    "nsr_after_curve",
    "ipp_equip_rental",
    "ipp_freight_charge",
)

COST_OF_GOODS = (
    "cogs_concentrate",
    "commodities_std_cost",
    "excise_tax_std",
    "conversion_std_cost",
    "cogs_under_over",
    "haulage_total",
)
OVERHEADS = ("tme", "selling_expenses", "cold_drink_operations", "support_services")
MARGIN_INPUTS = (
    *COST_OF_GOODS,
    "delivery_total",
    "warehouse_total",
    "tme_curve",
    *OVERHEADS,
)
MARGIN_EXPRS = {
    "total_cogs": " + ".join(COST_OF_GOODS),
    "fdm_after_curve": "revenue_after_curve - total_cogs + delivery_total + warehouse_total",
    "fdm_before_curve": "revenue_before_curve - total_cogs + delivery_total + warehouse_total",
    "tme_incl_curve": "tme + tme_curve",
    "operating_profit": " - ".join(["fdm_after_curve", *OVERHEADS]),
}


def build_zero_fill_exprs(df: DataFrame, measures: Iterable[str]) -> dict[str, str]:
    """Build expressions that default any measure columns missing from `df` to 0."""
    existing_columns = set(df.columns)
    return {name: "0D" for name in measures if name not in existing_columns}


def with_revenue(df: DataFrame) -> DataFrame:
    """Add the subtotals from base price to revenue."""
    return derive_columns(
        df, **build_zero_fill_exprs(df, REVENUE_INPUTS), **REVENUE_EXPRS
    )


def with_margins(df: DataFrame) -> DataFrame:
    """Add COGS, fully delivered margin and operating profit. Requires the revenue columns."""
    return derive_columns(
        df, **build_zero_fill_exprs(df, MARGIN_INPUTS), **MARGIN_EXPRS
    )
