"""Long-format P&L table with one row per fact row and statement item."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marginflow import rules
from marginflow.functions.text import sql_literal
from marginflow.operators.columns import derive_columns, select_by_name, aggregate_by
from marginflow.operators.joins import lookup_small
from marginflow.plans.lines.fact import FACT_KEY, FACT_MEASURES, STATEMENT_MEASURES
from marginflow.plans.lines.volumes import VOLUMES

SCENARIO = "Actuals"
EQUIPMENT_ITEM = "cold_drink_operations"
GROSS_REVENUE_ITEMS = (
    "base_price_excl_excise",
    "excise_from_copa",
    "base_price",
    "ipp_discount",
    "base_price_adj_w_ipp",
    "gross_revenue",
    "gross_wholesale_price",
)
COMPONENT_BY_ITEM = {
    **dict.fromkeys(VOLUMES, "Volume"),
    **dict.fromkeys(GROSS_REVENUE_ITEMS, "Gross Revenue"),
    EQUIPMENT_ITEM: rules.EQUIPMENT_TAG,
}
# Equipment cost is excluded from all item lists because a separate job writes it.
FACT_ITEMS = tuple(name for name in FACT_MEASURES if name != EQUIPMENT_ITEM)
# These measures are either derivable from other items or are not amounts.
_EXCLUDED_ITEMS = ("fdm_after_curve", "fdm_before_curve", "net_share", "line_vol_mix")
ALL_ITEMS = tuple(name for name in FACT_ITEMS if name not in _EXCLUDED_ITEMS)
DEFAULT_ITEMS = tuple(name for name in STATEMENT_MEASURES if name in ALL_ITEMS)
VALUE_COLUMNS = (
    "profit_loss_item",
    "scenario",
    "profit_loss_component",
    "volume",
    "amount_lc",
    "currency_lc",
    "amount_gc",
    "currency_gc",
)


def unpivot_fact(
    fact: DataFrame, rates: DataFrame, items: Sequence[str] = DEFAULT_ITEMS
) -> DataFrame:
    """Unpivot the selected measures, with volumes unchanged and amounts in both currencies."""
    rates = derive_columns(rates, exchange_rate="double(exchange_rate)")
    item_exprs = map(_build_item_exprs, items)
    stack_args = ", ".join(
        exprs.get(name, "NULL") for exprs in item_exprs for name in VALUE_COLUMNS
    )
    return lookup_small(fact, rates, ["fisc_per"]).selectExpr(
        *FACT_KEY, f"stack({len(items)}, {stack_args}) AS ({', '.join(VALUE_COLUMNS)})"
    )


def _build_item_exprs(item: str) -> dict[str, str]:
    """Build SQL for an item's non-null columns, classifying the item once rather than per row."""
    labels = {"profit_loss_item": item, "scenario": SCENARIO}
    if item in COMPONENT_BY_ITEM:
        labels["profit_loss_component"] = COMPONENT_BY_ITEM[item]
    if item in VOLUMES:
        measures = {"volume": item}
    else:
        labels |= {
            "currency_lc": rules.LOCAL_CURRENCY,
            "currency_gc": rules.GROUP_CURRENCY,
        }
        measures = {"amount_lc": item, "amount_gc": f"{item} * exchange_rate"}
    return {name: sql_literal(label) for name, label in labels.items()} | measures


def build_equipment_rows(cost_per_customer: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert allocated equipment cost per period and customer to long-format P&L rows."""
    df = lookup_small(cost_per_customer, rates, ["fisc_per"])
    df = derive_columns(
        df, source="'cdo'", volume="0D", **_build_item_exprs(EQUIPMENT_ITEM)
    )
    return select_by_name(df, "source", "fisc_per", "customer", *VALUE_COLUMNS)


def aggregate_item_totals(long_table: DataFrame) -> DataFrame:
    """Return row counts and sums per period and item. Measures that do not apply sum to null."""
    keys = ["fisc_per", "profit_loss_item", "profit_loss_component"]
    aggregates = {name: f"sum({name})" for name in ("volume", "amount_lc", "amount_gc")}
    return aggregate_by(long_table, keys, row_count="count(*)", **aggregates)
