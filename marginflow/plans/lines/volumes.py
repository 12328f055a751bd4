"""Build billing lines and compute their volumes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import ratio, total
from marginflow.functions.records import is_free_goods
from marginflow.operators.columns import derive_columns, select_by_name, aggregate_by
from marginflow.operators.placement import Placement, keys_with_task
from marginflow.operators.skew import HotGroups, with_group_totals
from marginflow.plans.costing.standard import with_material_rates
from marginflow.plans.volume.mix import CELL_KEY

# Grouping key for aggregating records into billing lines.
LINE_ATTRIBUTES = (
    "fisc_per",
    "posting_date",
    "customer",
    "ship_to",
    "material",
    "material_type",
    "plant",
    "profit_center",
    "ref_docnum",
    "sales_docnum",
    "sales_itemnum",
    "sales_doc_type",
)
VOLUME_KINDS = ("mktg", "free_goods", "financial")
VOLUMES = tuple(
    f"{kind}_vol_{unit}" for unit in ("pc", "fpc", "uc") for kind in VOLUME_KINDS
)

# Maps each line amount to the record column it is summed from.
BILLED_AMOUNTS = {
    "net_share": "net_share",
    "excise_from_copa": "reserve_92",
    "promo_disc_oninv": "trade_promo",
    "ipp_equip_rental": "other_surcharge",
    "ipp_freight_charge": "fuel_surcharge",
    "cogs_conctr_licensed": "cogs_conctr_licensed",
    "cogs_conctr_other": "cogs_conctr_other",
}


def filter_line_records(records: DataFrame) -> DataFrame:
    """Filter to billing line records, excluding empties, exports and unidentified goods."""
    is_export = F.col("material").isin(*rules.EXPORT_MATERIALS)
    return records.filter((F.col("material_type") != rules.EMPTIES) & ~is_export)


def sum_marketing_cases() -> Column:
    """Sum physical cases, excluding gas, which is billed but has no volume."""
    return total(
        "physical_case_qty", where=~F.col("material").isin(*rules.GAS_MATERIALS)
    )


def build_billing_lines(records: DataFrame) -> DataFrame:
    """Aggregate cases and billed amounts per line, using the lowest `record_id` as `line_id`."""
    amount_exprs = {
        name: f"double(coalesce(sum({source_col}), 0))"
        for name, source_col in BILLED_AMOUNTS.items()
    }
    return aggregate_by(
        filter_line_records(records),
        keys_with_task(records, LINE_ATTRIBUTES),
        line_id="min(record_id)",
        mktg_vol_pc=sum_marketing_cases(),
        **amount_exprs,
    )


def billed_cells(records: DataFrame) -> DataFrame:
    """Return the distinct cells (customer, material, period) that have billing lines.

    Customer-level data is joined to these keys first, then to the lines along with the other
    cell-level amounts. This avoids shuffling the lines by customer.
    """
    return select_by_name(filter_line_records(records), *CELL_KEY).distinct()


def hot_cells(cell_totals: DataFrame) -> HotGroups:
    """Find the skewed (customer, material, period) keys whose lines need more than one task."""
    keys = ["customer", "material", "fisc_per"]
    return HotGroups.of_sizes(filter_line_records(cell_totals), keys, F.sum("records"))


def cell_placement(cell_totals: DataFrame) -> Placement:
    """Build a partitioning in which each task holds whole cells from a single period."""
    return Placement.of_sizes(
        filter_line_records(cell_totals), ["customer", "material"], F.sum("records")
    )


def with_volumes(
    lines: DataFrame,
    costs: DataFrame,
    hot_groups: HotGroups,
    cell_tables: Sequence[DataFrame] = (),
    base_lines: DataFrame | None = None,
    by_period: bool = False,
) -> DataFrame:
    """Add the nine volume measures and `line_vol_mix`, the line's share of its cell's volume.

    If a cell's volume nets to zero, its lines get equal shares so that no allocated amount is
    lost. `cell_tables` are joined in the shuffle that is already needed to compute the shares.
    Pass the pre-join lines as `base_lines` to avoid recomputing upstream joins for skewed cells.
    `by_period` rebalances the lines by period for writing, while they still have few columns.
    """
    total_exprs = {"cell_cases": F.sum("mktg_vol_pc"), "cell_lines": F.count("*")}
    df = with_group_totals(
        lines, hot_groups, "line_id", total_exprs, cell_tables, base_lines
    )
    if by_period:
        df = df.hint("rebalance", "fisc_per")
    factor_columns = ("conv_full_case", "conv_to_unit_case")
    # Conversion factors are constant within a cell, so they cancel out unless one is zero.
    has_unit_cases = F.expr("conv_full_case * conv_to_unit_case <> 0")
    volume_share = F.when(has_unit_cases, ratio("mktg_vol_pc", "cell_cases"))
    return derive_columns(
        with_material_rates(df, costs, *factor_columns),
        line_vol_mix=F.coalesce(volume_share, 1 / F.col("cell_lines")),
        free_goods_vol_pc=F.when(is_free_goods(), F.col("mktg_vol_pc")).otherwise(0),
        financial_vol_pc="mktg_vol_pc - free_goods_vol_pc",
        **{
            f"{kind}_vol_fpc": f"{kind}_vol_pc * conv_full_case"
            for kind in VOLUME_KINDS
        },
        **{
            f"{kind}_vol_uc": f"{kind}_vol_fpc * conv_to_unit_case"
            for kind in VOLUME_KINDS
        },
    ).drop(*total_exprs, *factor_columns)


def build_line_share_exprs(*amount_columns: str) -> dict[str, str]:
    """Build expressions that prorate cell-level amounts by line share, treating nulls as 0."""
    return {name: f"coalesce(line_vol_mix * {name}, 0D)" for name in amount_columns}
