"""Allocation of ledger equipment costs to customers and sales groups by machine count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import apply_tolerance, money_total, ratio
from marginflow.operators.columns import (
    derive_columns,
    select_by_name,
    union_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.joins import lookup_small
from marginflow.plans.ledger.mappings import with_mapping

PERIOD_TYPE_KEY = ("fisc_per", "object_type_group")
ALLOCATION_KEY = ("fisc_per", "customer", "object_type_group", "status_group_1")


def _is_known_type() -> Column:
    return F.col("object_type_group").isin(rules.VENDING, rules.NON_VENDING)


def piece_counts(equipment: DataFrame) -> DataFrame:
    """Count distinct machines per period, type, status, outlet and cost center."""
    group_keys = [*PERIOD_TYPE_KEY, "status_group_1", "ship_to", "cost_center"]
    return aggregate_by(
        equipment, group_keys, equipment_count="count(DISTINCT equipment)"
    )


def build_cost_pools(balances: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sum equipment cost per period, cost center and profit center.

    The equipment type comes from the cost center, or from the profit center if there is none.
    """
    group_keys = ["fisc_per", "cost_center", "profit_center"]
    pools = aggregate_by(
        balances.filter("cdo = 'yes'"), group_keys, cdo_cost=money_total("balance")
    )
    pools = with_mapping(pools, sheets, "cost_center", "cdo_class")
    pools = with_mapping(pools, sheets, "profit_center", "unit")
    equipment_type = (
        F.when(F.col("cost_center").isNotNull(), F.col("cdo_class"))
        .when(F.col("unit") == rules.VENDING_UNIT, rules.VENDING)
        .otherwise(rules.NON_VENDING)
    )
    return pools.select(
        *group_keys, equipment_type.alias("object_type_group"), "cdo_cost"
    )


def compute_unit_rates(pools: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute cost per machine for each period and type, counting machines of every status."""
    combined = union_by_name(pools, counts).filter(_is_known_type())
    totals = aggregate_by(
        combined, PERIOD_TYPE_KEY, **sums("cdo_cost", "equipment_count")
    )
    return derive_columns(totals, unit_rate=ratio("cdo_cost", "equipment_count"))


def allocate_equipment_costs(
    counts: DataFrame, rates: DataFrame, budget_shares: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Allocate machine counts and costs per period, allocation target, type and status.

    Placed machines are allocated to their outlet, idle vending machines to a pseudo-customer, and
    idle coolers to their cost center's sales group. Idle coolers with no sales group, or a shared
    one, are split across all sales groups in proportion to `budget_shares`.
    """
    status = F.col("status_group_1")
    sales_group = F.col("sales_grp")
    eligible = counts.filter(
        _is_known_type() & status.isin(rules.IN_TRADE, rules.NOT_IN_TRADE)
    )
    eligible = with_mapping(
        eligible, sheets, "cost_center", "sales_grp", "sales_grp_desc"
    )

    is_placed = status == rules.IN_TRADE
    is_vending = F.col("object_type_group") == rules.VENDING
    has_target = (
        is_placed
        | is_vending
        | (sales_group.isNotNull() & (sales_group != rules.NOT_ASSIGNED))
    )
    target = (
        F.when(is_placed, F.col("ship_to"))
        .when(is_vending, rules.IDLE_VENDING_CUSTOMER)
        .otherwise(sales_group)
    )
    direct = eligible.filter(has_target).withColumn("customer", target)

    is_shared = sales_group.isNull() | F.col("sales_grp_desc").isin(
        *rules.SHARED_SALES_GROUPS
    )
    pooled = aggregate_by(
        eligible.filter(~has_target & is_shared),
        [*PERIOD_TYPE_KEY, "status_group_1"],
        **sums("equipment_count"),
    )
    prorated = derive_columns(
        pooled.join(budget_shares, "fisc_per"),
        customer="sales_grp",
        equipment_count="equipment_count * budget_share",
    )

    allocated = aggregate_by(
        union_by_name(direct, prorated), ALLOCATION_KEY, **sums("equipment_count")
    )
    with_rates = lookup_small(
        allocated, select_by_name(rates, *PERIOD_TYPE_KEY, "unit_rate"), PERIOD_TYPE_KEY
    )
    return with_rates.selectExpr(
        *ALLOCATION_KEY, "equipment_count", "equipment_count * unit_rate AS cdo_cost"
    )


def aggregate_cost_by_customer(allocation: DataFrame) -> DataFrame:
    """Allocated cost as the measure `cold_drink_operations`, per period and bearer."""
    return aggregate_by(
        allocation, ["fisc_per", "customer"], cold_drink_operations="sum(cdo_cost)"
    )


def reconcile_allocation(
    allocation: DataFrame, pools: DataFrame, counts: DataFrame
) -> DataFrame:
    """Reconcile allocated costs and counts against the ledger and equipment list per period.

    Scrapped machines and those of unknown type are not allocated, so they appear as differences.
    """
    combined = union_by_name(
        allocation.selectExpr(
            "fisc_per", "cdo_cost AS cost", "equipment_count AS pieces"
        ),
        pools.selectExpr("fisc_per", "cdo_cost AS booked"),
        counts.selectExpr("fisc_per", "equipment_count AS listed"),
    )
    period_totals = aggregate_by(
        combined,
        ["fisc_per"],
        total_cost="sum(cost)",
        total_equipment="sum(pieces)",
        gl_balance="sum(booked)",
        listed_equipment="sum(listed)",
    )
    return derive_columns(
        period_totals.dropna(subset=["total_equipment", "gl_balance"]),
        cost_diff=apply_tolerance(F.col("gl_balance") - F.col("total_cost"), 0.5),
        count_diff=apply_tolerance(
            F.col("listed_equipment") - F.col("total_equipment"), 0.5
        ),
    )
