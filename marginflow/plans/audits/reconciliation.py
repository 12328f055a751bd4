"""Reconcile allocations to source totals. Amounts with no matching volume show as differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import apply_tolerance, money_total
from marginflow.functions.text import sql_literal
from marginflow.operators.columns import (
    derive_columns,
    union_by_name,
    aggregate_by,
    sums,
    unpivot,
)
from marginflow.operators.joins import lookup_small
from marginflow.plans.costing.variances import VARIANCE_TOTALS
from marginflow.plans.volume.mix import CELL_KEY

# Maps each cost pool to its allocated line measure, using the pool's sign convention.
ALLOCATED_EXPR_BY_POOL = {
    "haulage": "haulage_total",
    "delivery": "-delivery_total",
    "warehouse": "-warehouse_total",
    "selling": "selling_expenses",
    "support": "support_services",
}
# Maps each ledger P&L line to its fact measures and their signs in the ledger.
FACT_MEASURES_BY_LINE = {
    "Gross Revenues": {"gross_revenue": -1, "other_rev": -1},
    "Revenue Deductions": {"total_discounts": 1},
    rules.COGS_LINE: {"total_cogs": 1},
    rules.TRANSPORT_LINE: {"delivery_total": -1},
    rules.WAREHOUSE_LINE: {"warehouse_total": -1},
    rules.MARKETING_LINE: {"tme": 1},
    rules.COMMERCIAL_LINE: {"selling_expenses": 1, "cold_drink_operations": 1},
}
RECONCILED_MEASURES = tuple(
    name for signs in FACT_MEASURES_BY_LINE.values() for name in signs
)


def with_difference(
    df: DataFrame, expected: str, tolerance: float, found: str = "allocated"
) -> DataFrame:
    """Add `difference` and `balanced` columns, treating differences below the tolerance as zero."""
    difference = apply_tolerance(F.col(expected) - F.col(found), tolerance)
    return derive_columns(df, difference=difference, balanced="difference = 0")


def reconcile_pools_to_lines(pools: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each cost pool to the amount allocated to billing lines, per period.

    `pools` has any number of rows per period, with amounts in columns named `<pool>_pool`. Periods
    with neither ledger balances nor billing lines are excluded.
    """
    period_totals = aggregate_by(
        union_by_name(pools, lines),
        ["fisc_per"],
        reported="count(delivery_pool) + count(line_id) > 0",
        **{
            f"{pool}_pool": money_total(f"{pool}_pool")
            for pool in ALLOCATED_EXPR_BY_POOL
        },
        **{
            pool: f"coalesce(sum({measure}), 0D)"
            for pool, measure in ALLOCATED_EXPR_BY_POOL.items()
        },
    )
    stack_args = ", ".join(
        f"'{pool}', {pool}_pool, {pool}" for pool in ALLOCATED_EXPR_BY_POOL
    )
    comparison_df = period_totals.filter("reported").selectExpr(
        "fisc_per",
        f"stack({len(ALLOCATED_EXPR_BY_POOL)}, {stack_args}) AS (pool, pool_amount, allocated)",
    )
    return with_difference(comparison_df, "pool_amount", 1)


def reconcile_variances_to_materials(
    feed_totals: DataFrame, component_costs: DataFrame
) -> DataFrame:
    """Reconcile feed totals to material allocations per period, component and variance type."""
    keys = ["fisc_per", "component"]
    variance_cols = list(VARIANCE_TOTALS)
    expected_df = feed_totals.withColumnsRenamed(
        {v: k for k, v in VARIANCE_TOTALS.items()}
    )
    allocated_df = aggregate_by(component_costs, keys, **sums(*variance_cols))
    comparison_df = unpivot(
        expected_df, keys, variance_cols, "variance", "feed_total"
    ).join(
        unpivot(allocated_df, keys, variance_cols, "variance", "allocated"),
        [*keys, "variance"],
        "left",
    )
    return with_difference(comparison_df.fillna(0.0, "allocated"), "feed_total", 0.5)


def reconcile_marketing_to_lines(
    balances: DataFrame,
    pools: DataFrame,
    hierarchy_mix: DataFrame,
    billed_cells: DataFrame,
) -> DataFrame:
    """Reconcile ledger marketing expense to line allocations per period, kind and business type.

    A cell's amount is fully allocated to its billing lines, so it is enough to sum the shares of
    the cells that have lines.
    """
    shares = aggregate_by(
        hierarchy_mix.join(billed_cells, list(CELL_KEY), "left_semi"),
        ["fisc_per", "bus_type_ext"],
        of_type="sum(mix_gtmt_mktg_uc)",
        of_period="sum(mix_total_mktg_uc)",
    )
    allocated_shares = union_by_name(
        derive_columns(
            shares.filter(F.col("bus_type_ext") != rules.NOT_ASSIGNED), share="of_type"
        ),
        derive_columns(
            shares, bus_type_ext=F.lit(rules.NOT_ASSIGNED), share="of_period"
        ),
    )
    allocated_df = lookup_small(
        pools, allocated_shares, ["fisc_per", "bus_type_ext"], "inner"
    ).selectExpr(
        "fisc_per",
        "bus_type_ext",
        "stack(2, 'pool', expense * share, 'curve', curve * share) AS (kind, allocated)",
    )
    pool_business_type = F.when(F.col("kind") == "pool", F.col("bus_type_ext")).alias(
        "bus_type_ext"
    )
    comparison_df = aggregate_by(
        union_by_name(derive_columns(balances, is_booked="true"), allocated_df),
        ["fisc_per", "kind", pool_business_type],
        is_booked="any(is_booked)",
        ledger_amount=money_total("balance"),
        **sums("allocated"),
    )
    return with_difference(
        comparison_df.filter("is_booked").drop("is_booked"), "ledger_amount", 1
    )


def reconcile_fact_to_ledger(fact: DataFrame, balances: DataFrame) -> DataFrame:
    """Reconcile fact amounts to ledger balances per period and P&L line, using ledger signs."""
    stack_args = ", ".join(
        f"{sql_literal(line)}, {' + '.join(f'{sign} * {name}' for name, sign in signs.items())}"
        for line, signs in FACT_MEASURES_BY_LINE.items()
    )
    fact_totals = aggregate_by(
        fact, ["fisc_per"], **sums(*RECONCILED_MEASURES)
    ).selectExpr(
        "fisc_per",
        f"stack({len(FACT_MEASURES_BY_LINE)}, {stack_args}) AS (fs_items, fact_amount)",
    )
    comparison_df = aggregate_by(
        union_by_name(balances, fact_totals),
        ["fisc_per", "fs_items"],
        ledger_amount=money_total("balance"),
        **sums("fact_amount"),
    )
    return with_difference(comparison_df, "ledger_amount", 1, found="fact_amount")
