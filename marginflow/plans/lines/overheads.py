"""Allocate marketing, selling and support costs down the sales hierarchy.

Each cost type is first normalised into charges: amounts keyed by period, hierarchy `level` and a
`code` within that level. A single allocation step then handles all of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import total
from marginflow.operators.columns import (
    derive_columns,
    as_doubles,
    union_by_name,
    aggregate_by,
    sums,
)
from marginflow.operators.joins import lookup_small
from marginflow.plans.volume.mix import CELL_KEY, LEVEL_MIXES, PERIOD_MIX

PERIOD_LEVEL = "fisc_per"
CHARGE_KEY = ("fisc_per", "level", "code")
MIX_COLUMN_BY_LEVEL = {**LEVEL_MIXES, PERIOD_LEVEL: PERIOD_MIX}
ALLOCATION_REQUIRED_COLUMNS = (*CELL_KEY, *LEVEL_MIXES, *MIX_COLUMN_BY_LEVEL.values())

MARKETING_MEASURES = ("tme", "tme_curve")
SELLING_MEASURES = ("selling_expenses",)
SUPPORT_POOLS = {**rules.CORPORATE_FUNCTIONS, "other_subs": rules.OTHER_SUBSIDIARIES}
SUPPORT_TOTALS = {
    "corporate_functions": " + ".join(rules.CORPORATE_FUNCTIONS),
    "support_services": "corporate_functions + other_subs",
}


def _charge_to_lowest_assigned_level(
    pools: DataFrame, levels: Sequence[str], *amount_exprs: str
) -> DataFrame:
    """Charge each pool to its first assigned level in `levels`, falling back to the period.

    A null code counts as assigned but never matches in the join, so its amount stays unallocated.
    """
    candidates = [
        F.when(
            ~F.col(level).eqNullSafe(rules.NOT_ASSIGNED),
            F.struct(F.lit(level).alias("level"), F.col(level).alias("code")),
        )
        for level in (*levels, PERIOD_LEVEL)
    ]
    charges = pools.withColumn("target", F.coalesce(*candidates))
    return charges.selectExpr("fisc_per", "target.*", *amount_exprs)


def marketing_charges(marketing_pools: DataFrame) -> DataFrame:
    """Charge trade marketing and its curve to the business type, falling back to the period."""
    return _charge_to_lowest_assigned_level(
        marketing_pools, ["bus_type_ext"], "expense AS tme", "curve AS tme_curve"
    )


def selling_charges(selling_pools: DataFrame) -> DataFrame:
    """Charge selling expenses to their lowest assigned hierarchy level."""
    return _charge_to_lowest_assigned_level(
        selling_pools, LEVEL_MIXES, "sell_exp AS selling_expenses"
    )


def pivot_support_pools(support_pools: DataFrame) -> DataFrame:
    """Pivot the support pools to one row per period and one column per service."""
    service_exprs = {
        name: total("amount", where=F.col("support_function") == label)
        for name, label in SUPPORT_POOLS.items()
    }
    return aggregate_by(support_pools, ["fisc_per"], **service_exprs)


def support_charges(support_pools: DataFrame, budget_shares: DataFrame) -> DataFrame:
    """Charge each support service to the sales groups in proportion to their budget share."""
    return budget_shares.join(
        pivot_support_pools(support_pools), "fisc_per"
    ).selectExpr(
        "fisc_per",
        "'sales_grp' AS level",
        "sales_grp AS code",
        *(f"{name} * budget_share AS {name}" for name in SUPPORT_POOLS),
    )


def combine_charges(*charges: DataFrame) -> DataFrame:
    """Union the charges and aggregate them to one row per period, level and code."""
    all_charges = union_by_name(*charges)
    amount_columns = get_amount_columns(all_charges)
    return derive_columns(
        aggregate_by(all_charges, CHARGE_KEY, **sums(*amount_columns)),
        **as_doubles(*amount_columns),
    )


def get_amount_columns(charges: DataFrame) -> list[str]:
    """Return the names of the amount (non-key) columns in `charges`."""
    return [name for name in charges.columns if name not in CHARGE_KEY]


def cascade(hierarchy_mix: DataFrame, charges: DataFrame) -> DataFrame:
    """Allocate combined charges to cells by their marketing volume share at each level."""
    amount_columns = get_amount_columns(charges)
    df = hierarchy_mix
    for level in MIX_COLUMN_BY_LEVEL:
        code_columns = [] if level == PERIOD_LEVEL else [level]
        level_charges = charges.filter(F.col("level") == level).selectExpr(
            "fisc_per",
            *(f"code AS {name}" for name in code_columns),
            *(f"{name} AS {name}_of_{level}" for name in amount_columns),
        )
        df = lookup_small(df, level_charges, [*code_columns, "fisc_per"])

    def build_allocation_expr(name: str) -> str:
        terms = (
            f"coalesce({name}_of_{level} * {mix}, 0D)"
            for level, mix in MIX_COLUMN_BY_LEVEL.items()
        )
        return f"{' + '.join(terms)} AS {name}"

    return df.selectExpr(*CELL_KEY, *map(build_allocation_expr, amount_columns))
