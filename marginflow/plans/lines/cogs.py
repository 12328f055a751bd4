"""Cost of goods sold (COGS) per billing line, at standard rates and at actual component rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import ratio_or_zero
from marginflow.operators.columns import derive_columns
from marginflow.operators.joins import lookup_small
from marginflow.plans.costing.standard import MATERIAL_PERIOD_KEYS, with_material_rates

STANDARD_RATES = (
    "excise_tax_pc",
    "commodities_cogs_pc",
    "conversion_cost_pc",
    "concentrate_pc",
    "management_fee_pc",
    "incidence_rate_pc",
)
STANDARD_MEASURES = (
    "excise_tax_std",
    "commodities_std_cost",
    "conversion_std_cost",
    "cogs_under_over",
    "nka_discount",
    "nsr_base_incidence",
    "cogs_concentrate",
)

# Maps each component costed at its actual rate to its line-level measure column.
COMPONENT_TOTALS = {
    **{
        component: f"cogs_{component}_total"
        for component in (
            *rules.INGREDIENT_COMPONENTS,
            *rules.PACKAGING_COMPONENTS,
            *rules.VARIABLE_CONVERSION_COMPONENTS,
            *rules.FIXED_CONVERSION_COMPONENTS,
            "imp_mother_sku_upl",
        )
    },
    "excise_tax": "cogs_excise_total",
}
SUBTOTALS = {
    "cogs_packaging_materials_total": rules.PACKAGING_COMPONENTS,
    "cogs_commodities_total": rules.INGREDIENT_COMPONENTS + rules.PACKAGING_COMPONENTS,
    "cogs_variable_total": rules.VARIABLE_CONVERSION_COMPONENTS,
    "cogs_fixed_total": rules.FIXED_CONVERSION_COMPONENTS,
    "cogs_conversion_cost_total": (
        rules.VARIABLE_CONVERSION_COMPONENTS + rules.FIXED_CONVERSION_COMPONENTS
    ),
}
PORTFOLIO_MEASURES = (
    "cogs_concentrate_total",
    *COMPONENT_TOTALS.values(),
    *SUBTOTALS,
    "total_cogs_portfolio",
)

# Columns required from the material cost table.
CONCENTRATE_VARIANCES = tuple(
    f"{kind}_concentrate" for kind in ("uv", "ppv", "srmv", "brand_adj")
)
STANDARD_REQUIRED_COLUMNS = (*MATERIAL_PERIOD_KEYS, "total_cogs_over_under_rate")
PORTFOLIO_REQUIRED_COLUMNS = (
    *STANDARD_REQUIRED_COLUMNS,
    "financial_vol_pc",
    *CONCENTRATE_VARIANCES,
    *(f"cogs_rate_{component}" for component in COMPONENT_TOTALS),
)


def _is_flat_incidence_period() -> Column:
    return F.col("fisc_per") < rules.INCIDENCE_ON_NET_REVENUE_FROM


def key_account_cells(cells: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return national key account cells under the legacy incidence rule, flagged `has_own_terms`."""
    key_accounts = outlets.filter(
        F.col("sales_grp_desc").contains(rules.KEY_ACCOUNT_MARKER)
    )
    matched_cells = cells.filter(_is_flat_incidence_period()).join(
        key_accounts, "customer", "left_semi"
    )
    return derive_columns(matched_cells, has_own_terms="true")


def with_standard_cogs(
    lines: DataFrame, costs: DataFrame, material_costs: DataFrame
) -> DataFrame:
    """Add excise tax, standard production cost, allocated variances and concentrate cost.

    Concentrate uses either a price per case or an incidence rate (a share of revenue). Under the
    legacy rule, the base is gross revenue less a flat discount and key account terms; under the
    current rule, it is net of actual discounts.
    """
    df = with_material_rates(lines, costs, *STANDARD_RATES)
    df = with_material_rates(df, material_costs, "total_cogs_over_under_rate")

    deferred_discounts = [F.col(f"dfr_{name}") for name in rules.MEMO_DISCOUNTS]
    key_account_terms = F.col("total_disc_oninv") - sum(deferred_discounts)
    actual_discounts = F.abs("total_disc_oninv") + sum(
        F.abs(discount) for discount in deferred_discounts
    )
    base = F.expr("gross_revenue - excise_tax_std")
    flat_base = base * (1 - rules.FLAT_INCIDENCE_DISCOUNT) - F.col("nka_discount")
    return derive_columns(
        df,
        excise_tax_std="financial_vol_pc * excise_tax_pc",
        commodities_std_cost="financial_vol_pc * commodities_cogs_pc",
        conversion_std_cost="financial_vol_pc * conversion_cost_pc",
        cogs_under_over="financial_vol_pc * total_cogs_over_under_rate",
        nka_discount=F.zeroifnull(F.when(F.col("has_own_terms"), key_account_terms)),
        nsr_base_incidence=F.when(_is_flat_incidence_period(), flat_base).otherwise(
            base - actual_discounts
        ),
        cogs_concentrate="""if(incidence_rate_pc = 0,
                               financial_vol_pc * (concentrate_pc + management_fee_pc),
                               nsr_base_incidence * incidence_rate_pc)""",
    )


def with_portfolio_cogs(lines: DataFrame, material_costs: DataFrame) -> DataFrame:
    """Add the cost of each component at its actual rate, with subtotals and the grand total.

    `lines` must already include standard cost and haulage. Subtotals are precomputed on the rates,
    once per material and period. The rates are joined as one array and expanded in a single step.
    """
    concentrate_variance = F.expr(" + ".join(CONCENTRATE_VARIANCES))
    per_case_rates = derive_columns(
        material_costs,
        cogs_concentrate_total=ratio_or_zero(concentrate_variance, "financial_vol_pc"),
        **{
            name: f"double(cogs_rate_{component})"
            for component, name in COMPONENT_TOTALS.items()
        },
        **{
            name: " + ".join(COMPONENT_TOTALS[component] for component in components)
            for name, components in SUBTOTALS.items()
        },
        total_cogs_portfolio=" + ".join(
            ["cogs_concentrate_total", *COMPONENT_TOTALS.values()]
        ),
    ).selectExpr(
        *MATERIAL_PERIOD_KEYS, f"array({', '.join(PORTFOLIO_MEASURES)}) AS per_case"
    )

    cost_exprs = {
        name: f"coalesce(financial_vol_pc * per_case[{index}], 0D)"
        for index, name in enumerate(PORTFOLIO_MEASURES)
    }
    cost_exprs["cogs_concentrate_total"] += " + cogs_concentrate"
    cost_exprs["total_cogs_portfolio"] += " + cogs_concentrate + haulage_total"
    return derive_columns(
        lookup_small(lines, per_case_rates, MATERIAL_PERIOD_KEYS), **cost_exprs
    )
