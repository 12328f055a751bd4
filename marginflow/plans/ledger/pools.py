"""Allocation pools: ledger amounts per period, later allocated to customers and billing lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import MONEY_TOTAL_TYPE, money_total, ratio_or_zero
from marginflow.functions.text import parse_numeric_code
from marginflow.operators.columns import derive_columns, aggregate_by, sums
from marginflow.plans.ledger.balances import DOCUMENT_KEY
from marginflow.plans.ledger.mappings import with_center_hierarchy, with_mapping

# Separately reported P&L components from the account sheet, keyed by output column.
REPORTED_COMPONENTS = {
    "misc_revenue": "Other Miscellaneous Revenue",
    "discounts_not_used": "Discounts not used",
}


def _is_not_equipment() -> Column:
    return F.col("cdo") == "no"


def period_pools(balances: DataFrame) -> DataFrame:
    """Sum posted discounts, sales curve, other revenue, delivery and warehouse costs per period."""
    account = F.col("gl_account")
    statement_line = F.col("fs_items")
    is_central = F.col("profit_center") == rules.CENTRAL_PROFIT_CENTER
    pool_filters = {
        "ctm": account.isin(*rules.BOOKED_DISCOUNT_ACCOUNTS),
        "sales_curve": (account == rules.SALES_CURVE_ACCOUNT) & is_central,
        "other_revenue": account.between(*rules.OTHER_REVENUE_ACCOUNT_RANGE),
        "delivery_pool": statement_line == rules.TRANSPORT_LINE,
        "warehouse_pool": statement_line == rules.WAREHOUSE_LINE,
    }
    pools = {
        name: money_total("balance", where=condition)
        for name, condition in pool_filters.items()
    }
    return aggregate_by(balances, ["fisc_per"], **pools)


def component_totals(
    headers: DataFrame, postings: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Return unsigned totals of reported components on the leading ledger, for all companies."""
    component = F.col("pnlcomponent")
    leading_postings = postings.filter(F.col("ledger") == rules.LEADING_LEDGER)
    reported_postings = with_mapping(
        leading_postings, sheets, "gl_account", "pnlcomponent"
    ).filter(component.isin(*REPORTED_COMPONENTS.values()))
    totals = {
        name: money_total("amount_lc", where=component == label)
        for name, label in REPORTED_COMPONENTS.items()
    }
    documents = aggregate_by(reported_postings, DOCUMENT_KEY, **totals).join(
        headers, list(DOCUMENT_KEY)
    )
    return aggregate_by(documents, ["fisc_per"], **sums(*totals))


def haulage_pool(headers: DataFrame, postings: DataFrame) -> DataFrame:
    """Sum third-party haulage and own-fleet primary transport for periods with postings of both.

    Haulage is filtered on the posting's company code, and transport on the document header's.
    """
    account_number = parse_numeric_code("gl_account")
    is_company = F.col("comp_code") == rules.COMPANY_CODE
    is_hired = is_company & F.col("gl_account").isin(*rules.HAULAGE_ACCOUNTS)
    is_own_fleet = (
        (F.col("func_area") == rules.PRIMARY_TRANSPORT_AREA)
        & F.col("profit_center").isin(*rules.PRIMARY_TRANSPORT_PROFIT_CENTERS)
        & account_number.between(*rules.PRIMARY_TRANSPORT_ACCOUNT_RANGE)
        & ~account_number.isin(*rules.PRIMARY_TRANSPORT_EXCLUDED_ACCOUNTS)
    )
    # Sums stay null without postings, which distinguishes a missing cost from one that nets to 0.
    join_keys = ["acc_docnum", "fisc_year"]
    balance = F.zeroifnull("balance")
    documents = aggregate_by(
        postings.filter(
            (F.col("ledger") == rules.LEADING_LEDGER) & (is_hired | is_own_fleet)
        ),
        join_keys,
        hired=F.sum(F.when(is_hired, balance)),
        own_fleet=F.sum(F.when(is_own_fleet, balance)),
    )
    period_totals = aggregate_by(
        documents.join(headers, join_keys),
        ["fisc_per"],
        haulage_balance=F.sum("hired").cast(MONEY_TOTAL_TYPE),
        t1_opex_balance=F.sum(F.when(is_company, F.col("own_fleet"))).cast(
            MONEY_TOTAL_TYPE
        ),
    )
    return derive_columns(
        period_totals.dropna(), total_costs="haulage_balance + t1_opex_balance"
    )


def selling_pools(balances: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sum commercial expenses, excluding equipment, per period and sales hierarchy node."""
    commercial = balances.filter(
        (F.col("fs_items") == rules.COMMERCIAL_LINE) & _is_not_equipment()
    )
    enriched = with_center_hierarchy(commercial, sheets)
    return aggregate_by(
        enriched, ["fisc_per", *rules.SALES_HIERARCHY], sell_exp=money_total("balance")
    )


def support_pools(balances: DataFrame, sheets: DataFrame) -> DataFrame:
    """Sum operating expenses per period and support service. A cost center may map to two services."""
    df = with_mapping(
        balances.filter(_is_not_equipment()), sheets, "gl_account", "pnl_level1_class"
    )
    df = df.filter(F.col("pnl_level1_class") == rules.OPERATING_EXPENSE_CLASS)
    df = with_mapping(df, sheets, "cost_center", "profit_tool2", "profit_tool3")
    function = F.col("profit_tool3")
    subsidiary = F.col("profit_tool2")
    services = F.array(
        F.when(function.isin(*rules.CORPORATE_FUNCTIONS.values()), function),
        F.when(subsidiary == rules.OTHER_SUBSIDIARIES, subsidiary),
    )
    df = df.withColumn("support_function", F.explode(services)).dropna(
        subset="support_function"
    )
    return aggregate_by(
        df, ["fisc_per", "support_function"], amount=money_total("balance")
    )


def classify_marketing_balances(balances: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return marketing balances with their business type and `kind`: pool, curve or excluded.

    Balances with a null cost or profit center, or a partial match on the curve codes, are excluded.
    """
    curve_codes = {
        "gl_account": rules.MARKETING_CURVE_ACCOUNT,
        "profit_center": rules.CENTRAL_PROFIT_CENTER,
        "cost_center": rules.MARKETING_CURVE_COST_CENTER,
    }
    num_matches = sum(
        (F.col(name) == code).cast("int") for name, code in curve_codes.items()
    )
    kind = F.when(num_matches == 0, "pool").when(
        num_matches == len(curve_codes), "curve"
    )
    marketing = balances.filter(F.col("fs_items") == rules.MARKETING_LINE)
    enriched = with_mapping(marketing, sheets, "profit_center", "bus_type_ext")
    return enriched.withColumn("kind", kind.otherwise("excluded"))


def marketing_pools(balances: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return trade marketing expense and its phasing curve share per period and business type.

    The curve is booked centrally and allocated to assigned business types pro rata by expense.
    """
    totals_by_type = aggregate_by(
        classify_marketing_balances(balances, sheets),
        ["fisc_per", "bus_type_ext"],
        expense=money_total("balance", where=F.col("kind") == "pool"),
        booked_curve=money_total("balance", where=F.col("kind") == "curve"),
    )
    # Window partitions are small after aggregation: one row per business type.
    period_window = Window.partitionBy("fisc_per")
    assigned_expense = F.when(
        F.col("bus_type_ext") != rules.NOT_ASSIGNED, F.col("expense")
    )
    cost_mix = ratio_or_zero(
        assigned_expense, F.sum(assigned_expense).over(period_window)
    )
    pools = totals_by_type.select(
        "fisc_per",
        "bus_type_ext",
        "expense",
        cost_mix.alias("mix_cost"),
        (cost_mix * F.sum("booked_curve").over(period_window)).alias("curve"),
    )
    return pools.dropna(subset="bus_type_ext")
