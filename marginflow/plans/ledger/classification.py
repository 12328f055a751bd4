"""Rules for classifying ledger balances in the profit-and-loss statement.

Each rule evaluates its conditions in order of precedence and uses the first match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.text import map_code, remove_no_break_spaces
from marginflow.operators.columns import derive_columns
from marginflow.plans.ledger.mappings import with_mapping


def with_functional_area(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add the profit center's unit class (`new_pl`) and the posted or inferred `assigned_fa`."""
    inferred_area = map_code("new_pl", rules.FUNCTIONAL_AREA_BY_UNIT)
    df = with_mapping(df, sheets, "profit_center", "new_pl")
    return df.withColumn("assigned_fa", F.coalesce("func_area", inferred_area))


def with_classification(df: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add operating unit, statement class, business function, statement line and equipment tag."""
    df = with_functional_area(df, sheets)
    df = with_mapping(
        df,
        sheets,
        "gl_account",
        "class_per_bi",
        "level3_opexpnl_class AS classification_int",
        "pnl_level1_class",
        "cdo_tagging",
    )
    df = with_mapping(
        df,
        sheets,
        "cost_center",
        "functional_reporting AS center_function",
        "profit_tool2",
    )
    df = with_mapping(
        df,
        sheets,
        "assigned_fa",
        "class_per_bi AS area_class",
        "functional_reporting AS area_function",
    )
    return derive_columns(
        df,
        operating_unit=operating_unit(),
        fs_hierarchy_1=derive_statement_class(),
        function=derive_business_function(),
        fs_items=derive_statement_line(),
        cdo=derive_equipment_tag(),
    )


def operating_unit() -> Column:
    """Return the profit center's unit class, overridden for centrally booked commercial costs."""
    central_override = F.when(_is_central_commercial(), rules.COMMERCIAL_UNIT)
    return F.coalesce(central_override, "new_pl", F.lit("OTHER"))


def derive_statement_class() -> Column:
    """Return the account's class, or the functional area's for accounts classified by area."""
    account_class = F.col("class_per_bi")
    return (
        F.when(account_class.isNull(), "UNASSIGNED")
        .when(account_class == rules.BY_FUNCTIONAL_AREA_CLASS, F.col("area_class"))
        .otherwise(remove_no_break_spaces(account_class))
    )


def derive_business_function() -> Column:
    """Return the business function the cost is charged to.

    A cost center with no mapped function intentionally yields null.
    """
    upper_class = F.upper("fs_hierarchy_1")
    passthrough_classes = [
        name.upper()
        for name in (*rules.STANDALONE_LINE_CLASSES, rules.HEAD_OFFICE_CLASS)
    ]
    is_commercial_freight = (
        F.col("classification_int") == rules.THIRD_PARTY_FREIGHT_CLASS
    ) & (F.col("operating_unit") == rules.COMMERCIAL_UNIT)
    return (
        F.when(upper_class.isin(passthrough_classes), upper_class)
        .when(_is_central_commercial(), rules.COMMERCIAL_FUNCTION)
        .when(is_commercial_freight, rules.TRANSPORT_FUNCTION)
        .when(F.col("cost_center").isNotNull(), F.col("center_function"))
        .otherwise(_derive_fallback_function())
    )


def derive_statement_line() -> Column:
    """Return the statement line, defaulting to general support."""
    statement_class = F.col("fs_hierarchy_1")
    return F.coalesce(
        map_code("function", rules.STATEMENT_LINE_BY_FUNCTION),
        F.when(statement_class.isin(*rules.STANDALONE_LINE_CLASSES), statement_class),
        F.when(statement_class.contains(rules.HEAD_OFFICE_MARKER), rules.COGS_LINE),
        F.lit(rules.SUPPORT_LINE),
    )


def derive_equipment_tag() -> Column:
    """Return 'yes' for cooler and vending costs, otherwise 'no'.

    Untagged operating expenses fall back to their cost center's tag.
    """
    is_operating_expense = F.col("pnl_level1_class") == rules.OPERATING_EXPENSE_CLASS
    tag = F.coalesce("cdo_tagging", F.when(is_operating_expense, F.col("profit_tool2")))
    return F.when(tag == rules.EQUIPMENT_TAG, "yes").otherwise("no")


def _is_central_commercial() -> Column:
    return F.col("gl_account").isin(*rules.CENTRAL_COMMERCIAL_ACCOUNTS) & (
        F.col("profit_center") == rules.CENTRAL_PROFIT_CENTER
    )


def _derive_fallback_function() -> Column:
    profit_center = F.col("profit_center")
    return F.coalesce(
        "area_function",
        F.when(
            profit_center.isin(*rules.WAREHOUSE_PROFIT_CENTERS),
            rules.WAREHOUSE_FUNCTION,
        ),
        F.when(
            profit_center.isin(*rules.COMMERCIAL_PROFIT_CENTERS),
            rules.COMMERCIAL_FUNCTION,
        ),
        map_code("operating_unit", rules.FUNCTION_BY_UNIT),
        F.lit("OTHER"),
    )
