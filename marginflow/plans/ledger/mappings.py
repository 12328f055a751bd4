"""Look up attributes for ledger codes in the mapping sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.operators.columns import derive_columns
from marginflow.operators.joins import lookup_small
from marginflow.sources.inputs import sheet

# Mapping sheet name for each code column.
SHEET_BY_CODE = {
    "gl_account": "gl",
    "cost_center": "cc",
    "profit_center": "pc",
    "func_area": "fa",
    "assigned_fa": "fa",
}


def with_mapping(
    df: DataFrame, sheets: DataFrame, code_col: str, *attributes: str
) -> DataFrame:
    """Join attributes (`<name>` or `<name> AS <alias>`) on `code_col`; unmapped codes get nulls."""
    mapping = sheet(sheets, SHEET_BY_CODE[code_col]).selectExpr(
        f"code AS {code_col}", *attributes
    )
    return lookup_small(df, mapping, [code_col])


def with_center_hierarchy(balances: DataFrame, sheets: DataFrame) -> DataFrame:
    """Add sales hierarchy levels by cost center, or by profit center if the cost center is null."""
    levels = rules.SALES_HIERARCHY
    df = with_mapping(balances, sheets, "cost_center", *levels)
    df = with_mapping(df, sheets, "profit_center", *(f"{c} AS _pc_{c}" for c in levels))
    no_cost_center = F.col("cost_center").isNull()
    resolved = {
        c: F.when(no_cost_center, F.col(f"_pc_{c}")).otherwise(F.col(c)) for c in levels
    }
    return derive_columns(df, **resolved).drop(*(f"_pc_{c}" for c in levels))
