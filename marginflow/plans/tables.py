"""Specs for the tables published by the period close."""

from pyspark.sql.types import DataType, DecimalType

from marginflow import rules
from marginflow.plans.costing import variances
from marginflow.plans.equipment.allocation import ALLOCATION_KEY
from marginflow.plans.glossary import GLOSSARY
from marginflow.plans.ledger import balances
from marginflow.plans.lines.allocated import ALLOCATED_MEASURES
from marginflow.plans.lines.fact import FACT_ATTRIBUTES, FACT_KEY, FACT_MEASURES
from marginflow.plans.reporting import management, performance
from marginflow.plans.volume.mix import CELL_KEY, HIERARCHY_TOTALS
from marginflow.sources.schemas import (
    COPA_ITEMS,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    WIDE_DECIMAL,
    struct,
    types_of,
)
from marginflow.sources.warehouse import TableSpec

PARTITION_BY_PERIOD = ("fisc_per",)


def _columns_of_type(data_type: DataType, *names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, data_type)


def _build_table_spec(
    name, comment, columns, partition_by=PARTITION_BY_PERIOD, key=(), labels=()
) -> TableSpec:
    return TableSpec(
        name, comment, struct(**columns), partition_by, key, GLOSSARY, labels
    )


_FACT_KEY_TYPES = _columns_of_type(TEXT, *FACT_KEY) | {"line_id": LONG}
_FACT_ATTRIBUTE_TYPES = _FACT_KEY_TYPES | types_of(
    COPA_ITEMS, *FACT_ATTRIBUTES[len(FACT_KEY) :]
)

GL_BALANCES = _build_table_spec(
    "gl_balances",
    "Profit-and-loss balances of both ledgers, placed in the statement",
    {"fisc_year": INT}
    | _columns_of_type(
        TEXT,
        "fisc_per",
        *balances.POSTING_CODE_COLUMNS,
        *balances.CLASSIFICATION_COLUMNS,
    )
    | _columns_of_type(DecimalType(38, 5), *balances.AMOUNTS),
)
VOL_MIX_CUSTOMER_MATERIAL = _build_table_spec(
    "vol_mix_customer_material",
    "Volume per customer and material, as shares of the period, customer and material",
    _columns_of_type(TEXT, *CELL_KEY)
    | _columns_of_type(
        DOUBLE,
        "financial_vol_uc",
        "mix_total_uc",
        "mix_cust_total_uc",
        "mix_mat_total_uc",
        "marketing_vol_uc",
        "mix_total_mktg_uc",
        "mix_cust_total_marketing_uc",
        "mix_mat_total_marketing_uc",
    ),
    key=CELL_KEY,
)
VOL_MIX_SALES_HIERARCHY = _build_table_spec(
    "vol_mix_sales_hierarchy",
    "Volume per customer and material, as shares of each level of the sales hierarchy",
    _columns_of_type(TEXT, *CELL_KEY, *rules.SALES_HIERARCHY)
    | _columns_of_type(
        DOUBLE,
        "financial_vol_uc",
        "mix_total_fin_uc",
        "mix_salesgrp_fin_uc",
        "marketing_vol_uc",
        "mix_total_mktg_uc",
        "mix_salesgrp_mktg_uc",
        "mix_tradegrp_mktg_uc",
        "mix_gtmt_mktg_uc",
        *HIERARCHY_TOTALS,
    ),
)
VOL_MIX_BRAND_YTD = _build_table_spec(
    "vol_mix_brand_ytd",
    "Year-to-date volume per material, as a share of its brand",
    {"fisc_per": TEXT, "material": TEXT, "fisc_year": INT, "major_brand": TEXT}
    | _columns_of_type(
        DOUBLE, "mktg_vol_uc_ytd", "total_brand_qty_uc_ytd", "mix_brand_uc_ytd"
    ),
)
VOL_MIX_MATERIAL = _build_table_spec(
    "vol_mix_material",
    "Volume, standard cost, variances and actual cost per material, in total and by component",
    _columns_of_type(TEXT, "fisc_per", "material")
    | _columns_of_type(
        WIDE_DECIMAL, *variances.MATERIAL_MEASURES, *variances.build_component_exprs()
    ),
    key=("fisc_per", "material"),
)
EQUIPMENT_COST_ALLOCATION = _build_table_spec(
    "equipment_cost_allocation",
    "Coolers and vending machines, and their cost, per bearer",
    _columns_of_type(TEXT, *ALLOCATION_KEY)
    | _columns_of_type(DOUBLE, "equipment_count", "cdo_cost"),
)
LINE_FACT = _build_table_spec(
    "line_fact",
    "Profit and loss per billing line, with adjustment rows for amounts that have no line",
    _FACT_ATTRIBUTE_TYPES | _columns_of_type(DOUBLE, *FACT_MEASURES),
)
LINE_FACT_ALLOCATED = _build_table_spec(
    "line_fact_allocated",
    "Profit and loss per billing line after all discounts and support cost",
    _FACT_ATTRIBUTE_TYPES | _columns_of_type(DOUBLE, *ALLOCATED_MEASURES),
)
PNL_LONG = _build_table_spec(
    "pnl_long",
    "Profit and loss with one row per fact row and item, in local and group currency",
    _FACT_KEY_TYPES
    | _columns_of_type(TEXT, "profit_loss_item", "scenario", "profit_loss_component")
    | {"volume": DOUBLE, "amount_lc": DOUBLE, "currency_lc": TEXT}
    | {"amount_gc": DOUBLE, "currency_gc": TEXT, "written_by": TEXT},
    partition_by=("written_by", "fisc_per"),
    labels=(
        "profit_loss_item",
        "scenario",
        "profit_loss_component",
        "currency_lc",
        "currency_gc",
    ),
)
NEGATIVE_CUSTOMER_PERFORMANCE = _build_table_spec(
    "negative_customer_performance",
    "Customers with negative revenue, margin or profit in the year to date",
    _columns_of_type(TEXT, "fisc_per", "customer")
    | _columns_of_type(DOUBLE, *performance.MONITORED_MEASURES)
    | _columns_of_type(TEXT, *performance.MEASURE_BY_FLAG),
    partition_by=(),
)
MANAGEMENT_STATEMENT = _build_table_spec(
    "management_statement",
    "Profit and loss per period along the sales hierarchy, with subtotals",
    {"fisc_per": TEXT, "level": INT}
    | _columns_of_type(TEXT, *rules.SALES_HIERARCHY)
    | _columns_of_type(DOUBLE, *management.MEASURES),
    partition_by=(),
)

PUBLISHED_TABLES = {
    table.name: table
    for table in (
        GL_BALANCES,
        VOL_MIX_CUSTOMER_MATERIAL,
        VOL_MIX_SALES_HIERARCHY,
        VOL_MIX_BRAND_YTD,
        VOL_MIX_MATERIAL,
        EQUIPMENT_COST_ALLOCATION,
        LINE_FACT,
        LINE_FACT_ALLOCATED,
        PNL_LONG,
        NEGATIVE_CUSTOMER_PERFORMANCE,
        MANAGEMENT_STATEMENT,
    )
}
