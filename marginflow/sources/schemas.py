"""Explicit schemas for the input tables.

Batch reads, streams and CSV loads all use these, so no job depends on schema inference.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marginflow import rules

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)
RATE = DecimalType(18, 4)
MONEY_SUM = DecimalType(38, 2)
QUANTITY_SUM = DecimalType(38, 3)
WIDE_DECIMAL = DecimalType(38, 18)


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def types_of(schema: StructType, *names: str) -> dict[str, DataType]:
    """Map the named columns (all by default) to their data types, for use with `struct`."""
    return {name: schema[name].dataType for name in names or schema.names}


COST_RATE_COLUMNS = (
    "conv_full_case",
    "conv_to_unit_case",
    "incidence_rate_pc",
    "concentrate_support_pc",
    *(f"{component}_pc" for component in rules.COST_COMPONENTS),
    "commodities_cogs_pc",
    "conversion_cost_pc",
    "total_cogs_pc",
)

COPA_ITEMS = struct(
    record_id=LONG,
    fisc_per=TEXT,
    fisc_year=INT,
    posting_date=DATE,
    customer=TEXT,
    ship_to=TEXT,
    material=TEXT,
    material_type=TEXT,
    plant=TEXT,
    profit_center=TEXT,
    ref_docnum=LONG,
    sales_docnum=LONG,
    sales_itemnum=LONG,
    sales_doc_type=TEXT,
    physical_case_qty=QUANTITY,
    unit_case_qty=QUANTITY,
    revenue=MONEY,
    net_share=MONEY,
    reserve_92=MONEY,
    trade_promo=MONEY,
    rebates_incl=MONEY,
    accruals_incl=MONEY,
    other_surcharge=MONEY,
    fuel_surcharge=MONEY,
    cogs_conctr_licensed=MONEY,
    cogs_conctr_other=MONEY,
    loaded_at=TIMESTAMP,
)
BILLING_ITEMS = struct(
    bill_docnum=LONG,
    bill_itemnum=LONG,
    fisc_per=TEXT,
    bill_date=DATE,
    customer=TEXT,
    sales_docnum=LONG,
    sales_itemnum=LONG,
    material=TEXT,
    plant=TEXT,
    posting_status=TEXT,
    reversed=TEXT,
    canceled=TEXT,
    loaded_at=TIMESTAMP,
)
BILLING_CONDITIONS = struct(
    bill_docnum=LONG,
    bill_itemnum=LONG,
    condition_type=TEXT,
    condition_val=MONEY,
    material=TEXT,
    profit_center=TEXT,
    loaded_at=TIMESTAMP,
)
GL_HEADER = struct(
    acc_docnum=LONG,
    fisc_year=INT,
    comp_code=TEXT,
    fisc_per=TEXT,
    posting_date=DATE,
    ledger_grp=TEXT,
    doc_type=TEXT,
    doc_status=TEXT,
    loaded_at=TIMESTAMP,
)
GL_ITEMS = struct(
    acc_docnum=LONG,
    fisc_year=INT,
    comp_code=TEXT,
    ledger=TEXT,
    item_num=LONG,
    gl_account=TEXT,
    cost_center=TEXT,
    profit_center=TEXT,
    func_area=TEXT,
    debit_amount=MONEY,
    credit_amount=MONEY,
    balance=MONEY,
    amount_lc=MONEY,
    item_text=TEXT,
    loaded_at=TIMESTAMP,
)
FINANCE_FEEDS = struct(
    feed=TEXT,
    fisc_per=TEXT,
    amount=MONEY,
    customer=TEXT,
    material=TEXT,
    bill_docnum=LONG,
    profit_center=TEXT,
    disc_type=TEXT,
    component=TEXT,
    major_brand=TEXT,
    bus_type_ext=TEXT,
    trade_grp=TEXT,
    sales_grp_desc=TEXT,
    mgsv_ucs=QUANTITY,
    amnt_gross_rev=MONEY,
    remark=TEXT,
    source_metadata=struct(file_name=TEXT, modified_at=TIMESTAMP),
    loaded_at=TIMESTAMP,
)
CDO_HISTORY = struct(
    equipment=LONG,
    fisc_per=TEXT,
    fisc_year=INT,
    object_type_group=TEXT,
    status_group_1=TEXT,
    ship_to=TEXT,
    cost_center=TEXT,
    loaded_at=TIMESTAMP,
)
CURRENT_OUTLETS = struct(
    customer=TEXT,
    customer_name=TEXT,
    bus_type_ext=TEXT,
    trade_grp=TEXT,
    sales_grp=TEXT,
    sales_grp_desc=TEXT,
    channel=TEXT,
    service_model=TEXT,
    plant=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
CURRENT_MATERIALS = struct(
    material=TEXT,
    material_description=TEXT,
    material_type=TEXT,
    major_brand=TEXT,
    category=TEXT,
    package=TEXT,
    pack_size=TEXT,
    quantity=INT,
)
STANDARD_COGS = struct(
    material=TEXT,
    fisc_year=INT,
    start_at=DATE,
    end_at=DATE,
    **dict.fromkeys(COST_RATE_COLUMNS, RATE),
)
FISCAL_PERIODS = struct(
    fisc_per=TEXT,
    fisc_year=INT,
    period_number=INT,
    period_start=DATE,
    period_end=DATE,
    routing_days=INT,
    period_label=TEXT,
)
LOOKUP_SHEETS = struct(
    code=TEXT,
    sheet=TEXT,
    description=TEXT,
    parent_code=TEXT,
    class_per_bi=TEXT,
    level3_opexpnl_class=TEXT,
    pnl_level1_class=TEXT,
    pnlcomponent=TEXT,
    cdo_tagging=TEXT,
    functional_reporting=TEXT,
    profit_tool2=TEXT,
    profit_tool3=TEXT,
    cdo_class=TEXT,
    new_pl=TEXT,
    unit=TEXT,
    bus_type_ext=TEXT,
    trade_grp=TEXT,
    sales_grp=TEXT,
    sales_grp_desc=TEXT,
    fisc_year=INT,
    plant=TEXT,
    package=TEXT,
    pack_size=TEXT,
    quantity=INT,
    cost_pc=RATE,
    valid_date=DATE,
    from_currency=TEXT,
    to_currency=TEXT,
    exchange_rate_type=TEXT,
    exchange_rate=DecimalType(18, 6),
)

INPUT_TABLES = {
    "copa_items": COPA_ITEMS,
    "billing_items": BILLING_ITEMS,
    "billing_conditions": BILLING_CONDITIONS,
    "gl_header": GL_HEADER,
    "gl_items": GL_ITEMS,
    "finance_feeds": FINANCE_FEEDS,
    "cdo_history": CDO_HISTORY,
    "current_outlets": CURRENT_OUTLETS,
    "current_materials": CURRENT_MATERIALS,
    "standard_cogs": STANDARD_COGS,
    "fiscal_periods": FISCAL_PERIODS,
    "lookup_sheets": LOOKUP_SHEETS,
}
