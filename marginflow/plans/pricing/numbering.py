"""Generate a unique key for price conditions, which have no natural key and may be duplicated."""

from pyspark.sql import DataFrame

from marginflow.operators.running import number_rows
from marginflow.plans.pricing.conditions import BILLING_ITEM_KEY
from marginflow.sources.schemas import BILLING_CONDITIONS, LONG, struct, types_of
from marginflow.sources.warehouse import TableSpec, Warehouse

CONDITION_GROUP_KEY = (*BILLING_ITEM_KEY, "condition_type")
VALUE_COLUMNS = ("condition_val", "material", "profit_center")

NUMBERED_CONDITIONS = TableSpec(
    "numbered_conditions",
    "Price conditions, numbered within their billing item and type",
    struct(
        **types_of(BILLING_CONDITIONS, *CONDITION_GROUP_KEY),
        row_num=LONG,
        **types_of(BILLING_CONDITIONS, *VALUE_COLUMNS, "loaded_at"),
    ),
)


def publish_numbered_conditions(
    conditions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the numbered conditions table and return its rows.

    Rows are ordered by `loaded_at` first, so later arrivals never change existing row numbers.
    """
    table = warehouse.versioned_table(NUMBERED_CONDITIONS)
    table.write(
        number_rows(conditions, CONDITION_GROUP_KEY, ["loaded_at", *VALUE_COLUMNS])
    )
    return table.read()
