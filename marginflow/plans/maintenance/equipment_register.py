"""Maintain the equipment register, which holds each machine's current location and status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginflow.operators.columns import select_by_name, aggregate_by
from marginflow.sources.schemas import CDO_HISTORY, TEXT, struct, types_of
from marginflow.sources.warehouse import TableSpec, VersionedTable

# A machine's current record is the one that sorts last by these columns; later ones break ties.
PRECEDENCE_COLUMNS = (
    "fisc_per",
    "loaded_at",
    "ship_to",
    "cost_center",
    "status_group_1",
    "object_type_group",
)
EQUIPMENT_REGISTER = TableSpec(
    "equipment_register",
    "Current place and status of every cooler and vending machine",
    struct(
        **types_of(CDO_HISTORY, "equipment", *PRECEDENCE_COLUMNS), first_period=TEXT
    ),
)


def merge_equipment_list(register: DataFrame, equipment_list: DataFrame) -> DataFrame:
    """Merge an equipment list into the register, inserting new machines and updating the rest.

    The merge uses only max and min aggregates, so it is idempotent and independent of load order.
    """
    updates = select_by_name(
        equipment_list.withColumn("first_period", F.col("fisc_per")), *register.columns
    )
    merged = aggregate_by(
        register.union(updates),
        ["equipment"],
        current=F.max(F.struct(*PRECEDENCE_COLUMNS)),
        first_period="min(first_period)",
    )
    return merged.select("equipment", "current.*", "first_period")


def upsert_equipment_list(
    register_table: VersionedTable, equipment_list: DataFrame
) -> None:
    """Upsert a batch of equipment list rows into the `EQUIPMENT_REGISTER` table."""
    register_table.write(merge_equipment_list(register_table.read(), equipment_list))
