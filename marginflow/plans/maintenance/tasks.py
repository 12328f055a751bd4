"""Idempotent maintenance tasks that run against a warehouse."""

from marginflow.plans.maintenance import billing_totals, equipment_register, feeds
from marginflow.plans.pricing.numbering import publish_numbered_conditions
from marginflow.sources.inputs import Inputs
from marginflow.sources.warehouse import Warehouse


def number_conditions(inputs: Inputs, warehouse: Warehouse) -> None:
    """Assign a deterministic row number to each price condition."""
    publish_numbered_conditions(inputs.conditions, warehouse)


def update_register(inputs: Inputs, warehouse: Warehouse) -> None:
    """Upsert the equipment lists into the equipment register."""
    register = warehouse.versioned_table(equipment_register.EQUIPMENT_REGISTER)
    equipment_register.upsert_equipment_list(register, inputs.equipment)


def merge_uploads(inputs: Inputs, warehouse: Warehouse, batch_id: int) -> None:
    """Upsert the finance feeds as one batch, keeping only each file's latest upload."""
    feeds.upsert_uploads(warehouse.table(feeds.CURRENT_UPLOADS), inputs.feeds, batch_id)


def store_totals(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the billing totals for each customer."""
    table = warehouse.table(billing_totals.CUSTOMER_TOTALS)
    billing_totals.write_customer_totals(table, inputs.records, inputs.periods)


def restate_totals(inputs: Inputs, warehouse: Warehouse) -> None:
    """Recompute the stored totals for periods that received records after period close."""
    table = warehouse.existing_table(billing_totals.CUSTOMER_TOTALS)
    late_df = billing_totals.with_late_arrival_flag(
        inputs.records, inputs.calendar
    ).filter("is_late")
    billing_totals.restate_late_periods(table, inputs.records, late_df)
