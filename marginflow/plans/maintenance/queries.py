"""Backfill maintenance jobs into a scratch warehouse from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from marginflow.plans.maintenance import (
    billing_totals,
    equipment_register,
    feeds,
    load_control,
)
from marginflow.sources.inputs import Inputs
from marginflow.sources.replay import split_by_arrival
from marginflow.sources.scratch import stage
from marginflow.sources.warehouse import Warehouse


def load_period_control(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default run periods and the earliest period to restate for each load date."""
    inputs = Inputs(spark, folder)
    return load_control.summarise_periods_by_load_date(inputs.records, inputs.calendar)


def feed_reupload_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Report retained and superseded rows after keeping only the latest upload of each file."""
    received_df = Inputs(spark, folder).feeds
    table = Warehouse.scratch(spark).table(feeds.CURRENT_UPLOADS)
    for batch_id, batch_df in enumerate(split_by_arrival(received_df)):
        feeds.upsert_uploads(table, batch_df, batch_id)
    return feeds.build_replacement_report(received_df, table.read())


def equipment_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all equipment lists and return each machine's current location and status."""
    register = Warehouse.scratch(spark).versioned_table(
        equipment_register.EQUIPMENT_REGISTER
    )
    for batch_df in split_by_arrival(Inputs(spark, folder).equipment):
        equipment_register.upsert_equipment_list(register, batch_df)
    return register.read().select(
        "equipment",
        "fisc_per",
        "first_period",
        "object_type_group",
        "status_group_1",
        "ship_to",
        "cost_center",
    )


def late_rows_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late-arriving billing records changed the totals of closed periods."""
    inputs = Inputs(spark, folder)
    records_df = billing_totals.with_late_arrival_flag(inputs.records, inputs.calendar)
    table = Warehouse.scratch(spark).table(billing_totals.CUSTOMER_TOTALS)
    billing_totals.write_customer_totals(
        table, records_df.filter("NOT is_late"), inputs.periods
    )
    totals_at_close_df = stage(table.read(), "totals-at-close")
    billing_totals.restate_late_periods(
        table, inputs.records, records_df.filter("is_late")
    )
    return billing_totals.build_restatement_report(totals_at_close_df, table.read())
