"""Backfill the streaming jobs from a directory of input tables into a scratch warehouse.

The tables are replayed in several batches. The stream stops after each batch and restarts from its
checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marginflow.sources.inputs import Inputs
from marginflow.streaming import alerts, conditions, flash_report, layers, ledger
from marginflow.streaming.batches import backfill


def layered_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all billed records through the raw and cleaned layers and return the summary layer."""
    return backfill(layers.start, Inputs(spark, folder).records).read(
        layers.SUMMARY.name
    )


def stream_ledger_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all headers and postings and return the account balances."""
    inputs = Inputs(spark, folder)
    return backfill(ledger.start, inputs.headers, inputs.postings).read(
        ledger.BALANCES.name
    )


def stream_condition_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return matched and unmatched condition totals by day and type, using a 24-hour window."""
    inputs = Inputs(spark, folder)
    warehouse = backfill(conditions.start, inputs.conditions, inputs.billing_items)
    return conditions.daily_report(warehouse)


def stream_daily_volume_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all billed records and return the flash report."""
    inputs = Inputs(spark, folder)
    warehouse = backfill(
        partial(flash_report.start, materials=inputs.materials), inputs.records
    )
    return warehouse.table(flash_report.DAILY_MIX).read().drop("month")


def stream_negative_revenue_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all billed records and return the negative revenue alerts."""
    warehouse = backfill(alerts.start, Inputs(spark, folder).records)
    return warehouse.table(alerts.ALERTS).read().drop("batch_id")
