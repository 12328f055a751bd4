"""Sales productivity of equipment placed at outlets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.functions.arithmetic import quantity_total, ratio
from marginflow.functions.records import is_finished_good
from marginflow.operators.columns import derive_columns, union_by_name, aggregate_by


def compute_equipment_yield(equipment: DataFrame, records: DataFrame) -> DataFrame:
    """Compute cases per placed machine and consecutive periods without sales for each outlet.

    Machines and deliveries are unioned and aggregated once, to one row per outlet and period.
    """
    keys = ["fisc_per", "ship_to"]
    placed = equipment.filter(F.col("status_group_1") == rules.IN_TRADE).select(
        *keys, "equipment"
    )
    deliveries = records.filter(is_finished_good()).select(*keys, "physical_case_qty")
    outlet_totals = aggregate_by(
        union_by_name(placed.distinct(), deliveries).dropna(subset="ship_to"),
        keys,
        machines="count(equipment)",
        cases=quantity_total("physical_case_qty"),
    ).filter("machines > 0")

    outlet_window = Window.partitionBy("ship_to").orderBy("fisc_per")
    numbered = outlet_totals.withColumn("position", F.count("*").over(outlet_window))
    last_sale_position = F.max(F.when(F.col("cases") > 0, F.col("position"))).over(
        outlet_window
    )
    return derive_columns(
        numbered,
        cases_per_machine=ratio("cases", "machines"),
        idle_run=F.col("position") - F.zeroifnull(last_sale_position),
    ).drop("position")
