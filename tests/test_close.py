"""Tests for the period close: runs by period range or date, reruns and failure recovery."""

import logging
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marginflow.functions.periods import InvalidPeriodError, PeriodRange
from marginflow.operators.quality import DataQualityError
from marginflow.plans import jobs, tables
from marginflow.plans.books import Books
from marginflow.plans.close import CONTROL_COLUMNS, run_close
from marginflow.plans.lines import cogs
from marginflow.plans.lines.fact import FACT_KEY, FACT_MEASURES, STATEMENT_MEASURES
from marginflow.plans.reporting.long_form import ALL_ITEMS, EQUIPMENT_ITEM, FACT_ITEMS
from marginflow.sources.inputs import Inputs
from marginflow.sources.warehouse import MissingTableError, Table, Warehouse
from marginflow.specs import spec_sql
from tests.compare import assert_matches_sql
from tests.rows import values


def closed_periods_sql(
    spec_name: str, columns: str = "*", since: str = "2023001"
) -> str:
    base_sql = spec_sql(spec_name)
    return f"SELECT {columns} FROM ({base_sql}) WHERE fisc_per BETWEEN '{since}' AND '2024005'"


@pytest.fixture(scope="module")
def inputs(spark, small):
    return Inputs(spark, small)


@pytest.fixture(scope="module")
def closed(spark, inputs):
    """Close through 2024003, then interrupt and rerun a close from 2024002 to 2024005."""
    warehouse = Warehouse.scratch(spark)
    run_close(inputs, warehouse, "2023001", "2024003")
    replace_periods = Table.replace_periods

    def interrupt_after_material_costs(table, *args, **partition):
        replace_periods(table, *args, **partition)
        if table.spec is tables.VOL_MIX_MATERIAL:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_periods", interrupt_after_material_costs)
        run_close(inputs, warehouse, "2024002", "2024005")
    run_close(inputs, warehouse, "2024002", "2024005")
    return warehouse


@pytest.mark.parametrize("name", CONTROL_COLUMNS)
def test_incremental_close_with_restart_matches_full_close(closed, small, name):
    control = (
        F.zeroifnull(F.sum(CONTROL_COLUMNS[name])).cast("double").alias("control_total")
    )
    totals = (
        closed.read(name)
        .groupBy("fisc_per")
        .agg(F.count("*").alias("row_count"), control)
    )
    # The negative performance table is fully overwritten, so it has only the last run's periods.
    since = "2024002" if name == "negative_customer_performance" else "2023001"
    expected = closed_periods_sql(
        "close_control_totals", "* EXCLUDE (table_name)", since
    )
    assert_matches_sql(totals, f"{expected} AND table_name = '{name}'", small)


def test_management_statement_covers_every_closed_period(closed, small):
    expected = closed_periods_sql("management_statement")
    assert_matches_sql(closed.read("management_statement"), expected, small)


def test_view_exposes_all_master_data_attributes(closed, inputs):
    view = closed.read(jobs.NEGATIVE_PERFORMANCE_VIEW)
    master_columns = {
        *inputs.outlets.columns,
        *inputs.materials.columns,
        *inputs.calendar.columns,
    }
    assert master_columns - {"plant"} | {"outlet_plant", "outlet_trade_grp"} <= set(
        view.columns
    )
    assert not view.isEmpty()


def test_every_published_column_has_a_comment():
    for spec in tables.PUBLISHED_TABLES.values():
        assert [
            f.name for f in spec.commented_fields() if "comment" not in f.metadata
        ] == []


def test_material_table_has_each_component_as_decimal_columns(closed, small):
    costs = closed.read("vol_mix_material")
    assert {dtype for _, dtype in costs.drop("fisc_per", "material").dtypes} == {
        "decimal(38,18)"
    }
    resin = costs.selectExpr(
        "fisc_per", "material", "double(ppv_resin) AS ppv", "double(cogs_resin) AS cogs"
    )
    expected = closed_periods_sql(
        "material_component_costs", "fisc_per, material, ppv, cogs"
    )
    assert_matches_sql(resin, f"{expected} AND component = 'resin'", small)


def test_fact_has_each_component_as_a_column(closed, small):
    lines = closed.read("line_fact").filter("source = 'line'")
    expected = f"""
        SELECT line_id, coalesce(v.financial_vol_pc * cogs_rate, 0) AS cogs_cans_total
        FROM ({closed_periods_sql("line_volumes")}) v
        LEFT JOIN ({closed_periods_sql("material_component_costs")} AND component = 'cans')
          USING (fisc_per, material)"""
    assert_matches_sql(lines.select("line_id", "cogs_cans_total"), expected, small)


def test_fact_has_no_null_measures_and_subtotals_reconcile(closed):
    packaging = cogs.SUBTOTALS["cogs_packaging_materials_total"]
    identities = {
        "cogs_packaging_materials_total": " + ".join(
            cogs.COMPONENT_TOTALS[c] for c in packaging
        ),
        "gross_revenue": "base_price + base_price_adj_w_ipp",
        "mktg_vol_fpc": "financial_vol_fpc + free_goods_vol_fpc",
    }
    violations = [
        f"abs({total} - ({parts})) > 1e-6" for total, parts in identities.items()
    ]
    violations += [f"{measure} IS NULL" for measure in FACT_MEASURES]
    assert (
        closed.read("line_fact").filter(f"true IN ({', '.join(violations)})").isEmpty()
    )


def test_hierarchy_volumes_sum_to_sales_group_totals(closed):
    groups = closed.read("vol_mix_sales_hierarchy").groupBy("fisc_per", "sales_grp")
    diffs = groups.agg(
        F.expr("abs(sum(marketing_vol_uc) - max(salesgrp_mktg_uc)) AS gap")
    )
    assert diffs.agg(F.max("gap")).first()[0] < 1e-6


def test_long_statement_supports_custom_measures(closed, inputs, warehouse):
    books = Books(inputs.over(PeriodRange("2024001", "2024001")), closed)
    statement_df = jobs.build_long_statement_job(FACT_ITEMS).publish(books, warehouse)
    items = statement_df.groupBy("profit_loss_item", "profit_loss_component")
    actual = {
        item: (component, row_count)
        for item, component, row_count in values(items.count())
    }
    fact_row_count = books.written("line_fact", "source").count()
    assert set(actual) == set(FACT_MEASURES) - {EQUIPMENT_ITEM}
    assert actual["free_goods_vol_fpc"] == ("Volume", fact_row_count)
    assert actual["base_price"] == ("Gross Revenue", fact_row_count)


def test_equipment_statement_is_idempotent_and_preserves_other_items(
    closed, inputs, warehouse
):
    books = Books(inputs.over(PeriodRange("2024001", "2024002")), closed)
    other_row_count = jobs.LONG_STATEMENT.publish(books, warehouse).count()
    first_run = values(
        jobs.EQUIPMENT_STATEMENT.publish(books, warehouse), "fisc_per customer"
    )
    second_run = values(
        jobs.EQUIPMENT_STATEMENT.publish(books, warehouse), "fisc_per customer"
    )
    jobs.LONG_STATEMENT.publish(books, warehouse)
    assert first_run == second_run != []
    assert warehouse.read("pnl_long").count() == other_row_count + len(first_run)


def test_all_items_and_equipment_jobs_do_not_double_count_cost(
    closed, inputs, warehouse
):
    books = Books(inputs.over(PeriodRange("2024001", "2024001")), closed)
    allocated = (
        books.written("equipment_cost_allocation").agg(F.sum("cdo_cost")).first()[0]
    )
    all_items = jobs.build_long_statement_job(ALL_ITEMS)
    for order in (
        (all_items, jobs.EQUIPMENT_STATEMENT),
        (jobs.EQUIPMENT_STATEMENT, all_items),
    ):
        for job in order:
            job.publish(books, warehouse)
        equipment_df = warehouse.read("pnl_long").filter(
            F.col("profit_loss_item") == EQUIPMENT_ITEM
        )
        assert equipment_df.agg(F.sum("amount_lc")).first()[0] == pytest.approx(
            allocated
        )
    assert len(ALL_ITEMS) == 121
    with pytest.raises(ValueError, match="equipment_pnl_rows alone"):
        jobs.build_long_statement_job(["tme", EQUIPMENT_ITEM])


def test_failed_run_preserves_negative_performance_table_and_view(closed, inputs):
    names = ("negative_customer_performance", jobs.NEGATIVE_PERFORMANCE_VIEW)
    counts_before = [closed.read(name).count() for name in names]
    failing_df = closed.read(names[0]).withColumn(
        "customer", F.expr("string(raise_error('stop'))")
    )
    with pytest.raises(PySparkException):
        replace(jobs.NEGATIVE_PERFORMANCE, compute=lambda _: failing_df).publish(
            Books(inputs, closed), closed
        )
    assert [closed.read(name).count() for name in names] == counts_before


def test_jobs_default_to_as_of_period_and_equipment_to_prior_period(
    inputs, warehouse, caplog
):
    balances = jobs.GL_BALANCES.run(inputs, warehouse, as_of=date(2024, 1, 20))
    with caplog.at_level(logging.INFO, "marginflow"):
        equipment = jobs.EQUIPMENT_COSTS.run(inputs, warehouse, as_of=date(2024, 2, 20))
    for df in (balances, equipment):
        assert values(df.select("fisc_per").distinct()) == [("2024001",)]
    assert "cost_diff" in caplog.text


def test_job_raises_when_upstream_table_is_missing(inputs, warehouse):
    with pytest.raises(MissingTableError, match="gl_balances"):
        jobs.EQUIPMENT_COSTS.run(inputs, warehouse, "2024001", "2024001")


def test_builds_single_fact_period_from_reopened_warehouse(
    spark, closed, inputs, small
):
    reopened = Warehouse(spark, f"{closed.database}_reopened", closed.folder)
    books = Books(inputs.over(PeriodRange("2024005", "2024005")), reopened)
    fact = jobs.LINE_FACT.publish(books, Warehouse.scratch(spark))
    expected = closed_periods_sql("line_fact", since="2024005")
    assert_matches_sql(fact.select(*FACT_KEY, *STATEMENT_MEASURES), expected, small)


@pytest.mark.parametrize(
    ("arguments", "refusal"),
    [
        ({"start": "2024005", "end": "2024001"}, InvalidPeriodError),
        (
            {"start": "2023001", "end": "2024012", "refuse_cost_overlaps": True},
            DataQualityError,
        ),
    ],
)
def test_close_writes_nothing_when_validation_fails(
    spark, inputs, warehouse, arguments, refusal
):
    with pytest.raises(refusal):
        run_close(inputs, warehouse, **arguments)
    assert not spark.catalog.tableExists(f"{warehouse.database}.gl_balances")
