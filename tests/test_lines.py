"""Tests for billing lines and their cost and discount allocations."""

import pytest
from pyspark.sql import functions as F

from marginflow import rules
from marginflow.plans import jobs
from marginflow.plans.audits.queries import fact_version_compare
from marginflow.plans.costing import standard
from marginflow.plans.equipment import allocation
from marginflow.plans.lines import discounts, overheads, volumes
from marginflow.plans.pricing import conditions
from marginflow.plans.volume import mix
from marginflow.specs import spec_sql
from tests.compare import assert_matches_sql
from tests.rows import make_df, table, values


@pytest.fixture
def costs(spark):
    versions = table(
        spark,
        "standard_cogs",
        "material conv_full_case conv_to_unit_case",
        ("cola", "0.1", 3),
        fisc_year=2024,
        start_at="2024-01-01",
    )
    calendar = table(
        spark,
        "fiscal_periods",
        "fisc_per fisc_year period_end",
        ("2024001", 2024, "2024-01-26"),
    )
    return standard.costs_at_period_end(versions, calendar)


def test_line_mix_is_volume_weighted_or_split_evenly_without_volume(spark, costs):
    records = table(
        spark,
        "copa_items",
        "record_id ref_docnum customer material physical_case_qty",
        (1, 1, "plain", "cola", 1),
        (2, 2, "plain", "cola", 2),
        (3, 2, "plain", "cola", 1),
        (4, 3, None, "cola", "0.1"),
        (5, 4, None, "cola", "0.2"),
        (6, 5, None, "cola", "-0.3"),
        (7, 6, "plain", "uncosted", 9),
        (8, 7, "plain", "uncosted", 1),
        fisc_per="2024001",
        material_type="ZFER",
    )
    hot_groups = volumes.hot_cells(mix.cell_totals(records))
    lines = volumes.with_volumes(
        volumes.build_billing_lines(records), costs, hot_groups
    )
    assert dict(values(lines, "line_id line_vol_mix")) == pytest.approx(
        {1: 0.25, 2: 0.75, 4: 1 / 3, 5: 1 / 3, 6: 1 / 3, 7: 0.5, 8: 0.5}
    )


def test_conditions_match_by_document_before_the_cutover_and_by_item_after(spark):
    common_fields = {"customer": "c", "material": "m", "plant": "p", "sales_docnum": 9}
    items = table(
        spark,
        "billing_items",
        "fisc_per bill_docnum bill_itemnum sales_itemnum",
        ("2024003", 1, 1, 10),
        ("2024003", 1, 2, 20),
        ("2024004", 2, 1, 10),
        ("2024004", 2, 2, None),
        posting_status="C",
        **common_fields,
    )
    billing_conditions = table(
        spark,
        "billing_conditions",
        "bill_docnum bill_itemnum",
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        condition_type="ZA01",
        condition_val=112,
        material="m",
        profit_center="pc",
    )
    records = table(
        spark,
        "copa_items",
        "record_id fisc_per ref_docnum sales_itemnum",
        (1, "2024003", 1, None),
        (2, "2024004", 2, 10),
        (3, "2024004", 2, None),
        material_type="ZFER",
        profit_center="pc",
        **common_fields,
    )
    totals = conditions.invoice_totals(
        conditions.item_amounts(items, billing_conditions)
    )
    lines = discounts.with_invoice_conditions(
        volumes.build_billing_lines(records), totals
    )
    assert values(lines, "line_id variable_disc_oninv") == [(1, 200), (2, 100), (3, 0)]


def test_selling_pools_are_allocated_from_their_lowest_assigned_level(spark, costs):
    outlets = table(
        spark,
        "current_outlets",
        "customer bus_type_ext trade_grp sales_grp",
        ("a", "GT", "T1", "S1"),
        ("b", "GT", "T1", "S2"),
        ("c", "GT", "T2", None),
    )
    records = table(
        spark,
        "copa_items",
        "customer",
        *"abcd",
        fisc_per="2024001",
        material="cola",
        physical_case_qty=1,
    )
    pools = make_df(
        spark,
        "bus_type_ext string, trade_grp string, sales_grp string, sell_exp decimal(38,2)",
        ("GT", "T1", "S1", 1),
        ("GT", "T1", "xx", 20),
        ("GT", "xx", "xx", 300),
        ("xx", "xx", "xx", 4000),
        ("GT", "T2", None, 99),
        ("GT", "T1", "unsold", 99),
    ).withColumn("fisc_per", F.lit("2024001"))
    charges = overheads.combine_charges(overheads.selling_charges(pools))
    allocated = overheads.cascade(
        mix.compute_sales_hierarchy_mix(records, outlets, costs), charges
    )
    expected = [("a", 1111), ("b", 1110), ("c", 1100), ("d", 1000)]
    assert values(allocated, "customer selling_expenses") == expected


def test_equipment_costs_are_allocated_by_status_and_cost_center(spark):
    in_trade = rules.IN_TRADE
    idle = rules.NOT_IN_TRADE
    cooler = rules.NON_VENDING
    equipment = table(
        spark,
        "cdo_history",
        "equipment object_type_group status_group_1 cost_center",
        (1, cooler, in_trade, None),
        (1, cooler, in_trade, None),
        (2, rules.VENDING, idle, "own"),
        (3, cooler, idle, "own"),
        (4, cooler, idle, "shared"),
        (5, cooler, idle, "unmapped"),
        (6, cooler, idle, "nobody"),
        (7, cooler, "Scrapped", None),
        fisc_per="2024001",
        ship_to="shop",
    )
    sheets = table(
        spark,
        "lookup_sheets",
        "code sales_grp sales_grp_desc",
        ("own", "S1", None),
        ("shared", "xx", "L2 Allocation"),
        ("nobody", "xx", None),
        sheet="cc",
    )
    pools = make_df(
        spark,
        "fisc_per string, object_type_group string, cdo_cost decimal(38,2)",
        ("2024001", cooler, 60),
    )
    shares = make_df(
        spark,
        "fisc_per string, sales_grp string, budget_share double",
        ("2024001", "S1", 0.25),
        ("2024001", "S2", 0.75),
    )
    counts = allocation.piece_counts(equipment)
    result = allocation.allocate_equipment_costs(
        counts, allocation.compute_unit_rates(pools, counts), shares, sheets
    )
    assert values(result, "customer equipment_count cdo_cost") == [
        ("OD", 1, 0),
        ("S1", 1.5, 15),
        ("S2", 1.5, 15),
        ("shop", 1, 10),
    ]


class TestAllocatedFact:
    @pytest.fixture(scope="class")
    @classmethod
    def fact(cls, spark, untidy):
        return jobs.ALLOCATED_FACT.trial(spark, untidy)

    def test_line_amounts_match_individual_allocations(self, fact, untidy):
        expected = f"""
            SELECT line_id, s.ipp_discount, s.dfr_sales_curve,
                   off_invoice_disc + memo_disc + s.dfr_sales_curve - dfr_from_rms
                     AS total_disc_offinv,
                   support_services, tme, selling_expenses
            FROM ({spec_sql("line_mix_discount_allocation")}) s
            JOIN ({spec_sql("line_net_revenue")}) USING (line_id)
            JOIN ({spec_sql("support_service_allocation")}) USING (line_id)
            JOIN ({spec_sql("trade_marketing_allocation")}) USING (line_id)
            JOIN ({spec_sql("selling_expense_allocation")}) USING (line_id)"""
        lines = fact.filter("source = 'line'").select(
            "line_id",
            "ipp_discount",
            "dfr_sales_curve",
            "total_disc_offinv",
            "support_services",
            "tme",
            "selling_expenses",
        )
        assert_matches_sql(lines, expected, untidy)

    @pytest.mark.parametrize(
        ("measure", "statement", "amount"),
        [
            ("support_services", "support_service_pools", "amount"),
            ("ipp_discount", "price_adjustment_totals", "ipp_discount"),
            ("dfr_fallout", "off_invoice_discount_totals", "fallout"),
            ("dfr_sales_curve", "ledger_period_pools", "-sales_curve"),
            ("gross_revenue", "line_fact", "gross_revenue"),
        ],
    )
    def test_period_totals_reconcile_with_source(
        self, fact, untidy, measure, statement, amount
    ):
        totals = fact.groupBy("fisc_per").agg(F.sum(measure).alias("total"))
        expected = f"""
            SELECT fisc_per, sum({amount})::DOUBLE AS total FROM ({spec_sql(statement)})
            GROUP BY ALL HAVING abs(total) > 0.001"""
        assert_matches_sql(totals.filter("abs(total) > 0.001"), expected, untidy)

    def test_memo_totals_equal_uploaded_plus_billed_memos(self, fact, untidy):
        totals = fact.groupBy("fisc_per").agg(F.sum("dfr_memos").alias("total"))
        expected = f"""
            SELECT fisc_per, sum(amount)::DOUBLE AS total
            FROM (SELECT fisc_per, -amount AS amount FROM finance_feeds WHERE feed = 'memo'
                  UNION ALL SELECT fisc_per, total_memo FROM ({spec_sql("memo_condition_totals")}))
            GROUP BY ALL HAVING abs(total) > 0.001"""
        assert_matches_sql(totals.filter("abs(total) > 0.001"), expected, untidy)

    def test_operating_profit_deducts_support_costs(self, fact):
        difference = "fdm_after_curve - tme - selling_expenses - support_services - operating_profit"
        assert fact.filter(
            f"operating_profit IS NULL OR abs({difference}) > 1e-6"
        ).isEmpty()

    def test_gross_revenue_matches_standard_fact(self, spark, small):
        report = fact_version_compare(spark, small).filter(
            "column_name = 'gross_revenue'"
        )
        expected = f"""
            SELECT fisc_per, count_if(source NOT IN ('ipp', 'discount', 'cdo'))::BIGINT AS paired_rows,
                   fsum(gross_revenue) AS old_total, old_total AS new_total
            FROM ({spec_sql("line_fact")}) GROUP BY fisc_per"""
        actual = report.select("fisc_per", "paired_rows", "old_total", "new_total")
        assert_matches_sql(actual, expected, small)
