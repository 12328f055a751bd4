"""Tests for the core financial formulas on small inputs with hand-calculated expected values."""

import pytest
from pyspark.errors import PySparkException

from marginflow import rules
from marginflow.functions.arithmetic import exact_product
from marginflow.functions.periods import PeriodRange
from marginflow.operators.comparison import compare_versions
from marginflow.plans.audits import reconciliation
from marginflow.plans.audits.queries import billed_period_summary
from marginflow.plans.ledger import pools
from marginflow.plans.lines import (
    allocated,
    cogs,
    logistics,
    overheads,
    volumes,
    waterfall,
)
from marginflow.plans.reporting import currency, performance
from marginflow.plans.volume import mix
from tests.rows import make_df, table, values

PERIOD = "2024001"


def make_amounts_df(spark, **amounts):
    return make_df(
        spark, ", ".join(f"{name} double" for name in amounts), tuple(amounts.values())
    )


def make_factors_df(spark, *rows):
    columns = "conv_full_case decimal(18,4), conv_to_unit_case decimal(18,4)"
    return make_df(spark, f"material string, fisc_per string, {columns}", *rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_large_sums_never_overflow_silently(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    records = table(
        spark,
        "copa_items",
        "record_id",
        (1,),
        (2,),
        physical_case_qty=6 * 10**14,
        material="m",
        material_type="ZFER",
    )
    assert values(volumes.build_billing_lines(records), "mktg_vol_pc") == [(1.2e15,)]
    sums = make_df(
        spark, "cases decimal(38,3), rate decimal(18,4)", (None, 2), (10**16, 2)
    )
    assert values(
        sums.filter("cases IS NULL").select(exact_product("cases", "rate"))
    ) == [(None,)]
    with pytest.raises(PySparkException, match="too large"):
        sums.select(exact_product("cases", "rate")).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_billed_summary_includes_malformed_periods(spark, configure, tmp_path, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    periods = [("",), (PERIOD,), ("n/a",)]
    for name in ("copa_items", "fiscal_periods"):
        table(spark, name, "fisc_per", *periods).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert values(billed_period_summary(spark, str(tmp_path)), "fisc_per") == periods


def test_revenue_waterfall_from_base_price_to_revenue_after_curve(spark):
    line = make_amounts_df(
        spark,
        net_share=1000,
        excise_from_copa=100,
        base_price_adj=50,
        ipp_discount=-20,
        fixed_disc_oninv=30,
        promo_disc_oninv=10,
        dfr_fixed_disc=8,
        dfr_sales_curve=5,
        dfr_from_rms=-7,
        ipp_equip_rental=3,
        ipp_freight_charge=1,
        other_rev=10,
    )
    columns = (
        "base_price gross_revenue gross_wholesale_price total_disc_oninv total_disc_offinv "
        "nsr_after_curve nsr_before_curve other_rev_non_cust revenue_after_curve"
    )
    assert values(waterfall.with_revenue(line), columns) == [
        (1050, 1080, 1209.6, 40, 20, 1020, 1025, 6, 1030)
    ]


def test_allocated_fact_counts_each_rebate_and_memo_once(spark):
    amounts = dict.fromkeys(allocated.AMOUNTS_TO_ALLOCATE, 0) | {
        "net_share": 1000,
        "var_disc_rms": -30,
        "dmi_rms": -20,
        "rms_total": -50,
        "variable_memo": 4,
        "total_memo": 4,
        "fixed_disc": 6,
        "uploaded_memo": 6,
    }
    line = allocated.with_allocated_revenue(make_amounts_df(spark, **amounts))
    columns = "dfr_variable_disc dfr_dmi dfr_fixed_disc dfr_memos dfr_from_rms nsr_after_curve"
    assert values(line, columns) == [(34, 20, 6, 10, -50, 940)]


def test_concentrate_cost_under_both_incidence_rules(spark):
    cases = [
        (1, "2023012", "share", None),
        (2, "2023012", "share", True),
        (3, PERIOD, "share", None),
        (4, PERIOD, "priced", None),
    ]
    schema = "line_id int, fisc_per string, material string, has_own_terms boolean"
    lines = make_df(spark, schema, *cases).selectExpr(
        "*",
        "10D AS financial_vol_pc",
        "1100D AS gross_revenue",
        "50D AS total_disc_oninv",
        "20D AS dfr_fixed_disc",
        "-10D AS dfr_variable_disc",
        "0D AS dfr_pickup_disc",
        "0D AS dfr_promo_disc",
    )
    rates = make_df(
        spark,
        "material string, fisc_per string, incidence_rate_pc double",
        ("share", "2023012", 0.2),
        ("share", PERIOD, 0.2),
        ("priced", PERIOD, 0),
    ).selectExpr(
        "*",
        "10 AS excise_tax_pc",
        "4 AS commodities_cogs_pc",
        "3 AS conversion_cost_pc",
        "7 AS concentrate_pc",
        "1 AS management_fee_pc",
        "0.5 AS total_cogs_over_under_rate",
    )
    cogs_df = cogs.with_standard_cogs(lines, rates, rates)
    assert values(
        cogs_df, "line_id nka_discount nsr_base_incidence cogs_concentrate"
    ) == [
        (1, 0, 907, 181.4),
        (2, 40, 867, 173.4),
        (3, 0, 920, 184),
        (4, 0, 920, 80),
    ]
    other_columns = (
        "excise_tax_std commodities_std_cost conversion_std_cost cogs_under_over"
    )
    assert set(values(cogs_df, other_columns)) == {(100, 40, 30, 5)}


def test_logistics_pools_are_fully_allocated_with_correct_signs(spark):
    records = table(
        spark,
        "copa_items",
        "material physical_case_qty",
        ("a", 10),
        ("b", 10),
        ("unrated", 5),
        fisc_per=PERIOD,
        plant="p",
        material_type="ZFER",
    )
    rate_cards = make_df(
        spark,
        "material string, plant string, fisc_year int, haulage_rate int, delivery_rate int, "
        "warehouse_rate int",
        ("a", "p", 2024, 1, 2, 1),
        ("b", "p", 2024, 3, 2, None),
    )
    cost_pools = make_df(
        spark,
        "fisc_per string, haulage_pool int, delivery_pool int, warehouse_pool int",
        (PERIOD, 100, 60, 8),
    )
    cost_factors = logistics.cost_factors(records, rate_cards, cost_pools)
    lines = logistics.with_logistics(
        volumes.build_billing_lines(records), rate_cards, cost_factors
    )
    columns = "material haulage_total haulage_under_over delivery_std delivery_total warehouse_total"
    assert values(lines, columns) == [
        ("a", 25, 15, -20, -30, -8),
        ("b", 75, 45, -20, -30, 0),
        ("unrated", 0, 0, 0, 0, 0),
    ]


def test_marketing_pools_reconcile_with_unallocated_amounts(spark):
    curve_centers = rules.CENTRAL_PROFIT_CENTER, rules.MARKETING_CURVE_COST_CENTER
    balances = make_df(
        spark,
        "gl_account string, profit_center string, cost_center string, balance int",
        ("1", "gt", "c", 300),
        ("1", "mt", "c", 100),
        ("1", "shared", "c", 50),
        ("1", "gt", None, 9),
        (rules.MARKETING_CURVE_ACCOUNT, *curve_centers, 40),
    ).selectExpr(
        "*", f"'{PERIOD}' AS fisc_per", f"'{rules.MARKETING_LINE}' AS fs_items"
    )
    business_types = [("gt", "GT"), ("mt", "MT"), ("shared", "xx")]
    sheets = table(
        spark, "lookup_sheets", "code bus_type_ext", *business_types, sheet="pc"
    )
    pools_by_type = pools.marketing_pools(balances, sheets)
    assert values(pools_by_type, "bus_type_ext expense mix_cost curve") == [
        ("GT", 300, 0.75, 30),
        ("MT", 100, 0.25, 10),
        ("xx", 50, 0, 0),
    ]

    mix_df = make_df(
        spark,
        "fisc_per string, customer string, material string, bus_type_ext string",
        (PERIOD, "shop", "m", "GT"),
    ).selectExpr("*", "1D AS mix_gtmt_mktg_uc", "1D AS mix_total_mktg_uc")
    report = reconciliation.reconcile_marketing_to_lines(
        pools.classify_marketing_balances(balances, sheets),
        pools_by_type,
        mix_df,
        mix_df,
    )
    assert values(report, "kind bus_type_ext allocated difference") == [
        ("curve", None, 30, 10),
        ("excluded", None, 0, 9),
        ("pool", "GT", 300, 0),
        ("pool", "MT", 0, 100),
        ("pool", "xx", 50, 0),
    ]


def test_support_cost_is_allocated_by_budget_share(spark):
    name, label = next(iter(rules.CORPORATE_FUNCTIONS.items()))
    support_costs = make_df(
        spark,
        "fisc_per string, support_function string, amount int",
        (PERIOD, label, 200),
        (PERIOD, rules.OTHER_SUBSIDIARIES, 40),
        ("2024002", label, 7),
    )
    shares = make_df(
        spark,
        "fisc_per string, sales_grp string, budget_share double",
        (PERIOD, "S1", 0.25),
        (PERIOD, "S2", 0.75),
    )
    charges = overheads.support_charges(support_costs, shares)
    assert values(charges, f"code {name} other_subs") == [
        ("S1", 50, 10),
        ("S2", 150, 30),
    ]


def test_customer_and_material_shares(spark):
    records = table(
        spark,
        "copa_items",
        "customer material sales_doc_type physical_case_qty",
        ("c1", "a", "ZOR", 10),
        ("c1", "a", "YDME", 10),
        ("c1", "b", "ZOR", 20),
        ("c2", "a", "ZOR", 20),
        ("8991", "a", "ZOR", 500),
        fisc_per=PERIOD,
        material_type="ZFER",
    )
    factors = make_factors_df(spark, ("a", PERIOD, 1, 2), ("b", PERIOD, 0.5, 2))
    shares = mix.compute_customer_material_mix(mix.cell_totals(records), factors)
    columns = "customer material financial_vol_uc mix_total_uc mix_cust_total_uc mix_total_mktg_uc"
    assert values(shares, f"{columns} mix_mat_total_marketing_uc") == [
        ("c1", "a", 20, 0.25, 0.5, 0.4, 0.5),
        ("c1", "b", 20, 0.25, 0.5, 0.2, 1),
        ("c2", "a", 40, 0.5, 1, 0.4, 0.5),
    ]


def test_brand_shares_reset_each_year_and_use_current_period_factors(spark):
    sales = [
        ("a", "2023012", 99),
        ("a", PERIOD, 10),
        ("a", "2024002", 5),
        ("b", "2024002", 10),
    ]
    records = table(spark, "copa_items", "material fisc_per physical_case_qty", *sales)
    materials = table(
        spark,
        "current_materials",
        "material",
        ("a",),
        ("b",),
        material_type="ZFER",
        major_brand="B",
    )
    factors = make_factors_df(
        spark, ("a", PERIOD, 1, 1), ("a", "2024002", 1, 2), ("b", "2024002", 1, 1)
    )
    shares = mix.compute_brand_mix_ytd(records, materials, factors).filter(
        "fisc_year = 2024"
    )
    assert values(shares, "fisc_per material mktg_vol_uc_ytd mix_brand_uc_ytd") == [
        (PERIOD, "a", 10, 1),
        ("2024002", "a", 30, 0.75),
        ("2024002", "b", 10, 0.25),
    ]


def test_inactive_customer_loss_carries_forward_until_year_end(spark):
    fact = make_df(
        spark,
        "customer string, fisc_per string, operating_profit double",
        ("idle", "2023011", -5),
        ("busy", "2023011", -5),
        ("busy", "2023012", 4.996),
        ("busy", PERIOD, -1),
    ).selectExpr(
        "*", "1D AS revenue_after_curve", "1D AS gross_revenue", "1D AS fdm_after_curve"
    )
    periods = make_df(spark, "fisc_per string", ("2023011",), ("2023012",), (PERIOD,))
    result = performance.filter_negative_performance(
        performance.customer_year_to_date(fact, periods)
    )
    assert values(
        result, "fisc_per customer operating_profit negative_op negative_gp"
    ) == [
        ("2023011", "busy", -5, "X", ""),
        ("2023011", "idle", -5, "X", ""),
        ("2023012", "idle", -5, "X", ""),
        (PERIOD, "busy", -1, "X", ""),
    ]


@pytest.mark.parametrize(
    ("billed", "reported"),
    [((3,), (3,)), ((1, 3), (2, 3)), ((1, 6), (2, 3, 4)), ((1,), ())],
)
def test_empty_periods_are_included_only_between_billed_periods(
    spark, billed, reported
):
    def make_periods_df(numbers):
        return make_df(
            spark, "fisc_per string", *((f"202400{number}",) for number in numbers)
        )

    run_range = PeriodRange("2024002", "2024004")
    actual = performance.get_billed_periods(
        make_periods_df(range(1, 7)), make_periods_df(billed), run_range
    )
    assert values(actual) == values(make_periods_df(reported))


def test_uses_only_group_exchange_rate_at_period_start(spark):
    fx_rates = table(
        spark,
        "lookup_sheets",
        "valid_date exchange_rate_type exchange_rate",
        ("2024-01-01", "EURX", 0.016),
        ("2024-01-01", "EURX", 0.017),
        ("2024-01-01", "M", 0.5),
        ("2024-01-30", "EURX", 0.02),
        sheet="fx",
        from_currency="PHP",
        to_currency="EUR",
    )
    period_starts = [(PERIOD, "2024-01-01"), ("2024002", "2024-01-29")]
    calendar = table(spark, "fiscal_periods", "fisc_per period_start", *period_starts)
    assert values(currency.get_period_exchange_rates(fx_rates, calendar)) == [
        (PERIOD, 0.017)
    ]


def test_compares_versions_by_row_and_column(spark):
    old_df = make_df(
        spark,
        "period int, key string, both double, dropped int",
        (1, "a", 10, 1),
        (1, None, 5, 1),
        (1, "b", 1, 1),
        (1, "gone", 2, 1),
    )
    new_df = make_df(
        spark,
        "period int, key string, both double, added double, note string",
        (1, "a", 10.004, 2, ""),
        (1, None, 2, 2, ""),
        (1, "b", 1.5, 2, ""),
        (2, "a", 7, 2, ""),
    )
    assert values(
        compare_versions(old_df, new_df, ["period", "key"], per="period")
    ) == [
        (1, "added", "new", 3, 1, 0, None, None, None, 6),
        (1, "both", "both", 3, 1, 0, 2, 3, 18, 13.504),
        (1, "dropped", "old", 3, 1, 0, None, None, 4, None),
        (2, "added", "new", 0, 0, 1, None, None, None, 2),
        (2, "both", "both", 0, 0, 1, 0, 0, 0, 7),
        (2, "dropped", "old", 0, 0, 1, None, None, 0, None),
    ]
