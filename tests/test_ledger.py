"""Tests for ledger rules using handwritten postings."""

from marginflow import rules
from marginflow.plans.audits.sampling import monetary_unit_sample
from marginflow.plans.ledger import balances, pools
from marginflow.plans.ledger.classification import with_classification
from tests.rows import make_df, table, values


def test_identical_balances_are_deduplicated_across_ledgers(spark):
    headers = table(
        spark,
        "gl_header",
        "acc_docnum doc_type doc_status",
        (1, "SA", None),
        (2, "SA", "L"),
        (3, "SA", "D"),
        (4, "LV", None),
        (5, None, None),
        fisc_year=2024,
        fisc_per="2024001",
        comp_code="1215",
    )
    postings = table(
        spark,
        "gl_items",
        "acc_docnum ledger gl_account balance",
        (1, "0L", "800000001", 10),
        (2, "L1", "800000001", 10),
        (1, "0L", "800000002", 10),
        (2, "L1", "800000002", 7),
        (1, "0L", "100000000", 99),
        (2, "0L", "800000003", 99),
        (3, "0L", "800000003", 99),
        (4, "0L", "800000003", 99),
        (5, "0L", "800000003", 99),
        fisc_year=2024,
    )
    pivoted_df = balances.pivot_ledger_balances(
        balances.valid_postings(headers, postings)
    )
    result = balances.build_classified_balances(
        pivoted_df, table(spark, "lookup_sheets", "code")
    )
    assert values(result, "gl_account balance") == [
        ("800000001", 10),
        ("800000002", 17),
    ]


def test_rules_apply_in_order_of_precedence(spark):
    sheets = table(
        spark,
        "lookup_sheets",
        "sheet code class_per_bi functional_reporting new_pl",
        ("gl", "by_area", "FA", None, None),
        ("gl", "office", "HO Allocated Cost\N{NO-BREAK SPACE}", None, None),
        ("cc", "blank", None, None, None),
        ("pc", "fleet", None, None, "TU"),
        ("fa", "B23", "Transport", "TRANSPORT", None),
    )
    codes = make_df(
        spark,
        "n int, gl_account string, cost_center string, profit_center string, func_area string",
        (1, "by_area", None, "fleet", None),
        (2, "by_area", "blank", "fleet", None),
        (3, "office", None, "fleet", None),
        (4, "865101000", "blank", rules.CENTRAL_PROFIT_CENTER, None),
        (5, "by_area", None, None, "B99"),
    )
    assert values(
        with_classification(codes, sheets),
        "n operating_unit fs_hierarchy_1 function fs_items",
    ) == [
        (1, "TU", "Transport", "TRANSPORT", rules.TRANSPORT_LINE),
        (2, "TU", "Transport", None, rules.SUPPORT_LINE),
        (3, "TU", "HO Allocated Cost", "HO ALLOCATED COST", rules.COGS_LINE),
        (4, "CU", "UNASSIGNED", "COMMERCIAL", rules.COMMERCIAL_LINE),
        (5, "OTHER", None, "OTHER", rules.SUPPORT_LINE),
    ]


def test_haulage_pool_requires_both_cost_types_and_handles_non_numeric_accounts(spark):
    headers = table(
        spark,
        "gl_header",
        "acc_docnum fisc_per",
        (1, "2024001"),
        (2, "2024002"),
        fisc_year=2024,
        comp_code="1215",
    )
    postings = table(
        spark,
        "gl_items",
        "acc_docnum gl_account profit_center balance",
        (1, "710306230", None, 5),
        (1, "800000000", "PH1215A082", 3),
        (1, "80000000X", "PH1215A082", 99),
        (1, "800000000", "PH1215A090", 99),
        (2, "710306230", None, 99),
        fisc_year=2024,
        comp_code="1215",
        ledger="0L",
        func_area="B32",
    )
    assert values(pools.haulage_pool(headers, postings)) == [("2024001", 5, 3, 8)]


def test_sampling_point_on_boundary_selects_preceding_debit(spark):
    postings = table(
        spark,
        "gl_items",
        "acc_docnum debit_amount",
        (1, "0.50"),
        (1, "0.50"),
        (2, "0.99"),
        (3, "98.51"),
        (4, 0),
        (5, None),
        fisc_year=2024,
        comp_code="1215",
        ledger="0L",
        item_num=1,
    )
    assert values(monetary_unit_sample(postings), "acc_docnum hits") == [
        (1, 1),
        (3, 99),
    ]
