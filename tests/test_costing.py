"""Tests for standard cost versions and variances using handwritten rows."""

import pytest

from marginflow.plans.costing import standard, variances
from tests.rows import make_df, table, values


@pytest.fixture
def calendar(spark):
    return table(
        spark,
        "fiscal_periods",
        "fisc_per fisc_year period_end",
        ("2023012", 2023, "2023-12-31"),
        ("2024001", 2024, "2024-01-26"),
        ("2024002", 2024, "2024-02-23"),
    )


def test_selects_latest_version_valid_at_period_end(spark, calendar):
    versions = table(
        spark,
        "standard_cogs",
        "material start_at end_at total_cogs_pc",
        ("handover", "2024-01-01", "2024-01-26", 1),
        ("handover", "2024-01-26", None, 2),
        ("expired", "2024-01-01", "2024-01-26", None),
        ("future", "2024-02-24", None, 4),
        fisc_year=2024,
    )
    costs = standard.costs_at_period_end(versions, calendar)
    assert values(costs, "material fisc_per total_cogs_pc") == [
        ("expired", "2024001", 0),
        ("handover", "2024001", 2),
        ("handover", "2024002", 2),
    ]


def test_allocates_variances_by_standard_cost_and_switches_concentrate_basis(
    spark, calendar
):
    periods = ("2023012", "2024001")
    versions = table(
        spark,
        "standard_cogs",
        "fisc_year material concentrate_pc concentrate_support_pc resin_pc",
        *(
            (year, *rates)
            for year in (2023, 2024)
            for rates in [("a", 1, 5, 2), ("b", 3, 0, -2)]
        ),
        start_at="2023-01-01",
    )
    records = table(
        spark,
        "copa_items",
        "fisc_per material",
        *((p, m) for p in periods for m in "ab"),
        material_type="ZFER",
        sales_doc_type="ZOR",
        physical_case_qty=10,
    )
    feeds = table(
        spark,
        "finance_feeds",
        "fisc_per component",
        *(
            (period, component)
            for period in periods
            for component in ("concentrate", "resin")
        ),
        feed="ppv",
        amount=100,
    )
    empty_brand_mix = make_df(
        spark,
        "fisc_per string, material string, major_brand string, mix_brand_uc_ytd double",
    )
    material_costs = variances.material_costs(
        variances.material_volumes(records),
        standard.costs_at_period_end(versions, calendar),
        feeds,
        empty_brand_mix,
        components=["resin", "concentrate"],
    )
    result = variances.unpivot_components(material_costs)
    assert values(
        result.filter("component = 'concentrate'"), "fisc_per material ppv cogs_rate"
    ) == [
        ("2023012", "a", 25, 3.5),
        ("2023012", "b", 75, 10.5),
        ("2024001", "a", 100, 11),
        ("2024001", "b", 0, 3),
    ]
    # Resin's standard cost nets to zero, so its variance has no allocation basis.
    assert (
        values(result.filter("component <> 'concentrate'"), "mix ppv") == [(0, 0)] * 4
    )
