"""Validate sketch estimates against exact results and the exit cascade against a worked example."""

import math
from bisect import bisect_left, bisect_right

from marginflow.plans.analytics import exits, queries, sales
from tests.compare import connect
from tests.rows import make_df, table, values

EXACT_BUYERS_SQL = """
WITH purchases AS (
  SELECT DISTINCT fisc_per, major_brand, customer
  FROM copa_items JOIN current_materials USING (material)
  WHERE physical_case_qty > 0 AND customer IS NOT NULL AND major_brand IS NOT NULL
)
SELECT DISTINCT fisc_per, major_brand, count(*) OVER (PARTITION BY fisc_per, major_brand),
       count(DISTINCT customer) OVER (PARTITION BY major_brand, left(fisc_per, 4) ORDER BY fisc_per)
FROM purchases ORDER BY ALL
"""
SORTED_PRICES_SQL = """
SELECT fisc_year, material,
       list_sort(list((net_share - coalesce(trade_promo, 0))::DOUBLE / physical_case_qty))
FROM copa_items
WHERE sales_doc_type = 'ZOR' AND material IS NOT NULL AND net_share IS NOT NULL
  AND physical_case_qty > 0
GROUP BY ALL ORDER BY ALL
"""


def test_buyer_estimates_are_exact_at_low_cardinality(spark, untidy):
    exact = connect(untidy).sql(EXACT_BUYERS_SQL).fetchall()
    assert values(queries.approx_buying_outlets(spark, untidy)) == exact


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    materials = table(
        spark, "current_materials", "material major_brand", ("m", "brand")
    )
    records = spark.range(300_000).selectExpr(
        "if(id < 150000, '2024001', '2024002') AS fisc_per",
        "string(id % 200000) AS customer",
        "'m' AS material",
        "1 AS physical_case_qty",
    )
    estimates = values(sales.estimate_distinct_buyers(records, materials))
    for row, exact in zip(
        estimates, [(150_000, 150_000), (150_000, 200_000)], strict=True
    ):
        assert all(math.isclose(a, b, rel_tol=0.03) for a, b in zip(row[2:], exact))
    duplicated_df = records.union(records).repartition(5)
    assert values(sales.estimate_distinct_buyers(duplicated_df, materials)) == estimates


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, untidy):
    groups = connect(untidy).sql(SORTED_PRICES_SQL).fetchall()
    estimates = values(queries.approx_net_price_quantiles(spark, untidy))
    for (*key, prices), row in zip(groups, estimates, strict=True):
        assert row[:3] == (*key, len(prices))
        for quantile, price in zip(sales.PRICE_QUANTILES.values(), row[3:]):
            first = bisect_left(prices, price - 1e-6) + 1
            last = bisect_right(prices, price + 1e-6)
            rank_tolerance = 0.001 * len(prices) + 1
            assert first <= last
            assert (
                first - rank_tolerance
                <= quantile * len(prices)
                <= last + rank_tolerance
            )


def test_exit_cascade_runs_in_rounds_independently_per_year(spark):
    fact = make_df(
        spark,
        "fisc_per string, customer string, fdm_after_curve double, mktg_vol_uc double, tme double",
        ("2023001", None, 0, 0, 120),
        ("2023001", "a", 20, 1, 0),
        ("2023001", "b", 35, 1, 0),
        ("2023002", "c", 60, 1, 0),
        ("2023002", "d", 500, 1, 0),
        ("2023002", "idle", -9, 0, 0),
        ("2024001", "a", 1, 1, 10),
        ("2024001", "b", 6, 1, 0),
    ).selectExpr("*", "0D AS selling_expenses", "0D AS cold_drink_operations")
    assert values(
        exits.simulate_exit_cascade(fact), "fisc_year customer exit_round final_rate"
    ) == [
        (2023, "a", 1, 30),
        (2023, "b", 2, 40),
        (2023, "c", None, 60),
        (2023, "d", None, 60),
        (2024, "a", 1, 5),
        (2024, "b", 2, 10),
    ]
