"""Tests for generic operators against brute-force results, with and without skew handling."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginflow import settings
from marginflow.concurrency import once, run_concurrently
from marginflow.functions.arithmetic import exact_product
from marginflow.functions.text import (
    NO_BREAK_SPACE,
    ZERO_WIDTH_SPACE,
    clean_text,
    parse_numeric_code,
)
from marginflow.operators.columns import (
    derive_columns,
    normalise_decimals,
    prefixed_sums,
    unpivot,
)
from marginflow.operators.hierarchy import find_ancestors
from marginflow.operators.joins import lookup, lookup_small
from marginflow.operators.quality import find_duplicate_keys, null_counts
from marginflow.operators.running import (
    number_rows,
    running_totals,
    sliced_running_totals,
)
from marginflow.operators.skew import HotGroups, with_group_totals
from marginflow.sources.scratch import stage
from tests.rows import make_df, values

_random = random.Random(7)
# About a third of the rows share one hot key, and another third have a null key.
SKEWED_ROWS = [
    (
        _random.choice(["hot", None, f"k{_random.randrange(60)}"]),
        n,
        _random.randint(-9, 9),
    )
    for n in range(600)
]


@pytest.fixture(scope="module")
def skewed(spark):
    return stage(
        make_df(spark, "key string, id int, amount int", *SKEWED_ROWS), "skewed"
    )


@pytest.fixture(params=["40", "100000"], ids=["split", "whole"])
def group_limit(request, configure):
    configure({settings.MAX_GROUP_ROWS: request.param})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def expected_running_totals() -> dict[int, int]:
    totals = {}
    for _, group in groupby(
        sorted(SKEWED_ROWS, key=lambda row: row[0] or ""), key=lambda row: row[0]
    ):
        _, ids, amounts = zip(*group)
        totals |= zip(ids, accumulate(amounts))
    return totals


def test_only_large_groups_are_detected_as_hot(skewed, configure):
    configure({settings.MAX_GROUP_ROWS: "40"})
    assert values(HotGroups.find(skewed, ["key"]).slices, "key") == [(None,), ("hot",)]


@pytest.mark.usefixtures("group_limit")
def test_group_totals_with_lookup_tables(spark, skewed):
    lookup_df = make_df(
        spark, "key string, label string", ("hot", "H"), ("k1", "one"), (None, "never")
    )
    hot_groups = HotGroups.find(skewed, ["key"])
    result = with_group_totals(
        skewed, hot_groups, "id", {"whole": F.sum("amount")}, [lookup_df]
    )
    totals = Counter()
    for key, _, amount in SKEWED_ROWS:
        totals[key] += amount
    labels = {"hot": "H", "k1": "one"}
    assert values(result, "id whole label") == [
        (n, totals[k], labels.get(k)) for k, n, _ in SKEWED_ROWS
    ]


@pytest.mark.usefixtures("group_limit")
def test_running_totals(skewed):
    hot_groups = HotGroups.find(skewed, ["key"])
    result = running_totals(skewed, hot_groups, ["id"], {"so_far": F.col("amount")})
    assert dict(values(result, "id so_far")) == expected_running_totals()


@pytest.mark.usefixtures("group_limit")
def test_sliced_running_totals_without_partition_keys_in_descending_order(skewed):
    result = sliced_running_totals(skewed, [], [F.desc("id")], {"rank": F.lit(1)})
    assert values(result, "id rank rank_total") == [
        (n, 600 - n, 600) for n in range(600)
    ]


@pytest.mark.usefixtures("group_limit")
def test_duplicate_rows_are_numbered_without_gaps(skewed):
    numbered = values(
        number_rows(skewed.drop("id"), ["key"], ["amount"]), "key amount row_num"
    )
    assert [row[:2] for row in numbered] == values(skewed, "key amount")
    for _, group in groupby(numbered, key=lambda row: row[0]):
        row_numbers = [row[2] for row in group]
        assert row_numbers == list(range(1, len(row_numbers) + 1))


@pytest.mark.parametrize("join", [lookup, lookup_small])
def test_null_safe_join_is_opt_in(spark, join):
    df = make_df(spark, "key string", (None,), ("",), ("a",))
    lookup_df = make_df(spark, "key string, found int", (None, 0), ("a", 1))
    assert values(join(df, lookup_df, ["key"])) == [(None, None), ("", None), ("a", 1)]
    assert values(join(df, lookup_df, ["key"], nulls_match=True)) == [
        (None, 0),
        ("", None),
        ("a", 1),
    ]


def test_find_ancestors_handles_deep_chains_cycles_and_orphans(spark):
    parents = {f"n{i}": f"n{i + 1}" for i in range(130)}
    parents |= {"a": "b", "b": "c", "c": "a", "tail": "a", "self": "self", "root": None}
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
            chain.append(parents[chain[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(chain)
        ]
    nodes = make_df(spark, "node string, parent string", *parents.items())
    assert values(find_ancestors(nodes)) == sorted(expected)


def test_derived_columns_can_reference_input_and_earlier_derived_columns(spark):
    result = derive_columns(
        make_df(spark, "a int", (1,)), a="a + 10", b="a + 1", c=F.col("b") * 2
    )
    assert values(result, "a b c") == [(11, 2, 4)]


def test_decimal_columns_are_detected_from_schema(spark):
    df = make_df(
        spark, "k string, n int, x decimal(9,3)", ("a", 1, "0.125"), ("b", 2, None)
    )
    totals = prefixed_sums(df, ["k"], "sum")
    assert totals.dtypes == [("k", "string"), ("sum_x", "decimal(38,3)")]
    assert values(totals) == [("a", 0.125), ("b", 0)]
    dtypes = normalise_decimals(df, DecimalType(20, 5)).dtypes
    assert dtypes == [("k", "string"), ("n", "int"), ("x", "decimal(20,5)")]


def test_exact_product_preserves_decimal_precision(spark):
    df = make_df(
        spark, "cases decimal(38,3), rate decimal(18,8)", ("0.001", "0.00000001")
    )
    assert df.select(exact_product("cases", "rate")).first()[0] == Decimal("1e-11")


def test_unpivot_preserves_nulls(spark):
    df = make_df(spark, "id int, x int, y int", (1, 5, None))
    assert values(unpivot(df, ["id"], ["x", "y"])) == [(1, "x", 5), (1, "y", None)]


def test_quality_checks(spark):
    df = make_df(spark, "a string, b int", (None, 1), (None, 2), ("", 0), ("x", None))
    assert values(find_duplicate_keys(df, ["a"])) == [(None, 2)]
    assert values(null_counts(df)) == [("a", 4, 2, 0.5), ("b", 4, 1, 0.25)]
    assert values(null_counts(df.filter("false"), ["b"])) == [("b", 0, 0, None)]


def test_text_cleaning_and_numeric_codes(spark):
    # Synthetic, deliberately malformed strings.
    expected = f"\ta  b{NO_BREAK_SPACE}"
    texts = make_df(
        spark, "text string", (f"{ZERO_WIDTH_SPACE} {expected} {ZERO_WIDTH_SPACE} ",)
    )
    assert texts.select(clean_text("text")).first()[0] == expected
    codes = make_df(
        spark, "code string", ("007",), ("7\n",), (" 7",), ("7A",), ("9" * 30,)
    )
    assert [row[0] for row in codes.select(parse_numeric_code("code")).collect()] == [
        7,
        *[None] * 4,
    ]


def test_concurrent_callers_share_one_computation(spark):
    class Source:
        calls = 0

        @once
        def result(self):
            self.calls += 1
            return spark.range(3).count()

    source = Source()
    assert run_concurrently(spark, *[source.result] * 4) == [3] * 4
    assert source.calls == 1
