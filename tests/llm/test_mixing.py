"""Tests that source targets follow the weights up to the upsampling cap and samples meet them."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marginflow.llm.mixing import cyclic_weights, plan_mix, explode_copies
from marginflow.llm.queries import source_mix
from tests.llm.corpora import (
    assert_preserves_columns,
    make_documents_df,
    edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for group in rows_by_source.values():
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert max(row.copies for row in group) <= min(
            3, min(row.copies for row in group) + 1
        )
        sampled_size = sum(row.size * row.copies for row in group)
        assert (
            abs(sampled_size - group[0].target)
            <= max(row.size for row in group) / 2 + 1e-6
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    counts = {"a": 10, "b": 90, "c": 900}
    rows = [
        (i, "word " * 10, source) for source in counts for i in range(counts[source])
    ]
    plan = plan_mix(
        spark.createDataFrame(rows, SCHEMA), make_weights_df(spark, a=2, b=1, c=1)
    ).collect()
    assert {row.source: row.target for row in plan} == {"a": 300, "b": 2700, "c": 7000}
    assert_near_targets(plan)


def test_source_mix_on_documents_table(spark, small):
    rows = source_mix(spark, small).collect()
    texts = read_table_rows(small, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_near_targets(rows)


def test_sampling_follows_odds_and_is_independent_of_partitioning(spark):
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "'one word' AS text", "'a' AS source"
    )
    odds = F.when(F.col("doc_id") % 2 == 0, 9.0).otherwise(1.0)
    samples = [
        {
            row.doc_id
            for row in explode_copies(
                plan_mix(df, make_weights_df(spark, a=1), 0.5, 3, odds)
            ).collect()
        }
        for df in (documents, documents.repartition(5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 3000
    assert sum(doc_id % 2 == 0 for doc_id in samples[0]) == pytest.approx(2250, abs=80)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    names = ["src10", None, "src2", "Z", "é", "src2"]
    documents = with_conflicting_columns(
        spark.createDataFrame([(1, "", name) for name in names], SCHEMA)
    )
    expected = {"Z": 1, "src10": 2, "src2": 3, "é": 1, None: 2}
    assert dict(cyclic_weights(documents).collect()) == expected


def test_edge_case_rows(spark):
    source = F.expr(
        "CASE WHEN doc_id < 9004 THEN 'wordless' WHEN doc_id < 9007 THEN 'long' END"
    )
    documents = make_documents_df(spark, edge_case_documents()).withColumn(
        "source", source
    )
    plan = plan_mix(documents, cyclic_weights(documents))
    assert_preserves_columns(plan, documents, "size", "source_size", "target", "copies")
    rows = plan.collect()
    assert len(rows) == len(edge_case_documents())
    assert {row.source: row.target for row in rows} == {
        "wordless": 0,
        None: 900,
        "long": 59_407,
    }
    assert_near_targets(rows)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some words", "a")], SCHEMA)
    assert plan_mix(documents.limit(0), cyclic_weights(documents.limit(0))).isEmpty()
    assert plan_mix(documents, make_weights_df(spark)).first().copies == 0
