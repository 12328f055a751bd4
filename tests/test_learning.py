"""Tests for the ML models: holdout performance against baselines, determinism and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginflow.plans.books import Books
from marginflow.plans.learning import (
    forecast,
    functional_area,
    loss_risk,
    queries,
    segments,
)
from marginflow.sources.inputs import Inputs
from tests.compare import connect
from tests.rows import make_df, table, values

AREA_ACCURACIES_SQL = """
WITH labelled AS (
  SELECT *, fisc_year = max(fisc_year) OVER () AS held_out FROM gl_items
  WHERE gl_account BETWEEN '300000000' AND '899999999' AND func_area IS NOT NULL
), usual AS (
  SELECT cost_center, mode(func_area) AS area FROM labelled WHERE NOT held_out GROUP BY ALL
)
SELECT avg((p.predicted_area = l.func_area)::INTEGER),
       avg((coalesce(u.area, (SELECT mode(func_area) FROM labelled WHERE NOT held_out))
            = l.func_area)::INTEGER),
       (SELECT count(*) FROM labelled WHERE NOT held_out)
FROM labelled l
JOIN proposals p
  ON [p.gl_account, p.cost_center, p.profit_center] = [l.gl_account, l.cost_center, l.profit_center]
LEFT JOIN usual u ON u.cost_center IS NOT DISTINCT FROM l.cost_center
WHERE held_out
"""


def area_under_curve(scores, labels) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, large):
    result = queries.volume_forecast(spark, large)
    error_exprs = (
        "sum(abs(forecast_pc - actual_pc))",
        "sum(abs(baseline_pc - actual_pc))",
    )
    error, baseline_error = result.selectExpr(*error_exprs).first()
    assert error < baseline_error

    inputs = Inputs(spark, large)
    perturbed_qty = F.expr("if(fisc_per >= '2025001', 7, physical_case_qty)")
    records = inputs.records.withColumn("physical_case_qty", perturbed_qty)
    perturbed_result = forecast.backtest(records, inputs.calendar)
    columns = "fisc_per material forecast_pc"
    assert values(perturbed_result, columns) == values(result, columns)


def test_forecast_handles_short_and_irregular_histories(spark):
    records = table(
        spark,
        "copa_items",
        "fisc_per material physical_case_qty",
        ("2024001", "steady", 10),
        ("2024002", "steady", 10),
        ("2024003", "steady", 12),
        ("2024001", "returned", -4),
        ("2024002", "returned", -4),
        ("2024004", "new", 1),
        ("2024005", "new", None),
        material_type="ZFER",
    )
    calendar = table(
        spark, "fiscal_periods", "fisc_per routing_days", ("2024001", None)
    )
    rows = values(forecast.backtest(records, calendar).drop("fisc_per"))
    assert rows == [("returned", 0, -4, 0)] * 3 + [
        ("steady", n, 10, 10) for n in (0, 0, 12)
    ]
    assert forecast.backtest(records, calendar, horizon=5).isEmpty()


def test_segments_are_compact_and_deterministic(spark, large):
    result = queries.outlet_mix_segments(spark, large)
    customers = result.toPandas()
    shares = customers[list(segments.SHARE_FEATURES)]
    centroids = shares.groupby(customers.segment).mean().to_numpy()
    distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(customers)), customers.segment]
    assert np.allclose(shares.sum(axis=1), 1)
    assert len(centroids) == 5
    assert (assigned_distances <= distances.min(axis=1)).mean() > 0.97
    assert (
        assigned_distances.sum()
        < 0.6 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )
    rerun_result = segments.segment_customers(result.drop("segment").repartition(3))
    assert values(rerun_result, "customer segment") == values(
        result, "customer segment"
    )


def test_segmentation_handles_fewer_customers_than_segments(spark):
    materials = table(
        spark, "current_materials", "material category", ("w", "Water"), ("x", None)
    )
    records = table(
        spark,
        "copa_items",
        "customer material physical_case_qty",
        ("a", "w", 1),
        ("a", "x", 9),
        ("b", "w", -1),
        (None, "w", 1),
    )
    result = segments.segment_customers(segments.category_shares(records, materials))
    assert values(result) == [("a", 0, 1, 0, 0, 0, 0)]


def test_functional_area_accuracy_meets_cost_center_mode_baseline(spark, large):
    predictions = queries.functional_area_prediction(spark, large).toPandas()
    connection = connect(large)
    connection.register("proposals", predictions)
    accuracy, baseline, training_rows = connection.execute(
        AREA_ACCURACIES_SQL
    ).fetchone()
    assert accuracy >= baseline - 0.005
    assert predictions.training_rows.sum() == training_rows
    assert predictions.confidence.between(0, 1).all()


def test_functional_area_model_trains_only_on_prior_years_and_handles_unseen_codes(
    spark,
):
    postings = table(
        spark,
        "gl_items",
        "fisc_year gl_account cost_center profit_center func_area",
        (2023, "800000001", "c1", "p1", "B23"),
        (2023, "800000001", "c1", "p1", "B23"),
        (2023, "800000002", None, "p2", "B30"),
        (2023, "800000002", None, "p2", None),
        (2024, "800000003", "c3", None, "B99"),
    )
    columns = "gl_account training_rows unlabelled_rows predicted_area"
    assert values(functional_area.predict_functional_areas(postings), columns) == [
        ("800000001", 2, 0, "B23"),
        ("800000002", 1, 1, "B30"),
        ("800000003", 0, 0, "B23"),
    ]
    untrained = functional_area.predict_functional_areas(
        postings.where("fisc_year = 2024")
    )
    assert values(untrained, "predicted_area confidence") == [(None, None)]


class TestLossRisk:
    @pytest.fixture(scope="class")
    @classmethod
    def books(cls, spark, large):
        return Books.open(spark, large)

    @staticmethod
    def predict(books, predicate: str = "true"):
        fact = books.customer_fact(*loss_risk.MEASURES).where(predicate)
        return loss_risk.predict_loss_risk(
            loss_risk.build_half_year_samples(fact, books.inputs.outlets), 2024
        )

    def test_auc_meets_first_half_profit_baseline(self, books):
        predictions = self.predict(books).toPandas()
        baseline = area_under_curve(
            -predictions.first_half_profit, predictions.year_loss
        )
        assert (
            area_under_curve(predictions.risk, predictions.year_loss) >= baseline - 0.01
        )
        assert predictions.risk.between(0, 1).all()

    def test_no_data_leakage_from_second_half(self, books):
        mid_year_df = self.predict(books, "fisc_per <= '2024006'")
        assert values(mid_year_df, "customer risk") == values(
            self.predict(books), "customer risk"
        )

    def test_predicts_without_training_data(self, spark):
        measures = ", ".join(f"{name} double" for name in loss_risk.MEASURES)
        fact = make_df(
            spark,
            f"fisc_per string, customer string, {measures}",
            ("2024001", "a", 5, 0, 0, 0),
            ("2024013", "a", -6, 0, 0, 0),
            ("2024007", "late", -1, 0, 0, 0),
            ("2024001", "unknown", -1, 0, 0, 0),
        )
        outlets = table(spark, "current_outlets", "customer", ("a",), ("late",))
        samples = loss_risk.build_half_year_samples(fact, outlets)
        assert values(loss_risk.predict_loss_risk(samples, 2024)) == [
            ("a", 5, True, 0.5)
        ]
