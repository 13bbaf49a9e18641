"""Queries whose answers are estimates: checked against exact answers and
held-out accuracy."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from flightframe.operators import insights, risk
from flightframe.operators.flights import event_times
from flightframe.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return load_tables(spark, f"{data_dir}/sf0.1")


def test_distinct_passengers_within_five_percent(t):
    exact = {r.airline: r.n for r in
             t.booking.join(t.flight.select(F.col("id").alias("flight_id"), "airline"), "flight_id")
             .groupBy("airline").agg(F.countDistinct("pass_id").alias("n")).collect()}
    est = {r.airline: r.passengers for r in insights.approx_distinct_passengers_per_airline(t).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_tolerance(t):
    dep = event_times(t.departure, "d")
    delays = (t.flight.select(F.col("id").alias("flight_id"), "airline", "s_dep").join(dep, "flight_id")
              .select("airline", (F.timestamp_diff("MICROSECOND", "s_dep", "d") / 6e7).alias("m"))
              .toPandas())
    est = {r.airline: r for r in insights.approx_delay_quantiles(t).collect()}
    for airline, g in delays.groupby("airline"):
        values = sorted(g["m"])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(est[airline], col)
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks, (airline, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_delay_risk_auc_and_determinism(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        t = load_tables(spark, f"{data_dir}/{scale}")
        scores = risk.delay_risk_scores(t)
        labels = (risk.labelled_flights(t).filter(F.col("late").isNotNull() & risk.is_held_out())
                  .select("flight_id", "late"))
        joined = scores.join(labels, "flight_id")
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="late").evaluate(joined)
        assert auc >= 0.60, (scale, auc)
        upcoming = risk.labelled_flights(t).filter(F.col("late").isNull()).count()
        held_out = labels.count()
        assert scores.count() == upcoming + held_out
        again = risk.delay_risk_scores(t)
        a = sorted((r.flight_id, round(r.risk, 12)) for r in scores.collect())
        b = sorted((r.flight_id, round(r.risk, 12)) for r in again.collect())
        assert a == b
