"""Departure-delay risk learned from past flights, and the refund exposure it implies.

The model is a Spark ML pipeline trained where the data lives: the operating
airline, the scheduled hour of departure and the weekday are one-hot encoded and
a regularised logistic regression (deterministic L-BFGS, so the same input gives
the same scores) learns whether a departure will be five hours or more late.
These carry most of the signal; airports, plane sizes and route length added no
held-out accuracy and made the model less stable.  Features come from the
schedule only, never from departure or arrival events, so upcoming flights can be
scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.functions.columns import hours, micros_between
from flightframe.operators.flights import event_times
from flightframe.operators.refunds import DEFAULT_TIERS, airport_countries, class_revenue
from flightframe.sources.tables import Tables

LATE_HOURS = 5
MODEL_FEATURES = ("airline", "dep_hour_key", "dep_weekday_key")
REGULARISATION = 0.05


def labelled_flights(t: Tables) -> DataFrame:
    """What the model knows of each flight, and ``late`` (1.0 when the departure is at least
    five hours behind schedule, NULL when the flight has no departure row)."""
    late = (micros_between("s_dep", "departed_at") >= hours(LATE_HOURS)).cast("double")
    return (t.flight.join(event_times(t.departure, "departed_at"), t.flight["id"] == F.col("flight_id"), "left")
            .select(t.flight["id"].alias("flight_id"), "airline", F.hour("s_dep").cast("string").alias("dep_hour_key"),
                    F.dayofweek("s_dep").cast("string").alias("dep_weekday_key"), "departed_at", late.alias("late")))


def is_held_out(col="flight_id"):
    """Departed flights kept out of training to measure the model: id mod 5 = 0."""
    return F.pmod(F.col(col), F.lit(5)) == 0


def delay_risk_pipeline() -> Pipeline:
    cats = MODEL_FEATURES
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats],
                        outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in cats], outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(labelCol="late", featuresCol="features", regParam=REGULARISATION)
    return Pipeline(stages=idx + [ohe, vec, lr])


def train_delay_risk(t: Tables) -> PipelineModel:
    """Fit on departed flights outside the held-out fold."""
    data = labelled_flights(t)
    train = data.filter(F.col("late").isNotNull() & ~is_held_out()).cache()
    try:
        return delay_risk_pipeline().fit(train)
    finally:
        train.unpersist()


def score_flights(model: PipelineModel, flights: DataFrame) -> DataFrame:
    scored = model.transform(flights)
    return scored.select("flight_id", vector_to_array("probability")[1].alias("risk"))


def delay_risk_scores(t: Tables, model: PipelineModel | None = None) -> DataFrame:
    """Risk in [0, 1] of a departure delay of five hours or more, for every flight
    without a departure row and every held-out departed flight."""
    m = model or train_delay_risk(t)
    data = labelled_flights(t)
    targets = data.filter(F.col("late").isNull() | is_held_out())
    return score_flights(m, targets)


def refund_exposure_forecast(t: Tables, scores: DataFrame | None = None,
                             tiers=DEFAULT_TIERS) -> DataFrame:
    """Expected refund liability per airline for flights not yet departed.

    For each upcoming flight: risk of a long delay times the lowest refund rate of
    its scope (domestic or international) times the fares already paid on it.  The
    lowest rate makes the figure a floor on what a long delay costs; the share of
    refunds lost to delays made up in the air is not modelled."""
    s = scores if scores is not None else delay_risk_scores(t)
    departed = t.departure.select("flight_id").distinct()
    upcoming = (t.flight.select(F.col("id").alias("flight_id"), "airline", "outbound", "inbound")
                .join(departed, "flight_id", "left_anti")
                .join(airport_countries(t, "outbound", "takeoff"), "outbound", "left")
                .join(airport_countries(t, "inbound", "landing"), "inbound", "left"))
    low = {d: min(float(x.rate) for x in tiers if x.domestic == d) for d in (True, False)}
    rate = F.when(F.col("takeoff") == F.col("landing"), F.lit(low[True])).otherwise(F.lit(low[False]))
    paid = class_revenue(t).groupBy("flight_id").agg(F.sum("paid").cast("double").alias("paid"))
    rows = (upcoming.join(s, "flight_id").join(paid, "flight_id", "left")
            .withColumn("paid", F.coalesce("paid", F.lit(0.0)))
            .withColumn("expected_refund", F.col("risk") * rate * F.col("paid")))
    names = t.airline.select(F.col("code").alias("airline"), "name")
    return (rows.groupBy("airline").agg(
                F.count(F.lit(1)).cast("long").alias("flights"),
                F.sum("paid").alias("booked_revenue"),
                F.avg("risk").alias("mean_risk"),
                F.sum("expected_refund").alias("expected_refund"))
            .join(names, "airline", "left")
            .select("airline", "name", "flights", "booked_revenue", "mean_risk", "expected_refund"))
