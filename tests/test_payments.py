"""Monthly refund payments: every booking is paid once, whatever happens between the runs."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from flightframe.operators import refunds
from flightframe.plans.batch import refund_payment_run
from flightframe.sources.tables import load_tables


def test_payments_are_made_once_and_left_intact(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    path = tempfile.mkdtemp(prefix="payments-") + "/paid"
    dates = sorted(r.run_date for r in refunds.refund_payments(t).select("run_date").distinct().collect())
    before = F.col("recorded_at") < F.lit(dt.datetime.combine(dates[len(dates) // 2], dt.time())).cast("timestamp_ntz")
    first = refund_payment_run(t.with_tables(departure=t.departure.where(before), arrival=t.arrival.where(before)), path)
    early, files = sorted(first.collect()), set(first.inputFiles())
    assert 0 < len({r.run_date for r in early}) < len(dates)
    # The same events are delivered again, a year later.
    again = t.departure.withColumn("recorded_at", F.expr("recorded_at + interval 1 year"))
    paid = refund_payment_run(t.with_tables(departure=t.departure.unionByName(again)), path)
    everything = sorted(paid.collect())
    assert files < set(paid.inputFiles()) and set(early) < set(everything)
    assert sorted(refund_payment_run(t, path).collect()) == everything
    owed = refunds.flight_refunds(t).agg(F.sum("refund")).first()[0]
    assert abs(sum(r.refund for r in everything) - owed) < 0.01
    assert sum(r.bookings for r in everything) == t.booking.join(
        refunds.refundable_flights(t), "flight_id").count()


def test_nothing_owed_is_an_empty_table(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.001")
    path = tempfile.mkdtemp(prefix="payments-") + "/paid"
    assert refund_payment_run(t.with_tables(arrival=t.arrival.limit(0)), path).count() == 0
