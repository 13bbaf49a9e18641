"""One ``(spark, path)`` entry point per query.

``path`` is a folder holding one ``<table>.parquet`` per air-travel table.  Each
function reads only the tables its query needs, with their declared schemas, and
returns the lazy result DataFrame; jobs that publish tables do so before returning
their summary.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightframe.operators import (disruptions, flights, hops, overlaps, passengers, refunds, routes,
                                   seating, upgrades, utilization)
from flightframe.sources.schemas import BOOKING_SCHEMA, REPORT_SCHEMAS
from flightframe.sources.store import RULES_VERSION
from flightframe.sources.tables import load_tables, table_row_counts


def _t(spark: SparkSession, path: str, *names: str):
    return load_tables(spark, path, names)


def _written(spark: SparkSession, path: str, names, table: str, df, schema=None) -> DataFrame:
    """Publish ``df`` (a DataFrame, or a function building one, called only when
    needed) as the current version of ``table`` under the output root (typed to
    ``schema`` when given), replacing the previous version whole, and return the
    published table.  The version is named by the inputs, so rerunning on
    unchanged inputs reuses it without building the table again."""
    from flightframe.plans.batch import typed
    from flightframe.session import output_root
    from flightframe.sources.store import input_fingerprint, publish_built, read_published
    inputs = input_fingerprint(spark, [f"{path}/{n}.parquet" for n in names])
    version = f"{table}-{RULES_VERSION}-{inputs}"
    root = output_root(spark)

    def build() -> DataFrame:
        built = df() if callable(df) else df
        return typed(built, schema) if schema is not None else built

    publish_built(spark, build, root, table, version)
    return read_published(spark, root, table, version)


# -- loading ---------------------------------------------------------------------
def load_air_travel_tables(spark: SparkSession, path: str) -> DataFrame:
    return table_row_counts(load_tables(spark, path))


# -- flights and passengers --------------------------------------------------------
def completed_flights(spark, path):
    return flights.completed_flights(_t(spark, path, "flight", "arrival"))


def departed_flights(spark, path):
    return flights.departed_flights(_t(spark, path, "flight", "departure"))


def flight_delays(spark, path):
    return flights.flight_delays(_t(spark, path, "flight", "departure", "arrival"))


def dedupe_flight_events(spark, path):
    names = ("departure", "arrival")
    events = flights.dedupe_flight_events(_t(spark, path, *names))
    clean = [_written(spark, path, names, f"{event}_clean",
                      events.filter(events["event"] == event).drop("event"))
             .withColumn("event", F.lit(event)) for event in names]
    return clean[0].unionByName(clean[1]).select(events.columns)


def passenger_airline_counts(spark, path):
    names = ("passenger", "booking", "flight", "arrival")
    return _written(spark, path, names, "passenger_airline_counts",
                    passengers.passenger_airline_counts(_t(spark, path, *names)),
                    REPORT_SCHEMAS["passenger_airline_counts"])


# -- refunds -------------------------------------------------------------------------
_REFUND_TABLES = ("flight", "departure", "arrival", "airport", "booking", "airline")


def flight_scope(spark, path):
    return refunds.flight_scope(_t(spark, path, "flight", "arrival", "airport"))


def refundable_flights(spark, path):
    return refunds.refundable_flights(_t(spark, path, "flight", "departure", "arrival", "airport"))


def flight_refunds(spark, path):
    return refunds.flight_refunds(_t(spark, path, *_REFUND_TABLES[:-1]))


def delay_refunds(spark, path):
    return _written(spark, path, _REFUND_TABLES, "delay_refunds",
                    refunds.delay_refunds(_t(spark, path, *_REFUND_TABLES)),
                    REPORT_SCHEMAS["delay_refunds"])


def refund_payment_run(spark, path):
    """Payments are kept per input folder, so every folder has its own runs."""
    from flightframe.plans.batch import refund_payment_run as run
    from flightframe.session import output_root
    folder = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:10]
    return run(_t(spark, path, *_REFUND_TABLES[:-1]), f"{output_root(spark)}/refund_payments/{folder}")


# -- routes and itineraries ------------------------------------------------------------
def city_pairs(spark, path):
    return routes.city_pairs(_t(spark, path, "airport"))


def direct_routes(spark, path):
    return routes.direct_routes(_t(spark, path, "airport", "flight"))


def one_stop_routes(spark, path):
    return routes.one_stop_routes(_t(spark, path, "airport", "flight"))


def two_stop_routes(spark, path):
    return routes.two_stop_routes(_t(spark, path, "airport", "flight"))


def city_pair_connections(spark, path):
    names = ("airport", "flight")
    return _written(spark, path, names, "city_pair_connections",
                    lambda: routes.city_pair_connections(_t(spark, path, *names)),
                    REPORT_SCHEMAS["city_pair_connections"])


def city_pair_connections_corrected(spark, path):
    return routes.city_pair_connections_corrected(_t(spark, path, "airport", "flight"))


def flight_hops(spark, path):
    return _written(spark, path, ("flight",), "flight_hops",
                    lambda: hops.flight_hops(_t(spark, path, "flight")),
                    REPORT_SCHEMAS["flight_hops"])


def hop_path_counts(spark, path):
    return hops.hop_path_counts(_t(spark, path, "flight"))


def hop_path_counts_deep(spark, path):
    return hops.hop_path_counts_deep(_t(spark, path, "flight"))


def earliest_arrivals_from_hub(spark, path):
    return hops.earliest_arrivals_from_hub(_t(spark, path, "flight"))


def airport_pair_min_flights(spark, path):
    return hops.airport_pair_min_flights(_t(spark, path, "flight"))


def cheapest_fastest_itineraries(spark, path):
    from flightframe.operators.itineraries import cheapest_fastest_itineraries as run
    return run(_t(spark, path, "flight", "price"))


def airport_closure_impact(spark, path):
    from flightframe.operators.itineraries import airport_closure_impact as run
    return run(_t(spark, path, "flight", "airport"))


def journey_demand(spark, path):
    from flightframe.operators.journeys import journey_demand as run
    return run(_t(spark, path, "booking", "flight"))


# -- utilisation -------------------------------------------------------------------------
def scheduled_planes(spark, path):
    return utilization.scheduled_planes(_t(spark, path, "plane", "flight"))


def flight_capacity(spark, path):
    return utilization.flight_capacity(_t(spark, path, "plane", "flight"))


def flight_load_factors(spark, path):
    return utilization.flight_load_factors(_t(spark, path, "plane", "flight", "booking"))


def flight_load_bands(spark, path):
    return utilization.flight_load_bands(_t(spark, path, "plane", "flight", "booking"))


def plane_load_histogram(spark, path):
    names = ("plane", "flight", "booking")
    return _written(spark, path, names, "plane_load_histogram",
                    utilization.plane_load_histogram(_t(spark, path, *names)),
                    REPORT_SCHEMAS["plane_load_histogram"])


def plane_load_histogram_corrected(spark, path):
    return utilization.plane_load_histogram_corrected(
        _t(spark, path, "plane", "flight", "booking", "departure"))


def plane_swap_plan(spark, path):
    from flightframe.operators.plane_swaps import plane_swap_plan as run
    return run(_t(spark, path, "flight", "plane", "booking", "departure", "arrival"))


# -- booking -------------------------------------------------------------------------------
_BOOKING_TABLES = ("booking_requests", "flight", "plane", "price", "passenger", "booking")


def fare_quotes(spark, path):
    return seating.fare_quotes(_t(spark, path, "booking_requests", "price"))


def cabin_inventory(spark, path):
    return seating.cabin_inventory(_t(spark, path, "plane", "flight", "booking"))


def cabin_request_positions(spark, path):
    return seating.cabin_request_positions(_t(spark, path, *_BOOKING_TABLES))


def quarantine_bad_requests(spark, path):
    return _written(spark, path, _BOOKING_TABLES, "booking_quarantine",
                    seating.quarantine_bad_requests(_t(spark, path, *_BOOKING_TABLES)))


def book_seats(spark, path):
    return seating.book_seats(_t(spark, path, *_BOOKING_TABLES))


def book_seats_as_written(spark, path):
    return seating.book_seats_as_written(_t(spark, path, *_BOOKING_TABLES))


def assign_booking_ids(spark, path):
    return seating.assign_booking_ids(_t(spark, path, *_BOOKING_TABLES))


def apply_bookings(spark, path):
    t = _t(spark, path, *_BOOKING_TABLES)
    return _written(spark, path, _BOOKING_TABLES, "booking_with_requests",
                    lambda: seating.apply_bookings(t, seating.book_seats(t)), BOOKING_SCHEMA)


def seat_plan(spark, path):
    return seating.seat_plan(_t(spark, path, "booking", "flight", "plane"))


# -- upgrades ---------------------------------------------------------------------------------
_UPGRADE_TABLES = ("booking", "departure", "flight", "plane")


def overbooking_queue(spark, path):
    return upgrades.overbooking_queue(_t(spark, path, "booking"))


def upgrade_eligibility(spark, path):
    return upgrades.upgrade_eligibility(_t(spark, path, *_UPGRADE_TABLES))


def upgrade_overbooked(spark, path):
    return upgrades.upgrade_overbooked(_t(spark, path, *_UPGRADE_TABLES))


def upgrade_counts(spark, path):
    return upgrades.upgrade_counts(_t(spark, path, *_UPGRADE_TABLES))


def cabin_upgrade_candidates(spark, path):
    return upgrades.cabin_upgrade_candidates(_t(spark, path, *_UPGRADE_TABLES))


def apply_upgrades(spark, path):
    return _written(spark, path, _UPGRADE_TABLES, "booking_after_upgrades",
                    upgrades.apply_upgrades(_t(spark, path, *_UPGRADE_TABLES)), BOOKING_SCHEMA)


# -- consequences of delays ---------------------------------------------------------------------
def airline_revenue_after_refunds(spark, path):
    return refunds.airline_revenue_after_refunds(
        _t(spark, path, "booking", "flight", "departure", "arrival", "airport"))


def missed_connections(spark, path):
    return disruptions.missed_connections(_t(spark, path, "booking", "flight", "departure", "arrival"))


def aircraft_delay_chains(spark, path):
    return disruptions.aircraft_delay_chains(_t(spark, path, "flight", "departure", "arrival"))


def peak_planes_on_ground(spark, path):
    return overlaps.peak_planes_on_ground(_t(spark, path, "flight"))


def overlapping_bookings(spark, path):
    return overlaps.overlapping_bookings(_t(spark, path, "booking", "flight"))


# -- checks and statistics ------------------------------------------------------------------
def validate_air_travel_tables(spark, path):
    from flightframe.operators.quality import validate_air_travel_tables as run
    from flightframe.session import output_root
    from flightframe.sources.store import publish, read_published
    t = _t(spark, path, "passenger", "plane", "flight", "airport", "departure", "arrival",
           "price", "booking", "booking_requests")
    version = _run_version(spark, path, t.names(), "validation")
    root = output_root(spark)
    publish(run(t), root, "validation_report", version)
    return read_published(spark, root, "validation_report", version)


def duplicate_seat_check(spark, path):
    from flightframe.operators.quality import duplicate_seat_check as run
    return run(_t(spark, path, "booking"))


def top_routes_by_bookings(spark, path):
    from flightframe.operators.insights import top_routes_by_bookings as run
    return run(_t(spark, path, "booking", "flight"))


def approx_distinct_passengers_per_airline(spark, path):
    from flightframe.operators.insights import approx_distinct_passengers_per_airline as run
    return run(_t(spark, path, "booking", "flight"))


def approx_delay_quantiles(spark, path):
    from flightframe.operators.insights import approx_delay_quantiles as run
    return run(_t(spark, path, "departure", "flight"))


# -- publishing jobs --------------------------------------------------------------------------
def _run_version(spark, path, names, job):
    from flightframe.sources.store import input_fingerprint
    return f"{job}-{RULES_VERSION}-" + input_fingerprint(spark, [f"{path}/{n}.parquet" for n in names])


def report_tables_refresh(spark, path):
    from flightframe.plans.batch import report_tables_refresh as run
    from flightframe.session import output_root
    names = ("passenger", "airline", "airport", "plane", "flight", "departure", "arrival", "booking")
    return run(_t(spark, path, *names), output_root(spark),
               _run_version(spark, path, names, "reports"))


def booking_batch_run(spark, path):
    from flightframe.plans.batch import booking_batch_run as run
    from flightframe.session import output_root
    return run(_t(spark, path, *_BOOKING_TABLES), output_root(spark),
               _run_version(spark, path, _BOOKING_TABLES, "booking"))


def upgrade_batch_run(spark, path):
    from flightframe.plans.batch import upgrade_batch_run as run
    from flightframe.session import output_root
    return run(_t(spark, path, *_UPGRADE_TABLES), output_root(spark),
               _run_version(spark, path, _UPGRADE_TABLES, "upgrade"))


def daily_booking_cycle(spark, path):
    from flightframe.plans.batch import daily_booking_cycle as run
    from flightframe.session import output_root
    names = (*_BOOKING_TABLES, "departure")
    return run(_t(spark, path, *names), output_root(spark), _run_version(spark, path, names, "daily"))


def rebook_removed_passengers(spark, path):
    from flightframe.operators.rebooking import rebook_removed_passengers as run
    return run(_t(spark, path, "booking", "departure", "arrival", "flight", "plane"))


def final_bookings_forecast(spark, path):
    from flightframe.operators.forecasts import final_bookings_forecast as run
    return run(_t(spark, path, "flight", "plane", "booking", "departure"))


# -- delay risk -------------------------------------------------------------------------------
_RISK_TABLES = ("flight", "plane", "airport", "departure")


def delay_risk_scores(spark, path):
    """Train the delay-risk model, save it, and publish the scores."""
    from flightframe.operators import risk
    from flightframe.session import output_root
    from pyspark.ml import PipelineModel
    from flightframe.sources.store import exists, publish, read_published
    t = _t(spark, path, *_RISK_TABLES)
    version = _run_version(spark, path, _RISK_TABLES, "risk")
    root = output_root(spark)
    model_path = f"{root}/models/delay_risk/{version}"
    model = None
    if exists(spark, f"{model_path}/stages"):
        try:
            model = PipelineModel.load(model_path)
        except Exception:
            model = None
    if model is None:
        model = risk.train_delay_risk(t)
        model.write().overwrite().save(model_path)
    publish(risk.delay_risk_scores(t, model), root, "delay_risk_scores", version)
    return read_published(spark, root, "delay_risk_scores", version)


def refund_exposure_forecast(spark, path):
    from flightframe.operators import risk
    names = _RISK_TABLES + ("booking", "airline")
    t = _t(spark, path, *names)
    scores = delay_risk_scores(spark, path)
    return risk.refund_exposure_forecast(t, scores)


def airline_punctuality(spark, path):
    from flightframe.operators.insights import airline_punctuality as run
    return run(_t(spark, path, "departure", "flight"))


def route_load_factors(spark, path):
    return utilization.route_load_factors(_t(spark, path, "flight", "plane", "booking"))
