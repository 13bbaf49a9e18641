"""Declared schemas of the air-travel tables and of the typed report tables."""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "airline": _schema(("code", S), ("name", S)),
    "airport": _schema(("code", S), ("city", S), ("country", S)),
    "plane": _schema(("tail_number", S), ("airline", S), ("capacity_economy", I),
                     ("capacity_business", I), ("capacity_first", I)),
    "passenger": _schema(("id", L), ("firstname", S), ("surname", S)),
    "flight": _schema(("id", L), ("airline", S), ("plane", S), ("outbound", S),
                      ("inbound", S), ("s_dep", TS), ("s_arv", TS)),
    "departure": _schema(("flight_id", L), ("datetime", TS), ("recorded_at", TS)),
    "arrival": _schema(("flight_id", L), ("datetime", TS), ("recorded_at", TS)),
    "price": _schema(("flight_id", L), ("economy", I), ("business", I), ("first", I)),
    "booking": _schema(("id", L), ("pass_id", L), ("flight_id", L), ("datetime", TS),
                       ("price", I), ("seat_class", S), ("row", I), ("letter", S)),
    "booking_requests": _schema(("request_id", L), ("pass_id", L), ("flight_id", L),
                                ("seat_class", S), ("requested_at", TS), ("received_at", TS)),
}

TABLE_NAMES = tuple(TABLE_SCHEMAS)

# Typed report tables, in the order the report refresh writes them.
REPORT_SCHEMAS: dict[str, StructType] = {
    "passenger_airline_counts": _schema(("pass_id", L), ("name", S), ("airlines", L)),
    "delay_refunds": _schema(("airline", S), ("name", S), ("year", S), ("seat_class", S),
                             ("refund", DoubleType())),
    "city_pair_connections": _schema(("outbound", S), ("inbound", S), ("direct", L),
                                     ("one_con", L), ("two_con", L), ("earliest", TS)),
    "plane_load_histogram": _schema(("airline", S), ("tail_number", S), ("very_low", L),
                                    ("low", L), ("fair", L), ("normal", L), ("high", L)),
    "flight_hops": _schema(("destination", S), ("num_flights", I)),
}

BOOKING_SCHEMA = TABLE_SCHEMAS["booking"]

__all__ = ["TABLE_SCHEMAS", "TABLE_NAMES", "REPORT_SCHEMAS", "BOOKING_SCHEMA", "BooleanType",
           "DateType", "DecimalType"]
