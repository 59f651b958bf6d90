"""Declared schemas of the ticketing tables and their raw feeds.

Times are TIMESTAMP_NTZ (wall-clock, no zone), money is DECIMAL(10,2) and
offsets and durations are whole minutes.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STATION = _schema(("station_id", T.LongType()), ("station_name", T.StringType()),
                  ("station_city", T.StringType()))

FEATURE_PROPERTIES = _schema(("name", T.StringType()), ("railway", T.StringType()),
                             ("operator", T.StringType()), ("ref", T.StringType()))
FEATURE_GEOMETRY = _schema(("type", T.StringType()),
                           ("coordinates", T.ArrayType(T.DoubleType())))
STATION_FEATURE = _schema(("feed_file", T.StringType()), ("feature_index", T.IntegerType()),
                          ("feature_type", T.StringType()), ("properties", FEATURE_PROPERTIES),
                          ("geometry", FEATURE_GEOMETRY))

TRAVEL = _schema(("travel_id", T.LongType()), ("travel_departure", NTZ),
                 ("travel_duration_minutes", T.IntegerType()), ("travel_train", T.StringType()))

TRAVEL_ROUTE = _schema(("travel_id", T.LongType()), ("travel_stop_number", T.IntegerType()),
                       ("travel_station_stop_id", T.LongType()),
                       ("travel_distance", T.IntegerType()),
                       ("travel_price", MONEY), ("arrival_offset_minutes", T.IntegerType()),
                       ("departure_offset_minutes", T.IntegerType()))

SEAT = _schema(("seat_id", T.LongType()), ("travel_id", T.LongType()),
               ("seat_number", T.IntegerType()))

ACCOUNT = _schema(("user_id", T.LongType()), ("user_email", T.StringType()),
                  ("user_created_at", NTZ), ("user_role", T.StringType()),
                  ("user_balance", MONEY), ("user_enabled", T.BooleanType()))

PASSENGER_PROFILE = _schema(("profile_id", T.LongType()), ("user_id", T.LongType()),
                            ("profile_first_name", T.StringType()),
                            ("profile_last_name", T.StringType()), ("profile_created_at", NTZ))

TICKET = _schema(("ticket_id", T.LongType()), ("travel_id", T.LongType()),
                 ("profile_id", T.LongType()), ("seat_id", T.LongType()),
                 ("ticket_price", MONEY), ("departure_date", NTZ),
                 ("start_stop_number", T.IntegerType()), ("end_stop_number", T.IntegerType()),
                 ("ticket_created_at", NTZ), ("ticket_status", T.StringType()))

SEAT_RESERVATION = _schema(("reservation_id", T.LongType()), ("seat_id", T.LongType()),
                           ("profile_id", T.LongType()), ("ticket_id", T.LongType()),
                           ("status", T.StringType()), ("start_stop_number", T.IntegerType()),
                           ("end_stop_number", T.IntegerType()), ("created_at", NTZ),
                           ("expires_at", NTZ))

BOOKING_REQUEST = _schema(("request_id", T.LongType()), ("request_kind", T.StringType()),
                          ("requested_at", NTZ), ("received_at", NTZ),
                          ("seat_id", T.LongType()), ("profile_id", T.LongType()),
                          ("start_stop_number", T.IntegerType()),
                          ("end_stop_number", T.IntegerType()),
                          ("reservation_id", T.LongType()), ("user_id", T.LongType()),
                          ("new_status", T.StringType()), ("channel", T.StringType()),
                          ("client_agent", T.StringType()))

SEARCH_REQUEST = _schema(("request_seq", T.LongType()), ("from_station", T.StringType()),
                         ("to_station", T.StringType()), ("travel_date", T.DateType()),
                         ("requested_at", NTZ))

ROUTE_CHANGE = _schema(("change_id", T.LongType()), ("travel_id", T.LongType()),
                       ("change_kind", T.StringType()), ("old_stop_number", T.IntegerType()),
                       ("new_stop_number", T.IntegerType()),
                       ("travel_station_stop_id", T.LongType()), ("changed_at", NTZ))

STATION_LOOKUP = _schema(("lookup_id", T.LongType()), ("typed_name", T.StringType()), ("typed_at", NTZ))

TABLES: dict[str, T.StructType] = {
    "station": STATION,
    "station_feature": STATION_FEATURE,
    "travel": TRAVEL,
    "travel_route": TRAVEL_ROUTE,
    "seat": SEAT,
    "account": ACCOUNT,
    "passenger_profile": PASSENGER_PROFILE,
    "ticket": TICKET,
    "seat_reservation": SEAT_RESERVATION,
    "booking_request": BOOKING_REQUEST,
    "search_request": SEARCH_REQUEST,
    "route_change": ROUTE_CHANGE,
    "station_lookup": STATION_LOOKUP,
}
