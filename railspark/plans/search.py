"""Connection search: request checks, segment fares and free seats.

A search asks for direct trains calling at one station and later at another on
a given day.  All requests are answered in one plan: checked requests are
reduced to distinct (from, to, date) questions, each question meets the stops
of travels departing that day at the from station (an equality join on
station key and date), then the to stop of the same travel, and the fares and
free seats of the distinct resulting segments are computed once and joined
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import first_failure, is_blank, ntz, plus_minutes, to_ntz_literal
from railspark.operators.intervals import SEGMENT_KEYS, free_seat_counts
from railspark.operators.joins import checked_broadcast
from railspark.operators.stops import route_stop_map, stop_at, with_segment_stops
from railspark.sources.schemas import SEARCH_REQUEST
from railspark.session import cut_lineage
from railspark.sources.tables import RailTables

AS_OF_DATE_SQL = "DATE '2024-07-01'"

CONNECTION_COLUMNS = ["travel_id", "travel_train", "travel_departure", "arrival_datetime",
                      "travel_duration_minutes", "from_station", "from_city", "to_station",
                      "to_city", "start_stop", "end_stop", "price", "available_seats"]


# ---------------------------------------------------------- request checks

def request_errors(requests: DataFrame, as_of=None) -> DataFrame:
    """``requests`` plus ``error_code``: the first rule each request breaks.

    EMPTY_FROM / EMPTY_TO: NULL or only spaces; SAME_STATION: equal ignoring
    case (not trimmed); NULL_DATE; PAST_DATE: before the day of ``as_of``.
    """
    frm, to, day = F.col("from_station"), F.col("to_station"), F.col("travel_date")
    code = first_failure(
        (is_blank(frm), "EMPTY_FROM"),
        (is_blank(to), "EMPTY_TO"),
        (F.lower(frm) == F.lower(to), "SAME_STATION"),
        (day.isNull(), "NULL_DATE"),
        (day < F.to_date(ntz(as_of)), "PAST_DATE"),
    )
    return requests.withColumn("error_code", code)


def request_error(from_name: str | None, to_name: str | None, travel_date: dt.date | None,
                  as_of=None) -> str | None:
    """The same rules for one request given as Python values."""
    def blank(name):
        return name is None or name.strip(" ") == ""

    if blank(from_name):
        return "EMPTY_FROM"
    if blank(to_name):
        return "EMPTY_TO"
    if from_name.lower() == to_name.lower():
        return "SAME_STATION"
    if travel_date is None:
        return "NULL_DATE"
    if travel_date < dt.date.fromisoformat(to_ntz_literal(as_of)[:10]):
        return "PAST_DATE"
    return None


def connection_request_check(t: RailTables, as_of=None) -> DataFrame:
    """Every stored search request with the first rule it breaks (or NULL)."""
    return request_errors(t.search_request, as_of).select("request_seq", "error_code")


CONNECTION_REQUEST_CHECK_SQL = f"""
SELECT request_seq,
       CASE WHEN from_station IS NULL OR trim(from_station, ' ') = '' THEN 'EMPTY_FROM'
            WHEN to_station IS NULL OR trim(to_station, ' ') = '' THEN 'EMPTY_TO'
            WHEN lower(from_station) = lower(to_station) THEN 'SAME_STATION'
            WHEN travel_date IS NULL THEN 'NULL_DATE'
            WHEN travel_date < {AS_OF_DATE_SQL} THEN 'PAST_DATE'
       END AS error_code
FROM search_request
"""


# ------------------------------------------------------ fares and free seats

def segment_fare(t: RailTables) -> DataFrame:
    """Route price at the end stop minus route price at the start stop, per ticket."""
    stops = route_stop_map(t.travel_route, fields=["travel_price"])
    tickets = t.ticket.select("ticket_id", "travel_id", "start_stop_number", "end_stop_number")
    priced = with_segment_stops(tickets, stops, require_both=False)
    return priced.select("ticket_id", "travel_id", "start_stop_number", "end_stop_number",
                         (F.col("end_stop.travel_price") - F.col("start_stop.travel_price"))
                         .alias("segment_price"))


SEGMENT_FARE_SQL = """
SELECT tk.ticket_id, tk.travel_id, tk.start_stop_number, tk.end_stop_number,
       CAST(r2.travel_price - r1.travel_price AS DECIMAL(11,2)) AS segment_price
FROM ticket tk
LEFT JOIN travel_route r1
  ON r1.travel_id = tk.travel_id AND r1.travel_stop_number = tk.start_stop_number
LEFT JOIN travel_route r2
  ON r2.travel_id = tk.travel_id AND r2.travel_stop_number = tk.end_stop_number
"""


def available_seats(t: RailTables) -> DataFrame:
    """Free seats on every distinct segment that tickets use (HELD and
    PURCHASED reservations count as taken whatever their expiry)."""
    segments = t.ticket.select(*SEGMENT_KEYS)
    return free_seat_counts(segments, t.seat, t.seat_reservation)


_TAKEN_SQL = """
taken AS (
  SELECT DISTINCT g.travel_id, g.start_stop_number, g.end_stop_number, se.seat_id
  FROM segments g
  JOIN seat se ON se.travel_id = g.travel_id
  JOIN seat_reservation sr ON sr.seat_id = se.seat_id
  WHERE sr.status IN ('HELD', 'PURCHASED')
    AND sr.start_stop_number < g.end_stop_number AND sr.end_stop_number > g.start_stop_number),
free AS (
  SELECT g.travel_id, g.start_stop_number, g.end_stop_number,
         (SELECT count(*) FROM seat se WHERE se.travel_id = g.travel_id)
         - (SELECT count(*) FROM taken k WHERE k.travel_id = g.travel_id
              AND k.start_stop_number = g.start_stop_number
              AND k.end_stop_number = g.end_stop_number) AS available_seats
  FROM segments g)
"""

AVAILABLE_SEATS_SQL = f"""
WITH segments AS (SELECT DISTINCT travel_id, start_stop_number, end_stop_number FROM ticket),
{_TAKEN_SQL}
SELECT * FROM free
"""


def route_segments(travel_route: DataFrame) -> DataFrame:
    """Every ordered pair ``s < e`` of a route's distinct stop numbers."""
    stops = travel_route.select("travel_id", "travel_stop_number").distinct()
    a = stops.select("travel_id", F.col("travel_stop_number").alias("start_stop_number"))
    b = stops.select("travel_id", F.col("travel_stop_number").alias("end_stop_number"))
    return (a.join(b, "travel_id")
            .filter(F.col("start_stop_number") < F.col("end_stop_number")))


def seat_availability_matrix(t: RailTables) -> DataFrame:
    """Free seats for every stop pair of every route, a lookup table for search."""
    return free_seat_counts(route_segments(t.travel_route), t.seat, t.seat_reservation)


SEAT_AVAILABILITY_MATRIX_SQL = f"""
WITH stops AS (SELECT DISTINCT travel_id, travel_stop_number FROM travel_route),
segments AS (
  SELECT a.travel_id, a.travel_stop_number AS start_stop_number,
         b.travel_stop_number AS end_stop_number
  FROM stops a JOIN stops b ON a.travel_id = b.travel_id
  WHERE a.travel_stop_number < b.travel_stop_number),
{_TAKEN_SQL}
SELECT * FROM free
"""


# ------------------------------------------------------------ connections

def travels_on_days(t: RailTables, requests: DataFrame) -> DataFrame:
    """Travels that depart from the first to the last ``travel_date`` of ``requests``.

    The two days are looked up first, so that the scan of travels can skip all others.
    """
    first, last = requests.agg(F.min("travel_date"), F.max("travel_date")).first()
    if first is None:
        return t.travel.filter(F.lit(False))
    return t.travel.filter((F.col("travel_departure") >= ntz(f"{first} 00:00:00"))
                           & (F.col("travel_departure") < ntz(f"{last + dt.timedelta(1)} 00:00:00")))


def _dated_stops(t: RailTables, travels: DataFrame) -> DataFrame:
    """Route stops of ``travels`` with the station's lower-cased name and the travel's day."""
    stations = t.station.select("station_id", "station_name",
                                F.lower("station_name").alias("station_key"))
    travels = travels.select("travel_id", F.to_date("travel_departure").alias("travel_day"))
    return (t.travel_route.select("travel_id", "travel_stop_number", "travel_station_stop_id")
            .join(travels, "travel_id")
            .join(checked_broadcast(stations),
                  F.col("travel_station_stop_id") == F.col("station_id"))
            .select("travel_id", "travel_stop_number", "station_name", "station_key",
                    "travel_day"))


def connections(t: RailTables, requests: DataFrame, as_of=None) -> DataFrame:
    """Direct connections for accepted requests: ``request_seq`` plus the
    connection columns, one row per matching (from stop, later to stop) pair."""
    accepted = (request_errors(requests, as_of).filter(F.col("error_code").isNull())
                .select("request_seq", F.lower("from_station").alias("from_key"),
                        F.lower("to_station").alias("to_key"), "travel_date"))
    questions = accepted.select("from_key", "to_key", "travel_date").distinct()

    travels = travels_on_days(t, questions)
    stops = _dated_stops(t, travels)
    origin = stops.select(F.col("station_key").alias("from_key"),
                          F.col("travel_day").alias("travel_date"), "travel_id",
                          F.col("travel_stop_number").alias("start_stop"),
                          F.col("station_name").alias("from_station"))
    target = stops.select("travel_id", F.col("station_key").alias("to_key"),
                          F.col("travel_stop_number").alias("end_stop"),
                          F.col("station_name").alias("to_station"))
    pairs = (questions.join(origin, ["from_key", "travel_date"])
             .join(target, ["travel_id", "to_key"])
             .filter(F.col("end_stop") > F.col("start_stop")))

    travels = travels.select("travel_id", "travel_train", "travel_departure",
                             "travel_duration_minutes")
    fare_stops = route_stop_map(t.travel_route,
                                fields=["travel_price", "arrival_offset_minutes"])
    segments = pairs.select("travel_id", F.col("start_stop").alias("start_stop_number"),
                            F.col("end_stop").alias("end_stop_number")).distinct()
    seats = free_seat_counts(segments, t.seat.join(segments, "travel_id", "left_semi"), t.seat_reservation)
    dep = F.col("travel_departure")
    detailed = (segments.join(travels, "travel_id").join(fare_stops, "travel_id", "left")
                .join(seats, SEGMENT_KEYS, "left")
                .select(*SEGMENT_KEYS, "travel_train", "travel_departure",
                        "travel_duration_minutes", "available_seats",
                        F.coalesce(plus_minutes(dep, stop_at("stops", "end_stop_number")
                                                .getField("arrival_offset_minutes")),
                                   plus_minutes(dep, "travel_duration_minutes"))
                        .alias("arrival_datetime"),
                        (stop_at("stops", "end_stop_number").getField("travel_price")
                         - stop_at("stops", "start_stop_number").getField("travel_price"))
                        .cast("decimal(10,2)").alias("price")))
    answered = (pairs.join(detailed.withColumnRenamed("start_stop_number", "start_stop")
                           .withColumnRenamed("end_stop_number", "end_stop"),
                           ["travel_id", "start_stop", "end_stop"]))
    return (accepted.join(answered, ["from_key", "to_key", "travel_date"])
            .select("request_seq", "travel_id", "travel_train", "travel_departure",
                    "arrival_datetime", "travel_duration_minutes", "from_station",
                    F.lit(None).cast("string").alias("from_city"), "to_station",
                    F.lit(None).cast("string").alias("to_city"), "start_stop", "end_stop",
                    "price", "available_seats"))


def connection_search_batch(t: RailTables, as_of=None) -> DataFrame:
    """Answer every stored search request: refused ones as one row with their
    error code, accepted ones as one row per connection (none if none)."""
    checked = request_errors(t.search_request, as_of)
    refused = checked.filter(F.col("error_code").isNotNull()).select("request_seq",
                                                                       "error_code")
    found = connections(t, t.search_request, as_of)
    columns = ["request_seq", "error_code", *CONNECTION_COLUMNS]
    return (refused.unionByName(found.withColumn("error_code", F.lit(None).cast("string")),
                                allowMissingColumns=True)
            .select(*columns))


def _request_frame(t: RailTables, from_name, to_name, travel_date) -> DataFrame:
    return t.spark.createDataFrame([(0, from_name, to_name, travel_date, None)], SEARCH_REQUEST)


def find_connections(t: RailTables, from_name: str, to_name: str, travel_date: dt.date,
                     as_of=None) -> DataFrame:
    """Direct trains from one named station to another on a day.

    Raises ``ValueError`` with the error code when the request is refused.
    """
    code = request_error(from_name, to_name, travel_date, as_of)
    if code:
        raise ValueError(code)
    return connections_for(t, _request_frame(t, from_name, to_name, travel_date), as_of)


def connections_for(t: RailTables, request: DataFrame, as_of=None) -> DataFrame:
    """Connections of the given request rows, by departure and start stop."""
    return (connections(t, request, as_of).select(*CONNECTION_COLUMNS)
            .orderBy("travel_departure", "start_stop", "travel_id", "end_stop"))


def first_answered_connections(t: RailTables, as_of=None) -> DataFrame:
    """Connections of the stored request with the lowest sequence number that
    has any, by departure and start stop: a representative single search.
    All requests are answered once; the answers are stored before the lowest
    answered sequence number is picked from them."""
    found = cut_lineage(connections(t, t.search_request, as_of))
    first = found.agg(F.min("request_seq")).scalar()
    return (found.filter(F.col("request_seq") == first).select(*CONNECTION_COLUMNS)
            .orderBy("travel_departure", "start_stop", "travel_id", "end_stop"))


def first_answered_request(t: RailTables, as_of=None) -> DataFrame:
    """The stored search request with the lowest sequence number that has a
    connection; a representative parameter set for a single search."""
    found = connections(t, t.search_request, as_of).select("request_seq")
    first = found.agg(F.min("request_seq").alias("request_seq"))
    return t.search_request.join(first, "request_seq")


_CONNECTIONS_SQL = f"""
checked AS ({CONNECTION_REQUEST_CHECK_SQL.replace('SELECT request_seq,', 'SELECT *,', 1)}),
stops AS (
  SELECT r.travel_id, r.travel_stop_number, r.travel_price, r.arrival_offset_minutes,
         s.station_name, lower(s.station_name) AS station_key,
         tv.travel_train, tv.travel_departure, tv.travel_duration_minutes
  FROM travel_route r
  JOIN travel tv ON tv.travel_id = r.travel_id
  JOIN station s ON s.station_id = r.travel_station_stop_id),
seats AS (SELECT travel_id, count(*) AS n FROM seat GROUP BY travel_id),
found AS (
  SELECT q.request_seq, a.travel_id, a.travel_train, a.travel_departure,
         coalesce(a.travel_departure + b.arrival_offset_minutes * INTERVAL 1 MINUTE,
                  a.travel_departure + a.travel_duration_minutes * INTERVAL 1 MINUTE)
           AS arrival_datetime,
         a.travel_duration_minutes, a.station_name AS from_station,
         CAST(NULL AS VARCHAR) AS from_city, b.station_name AS to_station,
         CAST(NULL AS VARCHAR) AS to_city,
         a.travel_stop_number AS start_stop, b.travel_stop_number AS end_stop,
         CAST(b.travel_price - a.travel_price AS DECIMAL(10,2)) AS price,
         coalesce((SELECT n FROM seats WHERE seats.travel_id = a.travel_id), 0)
         - (SELECT count(DISTINCT se.seat_id) FROM seat se
            JOIN seat_reservation sr ON sr.seat_id = se.seat_id
            WHERE se.travel_id = a.travel_id AND sr.status IN ('HELD', 'PURCHASED')
              AND sr.start_stop_number < b.travel_stop_number
              AND sr.end_stop_number > a.travel_stop_number) AS available_seats
  FROM checked q
  JOIN stops a ON a.station_key = lower(q.from_station)
              AND CAST(a.travel_departure AS DATE) = q.travel_date
  JOIN stops b ON b.travel_id = a.travel_id AND b.station_key = lower(q.to_station)
              AND b.travel_stop_number > a.travel_stop_number
  WHERE q.error_code IS NULL)
"""

CONNECTION_SEARCH_BATCH_SQL = f"""
WITH {_CONNECTIONS_SQL}
SELECT request_seq, error_code, NULL::BIGINT AS travel_id, NULL::VARCHAR AS travel_train,
       NULL::TIMESTAMP AS travel_departure, NULL::TIMESTAMP AS arrival_datetime,
       NULL::INTEGER AS travel_duration_minutes, NULL::VARCHAR AS from_station,
       NULL::VARCHAR AS from_city, NULL::VARCHAR AS to_station, NULL::VARCHAR AS to_city,
       NULL::INTEGER AS start_stop, NULL::INTEGER AS end_stop,
       NULL::DECIMAL(10,2) AS price, NULL::BIGINT AS available_seats
FROM checked WHERE error_code IS NOT NULL
UNION ALL
SELECT request_seq, NULL::VARCHAR AS error_code, travel_id, travel_train, travel_departure,
       arrival_datetime, travel_duration_minutes, from_station, from_city, to_station, to_city,
       start_stop, end_stop, price, available_seats
FROM found
"""

FIND_CONNECTIONS_SQL = f"""
WITH {_CONNECTIONS_SQL}
SELECT travel_id, travel_train, travel_departure, arrival_datetime, travel_duration_minutes,
       from_station, from_city, to_station, to_city, start_stop, end_stop, price, available_seats
FROM found
WHERE request_seq = (SELECT min(request_seq) FROM found)
ORDER BY travel_departure, start_stop, travel_id, end_stop
"""
