"""Data-quality checks over the ticketing tables.

These find the states the application's own rules should prevent but the
data can still hold: seats sold twice, broken routes, ambiguous station names,
purchases whose ticket link is wrong, and accounts likely to fail a purchase.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import first_failure, name_key, ntz, plus_minutes
from railspark.operators.intervals import free_seat_counts, overlapping_pairs
from railspark.operators.joins import checked_broadcast
from railspark.operators.skew import join_where_known
from railspark.plans.reports import live_holds
from railspark.sources.tables import RailTables

AS_OF_SQL = "TIMESTAMP '2024-07-01 00:00:00'"


def seat_double_sales(t: RailTables) -> DataFrame:
    """Pairs of PURCHASED reservations on one seat whose segments overlap."""
    purchased = t.seat_reservation.filter(F.col("status") == "PURCHASED")
    return overlapping_pairs(purchased, "seat_id", "reservation_id", "start_stop_number",
                             "end_stop_number")


SEAT_DOUBLE_SALES_SQL = """
SELECT a.seat_id, a.reservation_id AS reservation_id_a, b.reservation_id AS reservation_id_b
FROM seat_reservation a JOIN seat_reservation b
  ON a.seat_id = b.seat_id AND a.reservation_id < b.reservation_id
WHERE a.status = 'PURCHASED' AND b.status = 'PURCHASED'
  AND a.start_stop_number < b.end_stop_number AND b.start_stop_number < a.end_stop_number
"""


def travels_without_tickets(t: RailTables) -> DataFrame:
    """Travels that no ticket of any status names."""
    return (t.travel.join(t.ticket.select("travel_id"), "travel_id", "left_anti")
            .select("travel_id", "travel_train", "travel_departure"))


TRAVELS_WITHOUT_TICKETS_SQL = """
SELECT travel_id, travel_train, travel_departure FROM travel tv
WHERE NOT EXISTS (SELECT 1 FROM ticket tk WHERE tk.travel_id = tv.travel_id)
"""


def low_balance_accounts(t: RailTables, threshold: Decimal | str = Decimal("10.00")) -> DataFrame:
    """Accounts whose balance is below ``threshold`` (NULL balances excluded)."""
    limit = F.lit(Decimal(str(threshold))).cast("decimal(10,2)")
    return (t.account.filter(F.col("user_balance") < limit)
            .select("user_id", "user_email", "user_balance"))


LOW_BALANCE_ACCOUNTS_SQL = """
SELECT user_id, user_email, user_balance FROM account WHERE user_balance < 10.00
"""


def live_holds_by_travel(t: RailTables, as_of=None) -> DataFrame:
    """Live holds per travel; holds on unknown seats are ignored."""
    per_seat = (live_holds(t.seat_reservation, as_of)
                .groupBy("seat_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_seat.join(t.seat.select("seat_id", "travel_id"), "seat_id")
            .groupBy("travel_id").agg(F.sum("n").cast("long").alias("live_holds")))


LIVE_HOLDS_BY_TRAVEL_SQL = f"""
SELECT se.travel_id, count(*) AS live_holds
FROM seat_reservation sr JOIN seat se ON se.seat_id = sr.seat_id
WHERE sr.status = 'HELD' AND sr.expires_at > {AS_OF_SQL}
GROUP BY se.travel_id
"""


def route_integrity_check(t: RailTables) -> DataFrame:
    """Per travel: numbering, repeated stations and falling prices or distances.

    A fall is a stop whose value is below a value at some lower stop number,
    i.e. below the running maximum of the stops before it; NULLs are skipped.
    The window is per travel and a route is a handful of stops.
    """
    route = t.travel_route
    before = (Window.partitionBy("travel_id").orderBy("travel_stop_number")
              .rowsBetween(Window.unboundedPreceding, -1))
    marked = route.select(
        "travel_id", "travel_stop_number", "travel_station_stop_id",
        (F.col("travel_price") < F.max("travel_price").over(before)).alias("price_drop"),
        (F.col("travel_distance") < F.max("travel_distance").over(before)).alias("dist_drop"))
    per_travel = marked.groupBy("travel_id").agg(
        F.count(F.lit(1)).alias("stop_count"),
        F.min("travel_stop_number").alias("first_stop"),
        F.max("travel_stop_number").alias("last_stop"),
        (F.count("travel_station_stop_id") > F.count_distinct("travel_station_stop_id"))
        .alias("repeats_station"),
        F.coalesce(F.bool_or("price_drop"), F.lit(False)).alias("price_falls"),
        F.coalesce(F.bool_or("dist_drop"), F.lit(False)).alias("distance_falls"))
    return per_travel.select(
        "travel_id", "stop_count", "first_stop", "last_stop",
        ((F.col("first_stop") == 1) & (F.col("last_stop") == F.col("stop_count")))
        .alias("numbering_ok"),
        "repeats_station", "price_falls", "distance_falls")


ROUTE_INTEGRITY_CHECK_SQL = """
SELECT r.travel_id, count(*) AS stop_count,
       min(r.travel_stop_number) AS first_stop, max(r.travel_stop_number) AS last_stop,
       min(r.travel_stop_number) = 1 AND max(r.travel_stop_number) = count(*) AS numbering_ok,
       count(r.travel_station_stop_id) > count(DISTINCT r.travel_station_stop_id)
         AS repeats_station,
       EXISTS (SELECT 1 FROM travel_route a JOIN travel_route b
                 ON a.travel_id = b.travel_id AND a.travel_stop_number < b.travel_stop_number
               WHERE a.travel_id = r.travel_id AND b.travel_price < a.travel_price)
         AS price_falls,
       EXISTS (SELECT 1 FROM travel_route a JOIN travel_route b
                 ON a.travel_id = b.travel_id AND a.travel_stop_number < b.travel_stop_number
               WHERE a.travel_id = r.travel_id AND b.travel_distance < a.travel_distance)
         AS distance_falls
FROM travel_route r
GROUP BY r.travel_id
"""


def station_name_clashes(t: RailTables) -> DataFrame:
    """Station names that collide once case and outer spaces are ignored."""
    keyed = (t.station.filter(F.col("station_name").isNotNull())
             .select(name_key(F.col("station_name")).alias("normalized_name"), "station_id"))
    return (keyed.groupBy("normalized_name")
            .agg(F.count(F.lit(1)).alias("station_count"),
                 F.array_sort(F.collect_list("station_id")).alias("station_ids"))
            .filter(F.col("station_count") >= 2))


STATION_NAME_CLASHES_SQL = """
SELECT lower(trim(station_name, ' ')) AS normalized_name, count(*) AS station_count,
       list_sort(list(station_id)) AS station_ids
FROM station WHERE station_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def reservation_ticket_mismatch(t: RailTables) -> DataFrame:
    """PURCHASED reservations whose ticket link is missing or disagrees."""
    tickets = t.ticket.select("ticket_id", F.lit(True).alias("_known"),
                              F.col("seat_id").alias("_seat"),
                              F.col("start_stop_number").alias("_start"),
                              F.col("end_stop_number").alias("_end"))
    purchased = t.seat_reservation.filter(F.col("status") == "PURCHASED")
    joined = join_where_known(purchased, tickets, "ticket_id")
    issue = first_failure(
        (F.col("ticket_id").isNull(), "NO_TICKET_ID"),
        (F.col("_known").isNull(), "UNKNOWN_TICKET"),
        (F.col("_seat").isNull() | (F.col("_seat") != F.col("seat_id")), "SEAT_DIFFERS"),
        ((F.col("_start") != F.col("start_stop_number"))
         | (F.col("_end") != F.col("end_stop_number")), "SEGMENT_DIFFERS"),
    )
    return (joined.select("reservation_id", "ticket_id", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


RESERVATION_TICKET_MISMATCH_SQL = """
SELECT * FROM (
  SELECT sr.reservation_id, sr.ticket_id,
         CASE WHEN sr.ticket_id IS NULL THEN 'NO_TICKET_ID'
              WHEN tk.ticket_id IS NULL THEN 'UNKNOWN_TICKET'
              WHEN tk.seat_id IS NULL OR tk.seat_id <> sr.seat_id THEN 'SEAT_DIFFERS'
              WHEN tk.start_stop_number <> sr.start_stop_number
                OR tk.end_stop_number <> sr.end_stop_number THEN 'SEGMENT_DIFFERS'
         END AS issue
  FROM seat_reservation sr LEFT JOIN ticket tk ON tk.ticket_id = sr.ticket_id
  WHERE sr.status = 'PURCHASED') x
WHERE issue IS NOT NULL
"""


def station_departures_board(t: RailTables) -> DataFrame:
    """Every departure from every station with time, train and final destination."""
    stations = checked_broadcast(t.station.select("station_id", "station_name"))
    last_stop = (t.travel_route.groupBy("travel_id")
                 .agg(F.max_by("travel_station_stop_id", "travel_stop_number")
                      .alias("final_station")))
    destination = (last_stop.join(stations, F.col("final_station") == F.col("station_id"),
                                  "left")
                   .select("travel_id", F.col("station_name").alias("destination")))
    departures = (t.travel_route.filter(F.col("departure_offset_minutes").isNotNull())
                  .select("travel_id", "travel_stop_number", "travel_station_stop_id",
                          "departure_offset_minutes"))
    return (departures
            .join(t.travel.select("travel_id", "travel_train", "travel_departure"), "travel_id")
            .join(destination, "travel_id", "left")
            .join(stations, F.col("travel_station_stop_id") == F.col("station_id"))
            .select("station_id", "station_name", "travel_id", "travel_train",
                    "travel_stop_number",
                    plus_minutes("travel_departure", "departure_offset_minutes")
                    .alias("departure_time"),
                    "destination")
            .orderBy("station_id", "departure_time", "travel_id", "travel_stop_number"))


STATION_DEPARTURES_BOARD_SQL = """
WITH last_stop AS (
  SELECT travel_id, arg_max(travel_station_stop_id, travel_stop_number) AS final_station
  FROM travel_route GROUP BY travel_id)
SELECT s.station_id, s.station_name, r.travel_id, tv.travel_train, r.travel_stop_number,
       tv.travel_departure + r.departure_offset_minutes * INTERVAL 1 MINUTE AS departure_time,
       d.station_name AS destination
FROM travel_route r
JOIN travel tv ON tv.travel_id = r.travel_id
JOIN station s ON s.station_id = r.travel_station_stop_id
LEFT JOIN last_stop l ON l.travel_id = r.travel_id
LEFT JOIN station d ON d.station_id = l.final_station
WHERE r.departure_offset_minutes IS NOT NULL
ORDER BY s.station_id, departure_time, r.travel_id, r.travel_stop_number
"""


def double_sold_seats_by_travel(t: RailTables) -> DataFrame:
    """Per travel with seats sold twice: how many seats and how many conflicting
    purchase pairs, for operations to resolve before departure."""
    pairs = seat_double_sales(t)
    return (pairs.join(t.seat.select("seat_id", "travel_id"), "seat_id")
            .groupBy("travel_id")
            .agg(F.count_distinct("seat_id").alias("seats_sold_twice"),
                 F.count(F.lit(1)).alias("conflicting_pairs")))


DOUBLE_SOLD_SEATS_BY_TRAVEL_SQL = f"""
WITH pairs AS ({SEAT_DOUBLE_SALES_SQL})
SELECT se.travel_id, count(DISTINCT p.seat_id) AS seats_sold_twice,
       count(*) AS conflicting_pairs
FROM pairs p JOIN seat se ON se.seat_id = p.seat_id
GROUP BY se.travel_id
"""


def route_legs(travel_route: DataFrame) -> DataFrame:
    """Consecutive stop pairs ``[stop, next stop)`` of each route (gaps allowed).
    The window is per travel and a route is a handful of stops."""
    stops = travel_route.select("travel_id", "travel_stop_number").distinct()
    following = Window.partitionBy("travel_id").orderBy("travel_stop_number")
    return (stops.select("travel_id", F.col("travel_stop_number").alias("start_stop_number"),
                         F.lead("travel_stop_number").over(following).alias("end_stop_number"))
            .filter(F.col("end_stop_number").isNotNull()))


def leg_load_factor(t: RailTables, as_of=None) -> DataFrame:
    """Seats taken on every leg of every route at ``as_of`` and their share of the
    travel's seats.  A seat is taken on a leg when a PURCHASED reservation or a
    live hold (HELD, expiring after ``as_of``) overlaps the leg."""
    taking = t.seat_reservation.filter(
        (F.col("status") == "PURCHASED")
        | ((F.col("status") == "HELD") & (F.col("expires_at") > ntz(as_of))))
    free = free_seat_counts(route_legs(t.travel_route), t.seat, taking)
    seats = t.seat.groupBy("travel_id").agg(F.count(F.lit(1)).alias("seats"))
    return (free.join(seats, "travel_id", "left")
            .select("travel_id", "start_stop_number", "end_stop_number",
                    F.coalesce("seats", F.lit(0)).alias("seats"),
                    (F.coalesce("seats", F.lit(0)) - F.col("available_seats"))
                    .alias("taken_seats"))
            .withColumn("load_factor", F.when(F.col("seats") > 0,
                                              F.col("taken_seats") / F.col("seats"))))


LEG_LOAD_FACTOR_SQL = f"""
WITH stops AS (SELECT DISTINCT travel_id, travel_stop_number FROM travel_route),
legs AS (
  SELECT * FROM (
    SELECT travel_id, travel_stop_number AS start_stop_number,
           lead(travel_stop_number) OVER (PARTITION BY travel_id ORDER BY travel_stop_number)
             AS end_stop_number
    FROM stops) x
  WHERE end_stop_number IS NOT NULL),
seats AS (SELECT travel_id, count(*) AS seats FROM seat GROUP BY travel_id),
taken AS (
  SELECT l.travel_id, l.start_stop_number, l.end_stop_number,
         count(DISTINCT se.seat_id) AS taken_seats
  FROM legs l
  JOIN seat se ON se.travel_id = l.travel_id
  JOIN seat_reservation sr ON sr.seat_id = se.seat_id
  WHERE (sr.status = 'PURCHASED' OR (sr.status = 'HELD' AND sr.expires_at > {AS_OF_SQL}))
    AND sr.start_stop_number < l.end_stop_number AND sr.end_stop_number > l.start_stop_number
  GROUP BY l.travel_id, l.start_stop_number, l.end_stop_number)
SELECT l.travel_id, l.start_stop_number, l.end_stop_number, coalesce(s.seats, 0) AS seats,
       coalesce(k.taken_seats, 0) AS taken_seats,
       CASE WHEN coalesce(s.seats, 0) > 0
            THEN coalesce(k.taken_seats, 0) / s.seats END AS load_factor
FROM legs l
LEFT JOIN seats s ON s.travel_id = l.travel_id
LEFT JOIN taken k ON k.travel_id = l.travel_id AND k.start_stop_number = l.start_stop_number
                 AND k.end_stop_number = l.end_stop_number
"""


# ------------------------------------------------------------ links between tables

# Table and column that hold a key, and the table that the key belongs to.
LINKS = [
    ("travel_route", "travel_id", "travel"), ("travel_route", "travel_station_stop_id", "station"),
    ("seat", "travel_id", "travel"), ("passenger_profile", "user_id", "account"),
    ("ticket", "travel_id", "travel"), ("ticket", "profile_id", "passenger_profile"),
    ("ticket", "seat_id", "seat"), ("seat_reservation", "seat_id", "seat"),
    ("seat_reservation", "profile_id", "passenger_profile"), ("seat_reservation", "ticket_id", "ticket"),
]
OWN_KEYS = {"station": ["station_id"], "travel": ["travel_id"], "travel_route": ["travel_id", "travel_stop_number"],
            "seat": ["seat_id"], "account": ["user_id"], "passenger_profile": ["profile_id"],
            "ticket": ["ticket_id"], "seat_reservation": ["reservation_id"]}


def link_integrity_audit(t: RailTables, orphans: DataFrame | None = None) -> DataFrame:
    """Per link between stored tables: its rows, those without a value, and those whose value
    is no key of the other table.

    ``orphans`` are the ``orphaned_rows`` of these tables, if they are stored already.
    """
    counted = None
    for table, column, _ in LINKS:
        link = t.table(table).agg(F.count("*").alias("row_count"), F.count(column).alias("values")) \
            .select(F.lit(f"{table}.{column}").alias("link"), "row_count",
                    (F.col("row_count") - F.col("values")).alias("null_count"))
        counted = link if counted is None else counted.unionByName(link)
    orphans = orphaned_rows(t) if orphans is None else orphans
    found = orphans.groupBy("link").agg(F.count("*").alias("orphan_count"))
    return counted.join(F.broadcast(found), "link", "left") \
        .select("link", "row_count", "null_count", F.coalesce("orphan_count", F.lit(0)).cast("long").alias("orphan_count"))


def orphaned_rows(t: RailTables) -> DataFrame:
    """The link and own key (its parts joined by ``/``) of every row whose link leads nowhere.

    All links are looked up in one join, so that its tasks share the rows of the largest.
    Spark would split an anti join into one per link, but not an outer join.  The number of
    tasks is given, because ids pack so well that Spark would put too many rows into one.
    """
    rows = keys = None
    tasks = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    for table, column, target in LINKS:
        own = F.concat_ws("/", *[F.col(c).cast("string") for c in OWN_KEYS[table]])
        linked = t.table(table).filter(F.col(column).isNotNull()) \
            .select(F.lit(target).alias("target"), F.col(column).alias("key"),
                    F.lit(f"{table}.{column}").alias("link"), own.alias("own_key"))
        rows = linked if rows is None else rows.unionByName(linked)
    for target in sorted({target for _, _, target in LINKS}):
        known = t.table(target).select(F.lit(target).alias("target"), F.col(OWN_KEYS[target][0]).alias("key"),
                                       F.lit(True).alias("known"))
        keys = known if keys is None else keys.unionByName(known)
    rows, keys = (side.repartition(tasks, "target", "key") for side in (rows, keys))
    return rows.join(keys, ["target", "key"], "left").filter(F.col("known").isNull()).select("link", "own_key")


LINK_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{table}.{column}' AS link, count(*) AS row_count, count(*) - count({column}) AS null_count,
       count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {OWN_KEYS[target][0]} FROM {target}))
         AS orphan_count
FROM {table}""" for table, column, target in LINKS)
