"""Rule validation of incoming rows.

A database trigger stops a statement at the first bad row.  Here every input
row is returned with an ``error_code``: NULL when the row is accepted, else the
first rule it breaks, in the documented order.  Violation tests that evaluate
to NULL do not fire (see ``first_failure``).

Batches of route edits are judged as if applied one by one in a stated order,
but computed as set operations: joins and partial aggregates per travel, with
no per-travel window or collected list, so a travel with very many edits does
not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import first_failure, ntz, plus_minutes
from railspark.operators.skew import join_where_known
from railspark.operators.stops import route_stop_map, stop_at
from railspark.sources.tables import RailTables

AS_OF_SQL = "TIMESTAMP '2024-07-01 00:00:00'"


# ------------------------------------------------------------------ tickets

def ticket_errors(rows: DataFrame, t: RailTables, as_of=None) -> DataFrame:
    """``rows`` (ticket-shaped) plus ``error_code`` from the ticket rules.

    START_STOP_MISSING: the travel is unknown or has no stop numbered
    ``start_stop_number``; END_STOP_MISSING: likewise for the end; STOP_ORDER:
    end <= start; DEPARTED: the travel left before ``as_of``; SEAT_MISMATCH:
    a known seat belongs to another travel.  A NULL or unknown seat passes.
    """
    travels = t.travel.select("travel_id", F.col("travel_departure").alias("_departure"),
                              F.lit(True).alias("_known"))
    stops = route_stop_map(t.travel_route, fields=[]).withColumnRenamed("stops", "_stops")
    seats = t.seat.select("seat_id", F.col("travel_id").alias("_seat_travel"))
    start, end = F.col("start_stop_number"), F.col("end_stop_number")
    # Tasks hold their part of the travels, routes and seats, and tickets stream past it. A merge
    # join would sort the tickets, and hold far more.
    travels, stops, seats = (side.hint("shuffle_hash") for side in (travels, stops, seats))
    # The map of stops is wide, so only what it says goes on to the next join.
    on_route = (rows.join(travels, "travel_id", "left").join(stops, "travel_id", "left")
                .withColumn("_starts", stop_at("_stops", start).isNotNull())
                .withColumn("_ends", stop_at("_stops", end).isNotNull())
                .drop("_stops"))
    joined = join_where_known(on_route, seats, "seat_id")
    code = first_failure(
        (F.col("_known").isNull() | ~F.col("_starts"), "START_STOP_MISSING"),
        (~F.col("_ends"), "END_STOP_MISSING"),
        (end <= start, "STOP_ORDER"),
        (F.col("_departure") < ntz(as_of), "DEPARTED"),
        (F.col("_seat_travel").isNotNull() & (F.col("_seat_travel") != F.col("travel_id")),
         "SEAT_MISMATCH"),
    )
    return (joined.withColumn("error_code", code)
            .drop("_departure", "_known", "_starts", "_ends", "_seat_travel"))


def validate_tickets(t: RailTables, rows: DataFrame | None = None, as_of=None) -> DataFrame:
    """``ticket_id, error_code`` for ticket rows (the stored tickets by default)."""
    rows = t.ticket if rows is None else rows
    return ticket_errors(rows, t, as_of).select("ticket_id", "error_code")


TICKET_ERROR_CASE_SQL = f"""
CASE WHEN tv.travel_id IS NULL OR NOT EXISTS (
          SELECT 1 FROM travel_route r WHERE r.travel_id = tk.travel_id
            AND r.travel_stop_number = tk.start_stop_number) THEN 'START_STOP_MISSING'
     WHEN NOT EXISTS (
          SELECT 1 FROM travel_route r WHERE r.travel_id = tk.travel_id
            AND r.travel_stop_number = tk.end_stop_number) THEN 'END_STOP_MISSING'
     WHEN tk.end_stop_number <= tk.start_stop_number THEN 'STOP_ORDER'
     WHEN tv.travel_departure < {AS_OF_SQL} THEN 'DEPARTED'
     WHEN tk.seat_id IS NOT NULL AND se.travel_id IS NOT NULL
          AND se.travel_id <> tk.travel_id THEN 'SEAT_MISMATCH'
END"""

VALIDATE_TICKETS_SQL = f"""
SELECT tk.ticket_id, {TICKET_ERROR_CASE_SQL} AS error_code
FROM ticket tk
LEFT JOIN travel tv ON tv.travel_id = tk.travel_id
LEFT JOIN seat se ON se.seat_id = tk.seat_id
"""


# ------------------------------------------------------------- route edits

def _changes(t: RailTables, kind: str) -> DataFrame:
    return t.route_change.filter(F.col("change_kind") == kind)


def validate_route_inserts(t: RailTables, inserts: DataFrame | None = None) -> DataFrame:
    """Judge stop inserts as applied per travel in (new number, change id) order.

    Starting from the largest stored number ``m0`` (0 for an empty route), an
    insert is accepted when it is the next number.  The accepted inserts are
    therefore the first copies of the gapless run ``m0+1 .. g`` of requested
    numbers, where ``g`` is the end of the run that starts at ``m0+1``.
    """
    inserts = (_changes(t, "INSERT") if inserts is None else inserts).select(
        "change_id", "travel_id", "new_stop_number")
    stored = t.travel_route.groupBy("travel_id").agg(
        F.max("travel_stop_number").alias("m0"))
    judged = (inserts.join(stored, "travel_id", "left")
              .withColumn("m0", F.coalesce("m0", F.lit(0))))
    above = judged.filter(F.col("new_stop_number") > F.col("m0"))
    firsts = (above.groupBy("travel_id", "new_stop_number")
              .agg(F.min("change_id").alias("first_id"), F.first("m0").alias("m0")))
    successors = firsts.select("travel_id", (F.col("new_stop_number") - 1)
                               .alias("new_stop_number"))
    run_ends = firsts.join(successors, ["travel_id", "new_stop_number"], "left_anti")
    run_end = run_ends.groupBy("travel_id").agg(F.min("new_stop_number").alias("g"))
    starts = (firsts.filter(F.col("new_stop_number") == F.col("m0") + 1)
              .select("travel_id").join(run_end, "travel_id"))
    accepted = (firsts.join(starts, "travel_id")
                .filter(F.col("new_stop_number") <= F.col("g"))
                .select(F.col("first_id").alias("change_id"), F.lit(True).alias("accepted")))
    any_accepted = starts.select("travel_id", F.lit(True).alias("grows"))
    new = F.col("new_stop_number")
    empty_at_turn = ((F.col("m0") == 0)
                     & (F.col("grows").isNull() | new.isNull() | (new < 1)))
    return (judged.join(accepted, "change_id", "left").join(any_accepted, "travel_id", "left")
            .select("change_id", "travel_id", "new_stop_number",
                    F.when(F.col("accepted"), F.lit(None).cast("string"))
                    .when(empty_at_turn, "FIRST_STOP_NOT_ONE")
                    .otherwise("STOP_NOT_NEXT").alias("error_code")))


VALIDATE_ROUTE_INSERTS_SQL = """
WITH RECURSIVE ins AS (
  SELECT change_id, travel_id, new_stop_number,
         row_number() OVER (PARTITION BY travel_id
                            ORDER BY new_stop_number ASC NULLS FIRST, change_id) AS rn
  FROM route_change WHERE change_kind = 'INSERT'),
start AS (
  SELECT i.travel_id, coalesce(max(r.travel_stop_number), 0) AS m
  FROM (SELECT DISTINCT travel_id FROM ins) i
  LEFT JOIN travel_route r ON r.travel_id = i.travel_id
  GROUP BY i.travel_id),
walk AS (
  SELECT travel_id, CAST(0 AS BIGINT) AS rn, m, CAST(NULL AS BIGINT) AS change_id,
         CAST(NULL AS VARCHAR) AS error_code
  FROM start
  UNION ALL
  SELECT w.travel_id, i.rn,
         CASE WHEN i.new_stop_number = w.m + 1 THEN i.new_stop_number ELSE w.m END,
         i.change_id,
         CASE WHEN i.new_stop_number = w.m + 1 THEN NULL
              WHEN w.m = 0 THEN 'FIRST_STOP_NOT_ONE' ELSE 'STOP_NOT_NEXT' END
  FROM walk w JOIN ins i ON i.travel_id = w.travel_id AND i.rn = w.rn + 1)
SELECT i.change_id, i.travel_id, i.new_stop_number, w.error_code
FROM ins i JOIN walk w ON w.change_id = i.change_id
"""


def validate_route_updates(t: RailTables, updates: DataFrame | None = None) -> DataFrame:
    """Judge each stop renumbering alone against the stored route.

    The other stops are the stored stops whose number differs from the old
    one (a NULL old number names no stop, so all stored stops are others).
    With none left the new number must be 1 (FIRST_STOP_NOT_ONE), else it
    must be their largest number + 1 (STOP_NOT_NEXT).  Each update meets the
    stops of its own travel only, so the fan-out is the route length.
    """
    updates = (_changes(t, "UPDATE") if updates is None else updates).select(
        "change_id", "travel_id", "old_stop_number", "new_stop_number")
    route = t.travel_route.select(F.col("travel_id").alias("_travel"),
                                  F.col("travel_stop_number").alias("_stop"))
    others = (updates.join(route, (F.col("travel_id") == F.col("_travel"))
                           & ~F.col("_stop").eqNullSafe(F.col("old_stop_number")), "left")
              .groupBy("change_id", "travel_id", "old_stop_number", "new_stop_number")
              .agg(F.max("_stop").alias("others_max"), F.count("_stop").alias("others")))
    new = F.col("new_stop_number")
    # A NULL new number is never the required one, so it is refused.
    is_first = F.coalesce(new == 1, F.lit(False))
    is_next = F.coalesce(new == F.col("others_max") + 1, F.lit(False))
    code = first_failure(
        ((F.col("others") == 0) & ~is_first, "FIRST_STOP_NOT_ONE"),
        ((F.col("others") > 0) & ~is_next, "STOP_NOT_NEXT"),
    )
    return others.select("change_id", "travel_id", "old_stop_number", "new_stop_number",
                         code.alias("error_code"))


VALIDATE_ROUTE_UPDATES_SQL = """
WITH upd AS (
  SELECT change_id, travel_id, old_stop_number, new_stop_number
  FROM route_change WHERE change_kind = 'UPDATE'),
others AS (
  SELECT u.change_id, max(r.travel_stop_number) AS others_max,
         count(r.travel_stop_number) AS others
  FROM upd u LEFT JOIN travel_route r
    ON r.travel_id = u.travel_id AND r.travel_stop_number IS DISTINCT FROM u.old_stop_number
  GROUP BY u.change_id)
SELECT u.change_id, u.travel_id, u.old_stop_number, u.new_stop_number,
       CASE WHEN o.others = 0 AND u.new_stop_number IS DISTINCT FROM 1
              THEN 'FIRST_STOP_NOT_ONE'
            WHEN o.others > 0 AND u.new_stop_number IS DISTINCT FROM o.others_max + 1
              THEN 'STOP_NOT_NEXT'
       END AS error_code
FROM upd u JOIN others o ON o.change_id = u.change_id
"""


def validate_route_deletes(t: RailTables, deletes: DataFrame | None = None) -> DataFrame:
    """Judge stop deletions as applied per travel from the highest number down.

    Only the current last stop may go.  The accepted deletes are the first
    copies of the stored stops above ``h``, the highest stored stop that no
    delete names: everything above it is removed top-down, and it blocks the
    rest (NOT_LAST_STOP).
    """
    deletes = (_changes(t, "DELETE") if deletes is None else deletes).select(
        "change_id", "travel_id", "old_stop_number")
    stored = t.travel_route.select("travel_id",
                                   F.col("travel_stop_number").alias("old_stop_number")).distinct()
    named = deletes.select("travel_id", "old_stop_number").distinct()
    blocker = (stored.join(named, ["travel_id", "old_stop_number"], "left_anti")
               .groupBy("travel_id").agg(F.max("old_stop_number").alias("h")))
    firsts = (deletes.groupBy("travel_id", "old_stop_number")
              .agg(F.min("change_id").alias("change_id"))
              .join(stored, ["travel_id", "old_stop_number"], "left_semi")
              .join(blocker, "travel_id", "left")
              .filter(F.col("h").isNull() | (F.col("old_stop_number") > F.col("h")))
              .select("change_id", F.lit(True).alias("accepted")))
    return (deletes.join(firsts, "change_id", "left")
            .select("change_id", "travel_id", "old_stop_number",
                    F.when(F.col("accepted"), F.lit(None).cast("string"))
                    .otherwise("NOT_LAST_STOP").alias("error_code")))


VALIDATE_ROUTE_DELETES_SQL = """
WITH RECURSIVE del AS (
  SELECT change_id, travel_id, old_stop_number,
         row_number() OVER (PARTITION BY travel_id
                            ORDER BY old_stop_number DESC NULLS LAST, change_id) AS rn
  FROM route_change WHERE change_kind = 'DELETE'),
below AS (
  SELECT travel_id, travel_stop_number AS stop,
         lag(travel_stop_number) OVER (PARTITION BY travel_id
                                       ORDER BY travel_stop_number) AS lower_stop
  FROM travel_route),
walk AS (
  SELECT d.travel_id, CAST(0 AS BIGINT) AS rn,
         (SELECT max(travel_stop_number) FROM travel_route r
          WHERE r.travel_id = d.travel_id) AS cur,
         CAST(NULL AS BIGINT) AS change_id, CAST(NULL AS VARCHAR) AS error_code
  FROM (SELECT DISTINCT travel_id FROM del) d
  UNION ALL
  SELECT w.travel_id, d.rn,
         CASE WHEN d.old_stop_number = w.cur THEN b.lower_stop ELSE w.cur END,
         d.change_id,
         CASE WHEN d.old_stop_number = w.cur THEN NULL ELSE 'NOT_LAST_STOP' END
  FROM walk w
  JOIN del d ON d.travel_id = w.travel_id AND d.rn = w.rn + 1
  LEFT JOIN below b ON b.travel_id = w.travel_id AND b.stop = w.cur)
SELECT d.change_id, d.travel_id, d.old_stop_number, w.error_code
FROM del d JOIN walk w ON w.change_id = d.change_id
"""


# ------------------------------------------------------------ reservations

HOLD_DEFAULT_MINUTES = 15
HOLD_MIN_SECONDS = 60


def normalize_new_holds(t: RailTables, holds: DataFrame | None = None, as_of=None) -> DataFrame:
    """New HELD rows: a NULL expiry becomes ``as_of`` + 15 min, and an expiry
    at most one minute after ``as_of`` is refused (EXPIRY_TOO_SOON)."""
    rows = t.seat_reservation if holds is None else holds
    clock = ntz(as_of)
    expires = F.coalesce(F.col("expires_at"), plus_minutes(clock, HOLD_DEFAULT_MINUTES))
    soon = F.timestamp_add("SECOND", F.lit(HOLD_MIN_SECONDS), clock)
    return (rows.filter(F.col("status") == "HELD")
            .select("reservation_id", expires.alias("expires_at"))
            .withColumn("error_code", first_failure(
                (F.col("expires_at") <= soon, "EXPIRY_TOO_SOON"))))


NORMALIZE_NEW_HOLDS_SQL = f"""
SELECT reservation_id, coalesce(expires_at, {AS_OF_SQL} + INTERVAL 15 MINUTE) AS expires_at,
       CASE WHEN coalesce(expires_at, {AS_OF_SQL} + INTERVAL 15 MINUTE)
                 <= {AS_OF_SQL} + INTERVAL 60 SECOND THEN 'EXPIRY_TOO_SOON' END AS error_code
FROM seat_reservation WHERE status = 'HELD'
"""


def status_requests(t: RailTables) -> DataFrame:
    """STATUS requests of the booking log, one row per request id."""
    return (t.booking_request.filter((F.col("request_kind") == "STATUS")
                                     & F.col("reservation_id").isNotNull()
                                     & F.col("new_status").isNotNull())
            .select("request_id", "reservation_id", "new_status")
            .dropDuplicates(["request_id"]))


def status_change_error(old_status, new_status, expires_at, as_of) -> F.Column:
    """HOLD_EXPIRED for buying a lapsed hold; TERMINAL_STATUS for leaving
    EXPIRED or CANCELLED.  Leaving PURCHASED is allowed."""
    return first_failure(
        ((old_status == "HELD") & (new_status == "PURCHASED") & (expires_at < ntz(as_of)),
         "HOLD_EXPIRED"),
        (old_status.isin("EXPIRED", "CANCELLED") & (new_status != old_status),
         "TERMINAL_STATUS"),
    )


def validate_status_changes(t: RailTables, as_of=None) -> DataFrame:
    """Each STATUS request judged alone against its stored reservation."""
    stored = t.seat_reservation.select("reservation_id", F.col("status").alias("old_status"),
                                       "expires_at")
    judged = status_requests(t).join(stored, "reservation_id")
    return judged.select("request_id", "reservation_id", "old_status", "new_status",
                         status_change_error(F.col("old_status"), F.col("new_status"),
                                             F.col("expires_at"), as_of).alias("error_code"))


VALIDATE_STATUS_CHANGES_SQL = f"""
WITH req AS (
  SELECT DISTINCT request_id, reservation_id, new_status FROM booking_request
  WHERE request_kind = 'STATUS' AND reservation_id IS NOT NULL AND new_status IS NOT NULL)
SELECT q.request_id, q.reservation_id, sr.status AS old_status, q.new_status,
       CASE WHEN sr.status = 'HELD' AND q.new_status = 'PURCHASED'
                 AND sr.expires_at < {AS_OF_SQL} THEN 'HOLD_EXPIRED'
            WHEN sr.status IN ('EXPIRED', 'CANCELLED') AND q.new_status <> sr.status
                 THEN 'TERMINAL_STATUS'
       END AS error_code
FROM req q JOIN seat_reservation sr ON sr.reservation_id = q.reservation_id
"""
