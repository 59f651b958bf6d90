"""Bulk booking: seat holds, ticket purchases and reservation status changes.

Requests come from the booking log; ``request_id`` stands in for the order in
which the requests were made, and one batch shares one clock ``as_of``.  The
plans return one outcome row per request.  The ``*_tables`` helpers derive the
new account, ticket and reservation tables from the outcomes, which the jobs
publish together as one snapshot.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import first_failure, ntz, plus_minutes
from railspark.operators.fold import budget_fold, running_max
from railspark.operators.ids import ids_after
from railspark.operators.skew import salted_join
from railspark.operators.stops import route_stop_map, stop_at
from railspark.plans.reports import live_holds
from railspark.plans.validation import status_requests, ticket_errors
from railspark.sources.tables import RailTables

HOLD_MINUTES = 10
# Price of a purchase per stop travelled.
PRICE_PER_STOP = Decimal("10.00")


def _one_per_request(df: DataFrame) -> DataFrame:
    """Retried deliveries repeat a whole row; keep one row per request id."""
    return df.dropDuplicates(["request_id"])


def hold_requests(t: RailTables) -> DataFrame:
    """HOLD requests with every field a hold needs."""
    return _one_per_request(
        t.booking_request.filter((F.col("request_kind") == "HOLD")
                                 & F.col("seat_id").isNotNull() & F.col("profile_id").isNotNull()
                                 & F.col("start_stop_number").isNotNull()
                                 & F.col("end_stop_number").isNotNull())
        .select("request_id", "seat_id", "profile_id", "start_stop_number", "end_stop_number"))


def buy_requests(t: RailTables) -> DataFrame:
    """BUY requests naming a reservation and a payer."""
    return _one_per_request(
        t.booking_request.filter((F.col("request_kind") == "BUY")
                                 & F.col("reservation_id").isNotNull()
                                 & F.col("user_id").isNotNull())
        .select("request_id", "reservation_id", "user_id"))


# -------------------------------------------------------------------- holds

def reserve_seats(t: RailTables, requests: DataFrame | None = None, as_of=None) -> DataFrame:
    """Place holds: a seat with a live stored hold is refused (SEAT_HELD); among
    the other requests for one seat the lowest request id wins and the rest are
    refused.  Segments and purchases do not block, and seats are not checked.
    """
    requests = hold_requests(t) if requests is None else requests
    blocked = live_holds(t.seat_reservation, as_of).select("seat_id").distinct()
    winners = (requests.join(blocked, "seat_id", "left_anti")
               .groupBy("seat_id").agg(F.min("request_id").alias("request_id"))
               .select("request_id", F.lit(True).alias("_won")))
    clock = ntz(as_of)
    won = F.col("_won").isNotNull()
    new_id = ids_after(t.seat_reservation, "reservation_id", requests, "request_id")
    return (requests.join(winners, "request_id", "left")
            .select("request_id", "seat_id", "profile_id",
                    F.when(~won, F.lit("SEAT_HELD")).alias("error_code"),
                    F.when(won, F.lit("HELD")).alias("status"),
                    F.when(won, clock).alias("created_at"),
                    F.when(won, plus_minutes(clock, HOLD_MINUTES)).alias("expires_at"),
                    F.when(won, new_id).alias("reservation_id"),
                    "start_stop_number", "end_stop_number"))


RESERVE_SEATS_COLUMNS = ["request_id", "seat_id", "profile_id", "error_code", "status",
                         "created_at", "expires_at", "reservation_id"]


def held_reservations(outcomes: DataFrame) -> DataFrame:
    """The new reservation rows of accepted holds."""
    return (outcomes.filter(F.col("error_code").isNull())
            .select("reservation_id", "seat_id", "profile_id",
                    F.lit(None).cast("long").alias("ticket_id"), "status",
                    "start_stop_number", "end_stop_number", "created_at", "expires_at"))


RESERVE_SEATS_SQL = """
WITH req AS (
  SELECT DISTINCT request_id, seat_id, profile_id, start_stop_number, end_stop_number
  FROM booking_request
  WHERE request_kind = 'HOLD' AND seat_id IS NOT NULL AND profile_id IS NOT NULL
    AND start_stop_number IS NOT NULL AND end_stop_number IS NOT NULL),
blocked AS (
  SELECT DISTINCT seat_id FROM seat_reservation
  WHERE status = 'HELD' AND expires_at > TIMESTAMP '2024-07-01 00:00:00'),
win AS (
  SELECT seat_id, min(request_id) AS request_id FROM req
  WHERE seat_id NOT IN (SELECT seat_id FROM blocked) GROUP BY seat_id)
SELECT r.request_id, r.seat_id, r.profile_id,
       CASE WHEN w.request_id IS NULL THEN 'SEAT_HELD' END AS error_code,
       CASE WHEN w.request_id IS NOT NULL THEN 'HELD' END AS status,
       CASE WHEN w.request_id IS NOT NULL THEN TIMESTAMP '2024-07-01 00:00:00' END AS created_at,
       CASE WHEN w.request_id IS NOT NULL THEN TIMESTAMP '2024-07-01 00:10:00' END AS expires_at,
       CASE WHEN w.request_id IS NOT NULL THEN
         (SELECT coalesce(max(reservation_id), 0) FROM seat_reservation)
         + r.request_id - (SELECT min(request_id) FROM req) + 1 END AS reservation_id
FROM req r LEFT JOIN win w ON w.request_id = r.request_id
"""


# ---------------------------------------------------------------- purchases

def buy_tickets(t: RailTables, requests: DataFrame | None = None, as_of=None) -> DataFrame:
    """Turn held reservations into PAID tickets, debiting payers in request order.

    Checks, first failure wins: NO_RESERVATION; DEFERRED (another payer named
    the reservation first); ALREADY_PROCESSED (not HELD, or bought earlier in
    this batch); HOLD_EXPIRED (expiry before ``as_of``); NO_USER (unknown
    account or NULL balance); INSUFFICIENT_FUNDS (balance left < price); then
    the ticket rules.  Price is 10.00 per stop of the segment.  Returns one row
    per request with the outcome and the ticket a success creates.
    """
    requests = buy_requests(t) if requests is None else requests
    reservations = t.seat_reservation.select(
        "reservation_id", F.col("seat_id"), F.col("profile_id"),
        F.col("status").alias("_status"), F.col("expires_at").alias("_expires"),
        "start_stop_number", "end_stop_number", F.lit(True).alias("_exists"))
    seats = t.seat.select("seat_id", F.col("travel_id"))
    accounts = t.account.select("user_id", F.col("user_balance").alias("balance"))
    first_payer = (requests.groupBy("reservation_id")
                   .agg(F.min_by("user_id", "request_id").alias("_first_payer")))
    first_try = (requests.groupBy("reservation_id", "user_id")
                 .agg(F.min("request_id").alias("_first_try")))

    # The agency account pays a large share of all purchases: its requests are
    # salted over many tasks when they meet the accounts.
    rows = (requests.join(reservations, "reservation_id", "left")
            .join(seats, "seat_id", "left")
            .join(first_payer, "reservation_id", "left")
            .join(first_try, ["reservation_id", "user_id"], "left"))
    rows = salted_join(rows, accounts.select("user_id", F.lit(True).alias("_payer_known"),
                                             F.col("balance").alias("_balance")),
                       "user_id", "left")
    price = ((F.col("end_stop_number") - F.col("start_stop_number")).cast("decimal(10,2)")
             * F.lit(PRICE_PER_STOP)).cast("decimal(10,2)")
    rows = rows.withColumn("price", price)
    static = first_failure(
        (F.col("_exists").isNull(), "NO_RESERVATION"),
        (F.col("user_id") != F.col("_first_payer"), "DEFERRED"),
        (F.col("_status") != "HELD", "ALREADY_PROCESSED"),
        (F.col("_expires") < ntz(as_of), "HOLD_EXPIRED"),
        (F.col("_payer_known").isNull() | F.col("_balance").isNull(), "NO_USER"),
    )
    checked = ticket_errors(rows, t, as_of).withColumnRenamed("error_code", "_rule")
    checked = checked.withColumn("_static", static)
    is_first = F.col("request_id") == F.col("_first_try")
    checked = checked.withColumn(
        "candidate", F.col("_static").isNull() & F.col("_rule").isNull() & is_first)
    folded = budget_fold(checked, accounts, payer="user_id", order_col="request_id",
                         price="price", candidate="candidate", balance="balance")
    first_won = (folded.filter(F.col("accepted"))
                 .select("reservation_id", F.lit(True).alias("_bought")))
    judged = folded.join(first_won, "reservation_id", "left")
    repeat_after_sale = ((F.col("user_id") == F.col("_first_payer")) & ~is_first
                         & F.col("_bought").isNotNull())
    code = (F.when(F.col("_static").isNotNull() & ~repeat_after_sale, F.col("_static"))
            .when(repeat_after_sale, F.lit("ALREADY_PROCESSED"))
            .when(F.col("balance_before") < F.col("price"), F.lit("INSUFFICIENT_FUNDS"))
            .when(F.col("_rule").isNotNull(), F.col("_rule"))
            .when(~F.col("accepted"), F.lit("ALREADY_PROCESSED")))
    clock = ntz(as_of)
    departures = (t.travel.select("travel_id", "travel_departure")
                  .join(route_stop_map(t.travel_route, fields=["departure_offset_minutes"]),
                        "travel_id"))
    ok = F.col("error_code").isNull()
    new_ticket = ids_after(t.ticket, "ticket_id", requests, "request_id")
    return (judged.withColumn("error_code", code)
            .join(departures, "travel_id", "left")
            .select("request_id", "reservation_id", "user_id", "price", "error_code",
                    F.when(ok, (F.col("balance_before") - F.col("price"))
                           .cast("decimal(10,2)")).alias("balance_after"),
                    F.when(ok, new_ticket).alias("ticket_id"), "travel_id", "profile_id",
                    "seat_id", "start_stop_number", "end_stop_number",
                    F.when(ok, plus_minutes("travel_departure",
                                            stop_at("stops", "start_stop_number")
                                            .getField("departure_offset_minutes")))
                    .alias("departure_date"),
                    F.when(ok, clock).alias("ticket_created_at")))


BUY_TICKETS_COLUMNS = ["request_id", "reservation_id", "user_id", "price", "error_code",
                       "balance_after"]


def issued_tickets(outcomes: DataFrame) -> DataFrame:
    """Ticket rows created by successful purchases."""
    return (outcomes.filter(F.col("error_code").isNull())
            .select("ticket_id", "travel_id", "profile_id", "seat_id",
                    F.col("price").alias("ticket_price"), "departure_date",
                    "start_stop_number", "end_stop_number", "ticket_created_at",
                    F.lit("PAID").alias("ticket_status")))


def debited_accounts(account: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Accounts with every successful purchase's price taken off the balance."""
    spent = (outcomes.filter(F.col("error_code").isNull())
             .groupBy("user_id").agg(F.sum("price").alias("_spent")))
    return (account.join(spent, "user_id", "left")
            .withColumn("user_balance", F.when(F.col("_spent").isNull(), F.col("user_balance"))
                        .otherwise((F.col("user_balance") - F.col("_spent"))
                                   .cast("decimal(10,2)")))
            .select(*account.columns))


def purchased_reservations(reservation: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reservations with bought ones marked PURCHASED and linked to their ticket."""
    bought = (outcomes.filter(F.col("error_code").isNull())
              .select("reservation_id", F.col("ticket_id").alias("_ticket")))
    return (reservation.join(bought, "reservation_id", "left")
            .withColumn("status", F.when(F.col("_ticket").isNotNull(), F.lit("PURCHASED"))
                        .otherwise(F.col("status")))
            .withColumn("ticket_id", F.coalesce("_ticket", "ticket_id"))
            .select(*reservation.columns))


# ----------------------------------------------------------- status changes

TERMINAL = ("EXPIRED", "CANCELLED")


def judge_status_sequence(t: RailTables, as_of=None) -> DataFrame:
    """Judge STATUS requests per reservation in request order, each against the
    status the earlier ones left.

    Before a reservation reaches EXPIRED or CANCELLED every request is applied
    except a purchase of a lapsed hold while the status is HELD; the status is
    HELD exactly when the last earlier request that was not a purchase set HELD
    (or there is none and the stored status is HELD).  The first request to a
    terminal status freezes the reservation; later requests pass only when
    they name that same status.  That needs a running maximum and a few
    aggregates per reservation, never a sequential walk.
    Returns one row per request: ``request_id, reservation_id, new_status,
    error_code``.
    """
    stored = t.seat_reservation.select(
        "reservation_id", F.col("status").alias("_stored"),
        F.coalesce(F.col("expires_at") < ntz(as_of), F.lit(False)).alias("_lapsed"))
    reqs = status_requests(t).join(stored, "reservation_id")
    new = F.col("new_status")
    freeze = (reqs.filter(new.isin(*TERMINAL))
              .groupBy("reservation_id")
              .agg(F.min("request_id").alias("_frozen_at"),
                   F.min_by("new_status", "request_id").alias("_frozen_as")))
    marked = reqs.withColumn("_np", F.when(new != "PURCHASED", F.col("request_id")))
    scanned = running_max(marked, "reservation_id", "request_id", "_np", "_last_np")
    setters = reqs.select("reservation_id", F.col("request_id").alias("_last_np"),
                          F.col("new_status").alias("_last_np_status"))
    judged = (scanned.join(freeze, "reservation_id", "left")
              .join(setters, ["reservation_id", "_last_np"], "left"))
    held_before = F.coalesce(F.col("_last_np_status"), F.col("_stored")) == "HELD"
    after_freeze = F.col("_frozen_at").isNotNull() & (F.col("request_id") > F.col("_frozen_at"))
    code = first_failure(
        (F.col("_stored").isin(*TERMINAL) & (new != F.col("_stored")), "TERMINAL_STATUS"),
        (after_freeze & (new != F.col("_frozen_as")), "TERMINAL_STATUS"),
        (~F.col("_stored").isin(*TERMINAL) & ~after_freeze & F.col("_lapsed")
         & (new == "PURCHASED") & held_before, "HOLD_EXPIRED"),
    )
    return judged.select("request_id", "reservation_id", "new_status",
                         code.alias("error_code"), "_frozen_as")


def status_change_apply(t: RailTables, as_of=None) -> DataFrame:
    """Final status of every reservation after its STATUS requests.

    Returns ``reservation_id, status, changed``; the refused requests with
    their reasons come from ``judge_status_sequence``.
    """
    return final_statuses(t.seat_reservation, judge_status_sequence(t, as_of))


def final_statuses(reservation: DataFrame, judged: DataFrame) -> DataFrame:
    """Final status per reservation from its judged STATUS requests.

    A refused request leaves the status as it was; the status after the last
    request is its own target when accepted, else the status it met, which is
    HELD (a lapsed purchase) or the frozen terminal status.
    """
    last = (judged.groupBy("reservation_id")
            .agg(F.max_by(F.struct("new_status", "error_code"), "request_id").alias("_last"),
                 F.max("_frozen_as").alias("_frozen_as")))
    final = (F.when(F.col("_stored").isin(*TERMINAL), F.col("_stored"))
             .when(F.col("_frozen_as").isNotNull(), F.col("_frozen_as"))
             .when(F.col("_last").isNull(), F.col("_stored"))
             .when(F.col("_last.error_code").isNull(), F.col("_last.new_status"))
             .otherwise(F.lit("HELD")))
    stored = reservation.select("reservation_id", F.col("status").alias("_stored"))
    return (stored.join(last, "reservation_id", "left")
            .select("reservation_id", final.alias("status"),
                    (final != F.col("_stored")).alias("changed")))


def applied_statuses(reservation: DataFrame, final: DataFrame) -> DataFrame:
    """The reservation table with the final statuses written in."""
    return (reservation.join(final.select("reservation_id", F.col("status").alias("_final")),
                             "reservation_id", "left")
            .withColumn("status", F.coalesce("_final", "status"))
            .select(*reservation.columns))


STATUS_CHANGE_APPLY_SQL = """
WITH RECURSIVE req AS (
  SELECT q.request_id, q.reservation_id, q.new_status,
         row_number() OVER (PARTITION BY q.reservation_id ORDER BY q.request_id) AS rn
  FROM (SELECT DISTINCT request_id, reservation_id, new_status FROM booking_request
        WHERE request_kind = 'STATUS' AND reservation_id IS NOT NULL
          AND new_status IS NOT NULL) q
  JOIN seat_reservation sr ON sr.reservation_id = q.reservation_id),
walk AS (
  SELECT reservation_id, CAST(0 AS BIGINT) AS rn, status AS cur, expires_at
  FROM seat_reservation
  UNION ALL
  SELECT w.reservation_id, q.rn,
         CASE WHEN (w.cur = 'HELD' AND q.new_status = 'PURCHASED'
                    AND w.expires_at < TIMESTAMP '2024-07-01 00:00:00')
                OR (w.cur IN ('EXPIRED', 'CANCELLED') AND q.new_status <> w.cur)
              THEN w.cur ELSE q.new_status END,
         w.expires_at
  FROM walk w JOIN req q ON q.reservation_id = w.reservation_id AND q.rn = w.rn + 1),
final AS (SELECT reservation_id, arg_max(cur, rn) AS cur FROM walk GROUP BY reservation_id)
SELECT sr.reservation_id, f.cur AS status, f.cur <> sr.status AS changed
FROM seat_reservation sr JOIN final f ON f.reservation_id = sr.reservation_id
"""


BUY_TICKETS_SQL = """
WITH RECURSIVE req AS (
  SELECT DISTINCT request_id, reservation_id, user_id FROM booking_request
  WHERE request_kind = 'BUY' AND reservation_id IS NOT NULL AND user_id IS NOT NULL),
first_payer AS (
  SELECT reservation_id, arg_min(user_id, request_id) AS payer FROM req GROUP BY reservation_id),
info AS (
  SELECT q.request_id, q.reservation_id, q.user_id,
         CAST((sr.end_stop_number - sr.start_stop_number) * 10 AS DECIMAL(10,2)) AS price,
         CASE WHEN sr.reservation_id IS NULL THEN 'NO_RESERVATION'
              WHEN q.user_id <> fp.payer THEN 'DEFERRED'
              WHEN sr.status <> 'HELD' THEN 'ALREADY_PROCESSED'
              WHEN sr.expires_at < TIMESTAMP '2024-07-01 00:00:00' THEN 'HOLD_EXPIRED'
              WHEN a.user_id IS NULL OR a.user_balance IS NULL THEN 'NO_USER'
         END AS static_code,
         CASE WHEN tv.travel_id IS NULL OR NOT EXISTS (
                SELECT 1 FROM travel_route r WHERE r.travel_id = se.travel_id
                  AND r.travel_stop_number = sr.start_stop_number) THEN 'START_STOP_MISSING'
              WHEN NOT EXISTS (
                SELECT 1 FROM travel_route r WHERE r.travel_id = se.travel_id
                  AND r.travel_stop_number = sr.end_stop_number) THEN 'END_STOP_MISSING'
              WHEN sr.end_stop_number <= sr.start_stop_number THEN 'STOP_ORDER'
              WHEN tv.travel_departure < TIMESTAMP '2024-07-01 00:00:00' THEN 'DEPARTED'
         END AS rule_code,
         a.user_balance AS balance,
         row_number() OVER (PARTITION BY q.user_id ORDER BY q.request_id) AS rn
  FROM req q
  LEFT JOIN seat_reservation sr ON sr.reservation_id = q.reservation_id
  LEFT JOIN first_payer fp ON fp.reservation_id = q.reservation_id
  LEFT JOIN account a ON a.user_id = q.user_id
  LEFT JOIN seat se ON se.seat_id = sr.seat_id
  LEFT JOIN travel tv ON tv.travel_id = se.travel_id),
walk AS (
  SELECT DISTINCT user_id, CAST(0 AS BIGINT) AS rn, balance AS bal,
         CAST([] AS BIGINT[]) AS bought, CAST(NULL AS BIGINT) AS request_id,
         CAST(NULL AS VARCHAR) AS error_code
  FROM info
  UNION ALL
  SELECT w.user_id, i.rn,
         CASE WHEN s.code IS NULL THEN w.bal - i.price ELSE w.bal END,
         CASE WHEN s.code IS NULL THEN list_append(w.bought, i.reservation_id)
              ELSE w.bought END,
         i.request_id, s.code
  FROM walk w
  JOIN info i ON i.user_id = w.user_id AND i.rn = w.rn + 1,
  LATERAL (SELECT CASE
      WHEN list_contains(w.bought, i.reservation_id) THEN 'ALREADY_PROCESSED'
      WHEN i.static_code IS NOT NULL THEN i.static_code
      WHEN w.bal < i.price THEN 'INSUFFICIENT_FUNDS'
      WHEN i.rule_code IS NOT NULL THEN i.rule_code
    END AS code) s)
SELECT i.request_id, i.reservation_id, i.user_id, i.price, w.error_code,
       CASE WHEN w.error_code IS NULL THEN CAST(w.bal AS DECIMAL(10,2)) END AS balance_after
FROM info i JOIN walk w ON w.request_id = i.request_id
"""
