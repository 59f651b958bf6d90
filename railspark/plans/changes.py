"""Changes to stored bookings: lapsed holds, refunds and passengers on seats sold twice.

Functions named after a query return its outcomes.  The helpers after them derive the new
tables from the outcomes, which the jobs publish together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import first_failure, ntz, overlaps
from railspark.plans.validation import status_requests, ticket_errors
from railspark.session import cut_lineage
from railspark.sources.tables import RailTables

# The seat decisions travel with their job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT = ["start_stop_number", "end_stop_number"]


# ---------------------------------------------------------------- lapsed holds

def _lapsed(as_of):
    return (F.col("status") == "HELD") & (F.col("expires_at") < ntz(as_of))


def hold_expiry_sweep(t: RailTables, as_of=None) -> DataFrame:
    """Holds that lapsed before ``as_of``, and whether their segment can be sold again.

    A segment is ``freed`` if no other hold or purchase of its seat overlaps it once all
    lapsed holds are gone.  Both sides are reduced to distinct segments per seat first, so a
    seat with very many reservations stays small.
    """
    lapsed = t.seat_reservation.filter(_lapsed(as_of)).select("reservation_id", "seat_id", *SEGMENT)
    live = t.seat_reservation.filter(F.col("status").isin("HELD", "PURCHASED")
                                     & ~F.coalesce(_lapsed(as_of), F.lit(False))) \
        .select("seat_id", F.col("start_stop_number").alias("start"), F.col("end_stop_number").alias("end")) \
        .distinct()
    taken = lapsed.select("seat_id", *SEGMENT).distinct().join(live, "seat_id") \
        .filter(overlaps(F.col("start_stop_number"), F.col("end_stop_number"), F.col("start"), F.col("end"))) \
        .select("seat_id", *SEGMENT).distinct().withColumn("taken", F.lit(True))
    return lapsed.join(taken, ["seat_id", *SEGMENT], "left") \
        .select("reservation_id", "seat_id", *SEGMENT, F.col("taken").isNull().alias("freed"))


HOLD_EXPIRY_SWEEP_SQL = """
WITH swept AS (
  SELECT *, status = 'HELD' AND coalesce(expires_at < TIMESTAMP '2024-07-01 00:00:00', false) AS lapsed
  FROM seat_reservation)
SELECT h.reservation_id, h.seat_id, h.start_stop_number, h.end_stop_number,
       NOT EXISTS (SELECT 1 FROM swept o
                   WHERE o.seat_id = h.seat_id AND o.status IN ('HELD', 'PURCHASED') AND NOT o.lapsed
                     AND o.start_stop_number < h.end_stop_number
                     AND o.end_stop_number > h.start_stop_number) AS freed
FROM swept h WHERE h.lapsed
"""


def swept_reservations(reservation: DataFrame, as_of=None) -> DataFrame:
    """All reservations, with lapsed holds as EXPIRED."""
    return reservation.withColumn(
        "status", F.when(_lapsed(as_of), F.lit("EXPIRED")).otherwise(F.col("status")))


# --------------------------------------------------------------------- refunds

def cancellation_refund_run(t: RailTables, as_of=None) -> DataFrame:
    """Outcome of every logged request to cancel a purchased reservation.

    First failure: NO_RESERVATION; NOT_PURCHASED; NO_TICKET (no or an unknown ticket);
    NOT_PAID; then the ticket rules, so nothing is refunded after departure; NO_USER (no
    account, or one without a balance).

    Requests count in the order of their ids.  All checks but two depend on stored rows
    only, so of the requests that pass them the first for each ticket is granted.  Later ones
    find the reservation cancelled or, through another reservation, the ticket refunded.
    """
    requests = status_requests(t).filter("new_status = 'CANCELLED'").select("request_id", "reservation_id")
    reservations = t.seat_reservation.select("reservation_id", F.col("status").alias("reserved"), "ticket_id")
    owners = t.passenger_profile.select("profile_id", "user_id")
    accounts = t.account.filter("user_balance is not null").select("user_id", F.lit(True).alias("can_credit"))

    # Each reservation is looked up once, however often its cancellation is requested.
    asked = requests.select("reservation_id").distinct().join(reservations, "reservation_id")
    tickets = t.ticket.join(asked.select("ticket_id").distinct(), "ticket_id", "left_semi")
    tickets = ticket_errors(tickets, t, as_of).withColumnRenamed("error_code", "rule") \
        .join(owners, "profile_id", "left").join(accounts, "user_id", "left") \
        .select("ticket_id", "ticket_status", "ticket_price", "rule", "user_id", "can_credit")
    failure = first_failure(
        (F.col("reserved").isNull(), "NO_RESERVATION"),
        (F.col("reserved") != "PURCHASED", "NOT_PURCHASED"),
        (F.col("ticket_price").isNull(), "NO_TICKET"),
        (F.col("ticket_status") != "PAID", "NOT_PAID"),
        (F.col("rule").isNotNull(), "rule"),
        (F.col("can_credit").isNull(), "NO_USER"))
    judged = cut_lineage(
        requests.join(asked.join(tickets, "ticket_id", "left"), "reservation_id", "left")
        .withColumn("failure", failure)
        .withColumn("failure", F.when(F.col("failure") == "rule", F.col("rule")).otherwise(F.col("failure"))))
    granted = judged.filter("failure is null").groupBy("ticket_id").agg(
        F.min(F.struct("request_id", "reservation_id")).alias("granted"))
    error = (F.when(F.col("failure").isNotNull(), F.col("failure"))
             .when(F.col("request_id") == F.col("granted.request_id"), F.lit(None))
             .when(F.col("reservation_id") == F.col("granted.reservation_id"), F.lit("NOT_PURCHASED"))
             .otherwise(F.lit("NOT_PAID")))
    outcome = judged.join(granted, "ticket_id", "left").withColumn("error_code", error)
    return outcome.select(
        "request_id", "reservation_id",
        *[F.when(F.col("error_code").isNull(), F.col(c)).alias(name) for c, name in (
            ("ticket_id", "ticket_id"), ("user_id", "user_id"), ("ticket_price", "refund"))], "error_code")


def refunded_tables(t: RailTables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """The account, ticket and seat_reservation tables after the granted cancellations."""
    granted = outcomes.filter("error_code is null")
    credits = granted.groupBy("user_id").agg(F.sum("refund").alias("credit"))
    account = t.account.join(credits, "user_id", "left").withColumn(
        "user_balance", (F.col("user_balance") + F.coalesce("credit", F.lit(0))).cast("decimal(10,2)"))

    def marked(table: DataFrame, key: str, column: str, value: str) -> DataFrame:
        changed = granted.select(key, F.lit(value).alias("changed"))
        return table.join(changed, key, "left").withColumn(column, F.coalesce("changed", column)) \
            .select(*table.columns)

    return {"account": account.select(*t.account.columns),
            "ticket": marked(t.ticket, "ticket_id", "ticket_status", "REFUNDED"),
            "seat_reservation": marked(t.seat_reservation, "reservation_id", "status", "CANCELLED")}


# ------------------------------------------------------------- seats sold twice

def _clashes(taken: set[tuple[int, int]], start: int, end: int) -> bool:
    return any(s < end and start < e for s, e in taken)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _must_move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Purchases sorted by seat and id, each with whether it must leave its seat."""
    def decided():
        seat, kept = None, set()
        for own_seat, reservation_id, start, end in _rows(batches):
            if own_seat != seat:
                seat, kept = own_seat, set()
            moves = _clashes(kept, start, end)
            if not moves:
                kept.add((start, end))
            yield reservation_id, moves
    return _batches(decided(), pa.schema([("reservation_id", pa.int64()), ("moves", pa.bool_())]))


SEAT, TAKEN, MOVING = range(3)


def _new_seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first free seat of each moving purchase.

    Rows come by travel: its seats in order, their taken segments, then the purchases that
    move.  Only one travel's seats are held at a time, each with its distinct segments.
    """
    def placed():
        travel, seats = None, {}
        for own_travel, kind, _, row_id, start, end in _rows(batches):
            if own_travel != travel:
                travel, seats = own_travel, {}
            if kind == SEAT:
                seats[row_id] = set()
            elif kind == TAKEN:
                seats[row_id].add((start, end))
            else:
                free = next((seat for seat, taken in seats.items() if not _clashes(taken, start, end)), None)
                if free is not None:
                    seats[free].add((start, end))
                yield row_id, free
    return _batches(placed(), pa.schema([("reservation_id", pa.int64()), ("new_seat_id", pa.int64())]))


def double_sale_reseating(t: RailTables, as_of=None) -> DataFrame:
    """New seats for passengers whose seat was sold twice, on travels yet to depart.

    The earlier purchase keeps the seat.  The others, in the order of their ids, take the
    free seat with the lowest number on the same travel; ``new_seat_id`` is NULL if none is
    left.  Holds keep their seats whether they lapsed or not.

    Both steps read sorted rows one after another, so a busy seat or travel costs time in one
    task but no more memory than its distinct segments.
    """
    coming = t.travel.filter(F.col("travel_departure") >= ntz(as_of)).select("travel_id")
    seats = t.seat.join(coming, "travel_id", "left_semi").select("travel_id", "seat_id", "seat_number")
    booked = t.seat_reservation.filter(F.col("status").isin("HELD", "PURCHASED")) \
        .select("reservation_id", "seat_id", "status", *SEGMENT).join(seats.drop("seat_number"), "seat_id")
    decided = booked.filter("status = 'PURCHASED'").select("seat_id", "reservation_id", *SEGMENT) \
        .repartition("seat_id").sortWithinPartitions("seat_id", "reservation_id") \
        .mapInArrow(_must_move, "reservation_id long, moves boolean").filter("moves").select("reservation_id")
    moving = cut_lineage(booked.join(decided, "reservation_id")
                         .select("reservation_id", "travel_id", "seat_id", *SEGMENT))

    travels = moving.select("travel_id").distinct()
    none = F.lit(None).cast("int")
    rows = seats.join(travels, "travel_id", "left_semi").select(
        "travel_id", F.lit(SEAT).alias("kind"), F.col("seat_number").cast("long").alias("place"),
        F.col("seat_id").alias("row_id"), none.alias("start"), none.alias("end"))
    taken = booked.join(travels, "travel_id", "left_semi") \
        .join(moving.select("reservation_id"), "reservation_id", "left_anti") \
        .select("travel_id", F.lit(TAKEN), F.lit(0).cast("long"), "seat_id", *SEGMENT).distinct()
    movers = moving.select("travel_id", F.lit(MOVING), F.lit(0).cast("long"), "reservation_id", *SEGMENT)
    placed = rows.union(taken).union(movers).repartition("travel_id") \
        .sortWithinPartitions("travel_id", "kind", "place", "row_id") \
        .mapInArrow(_new_seats, "reservation_id long, new_seat_id long")
    return moving.join(placed, "reservation_id").select(
        "reservation_id", "travel_id", F.col("seat_id").alias("old_seat_id"), "new_seat_id")


def reseated_tables(t: RailTables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """The seat_reservation and ticket tables with the new seats.

    A ticket follows its reservation if it is for the same travel; of several reservations
    that name it, the one with the lowest id.
    """
    moved = outcomes.filter("new_seat_id is not null").select("reservation_id", "travel_id", "new_seat_id")
    reservation = t.seat_reservation.join(moved.drop("travel_id"), "reservation_id", "left")
    linked = moved.join(t.seat_reservation.select("reservation_id", "ticket_id"), "reservation_id") \
        .groupBy("ticket_id", "travel_id").agg(F.min_by("new_seat_id", "reservation_id").alias("new_seat_id"))
    ticket = t.ticket.join(linked, ["ticket_id", "travel_id"], "left")
    return {name: df.withColumn("seat_id", F.coalesce("new_seat_id", "seat_id")).select(*t.table(name).columns)
            for name, df in (("seat_reservation", reservation), ("ticket", ticket))}
