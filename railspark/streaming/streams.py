"""Structured Streaming jobs over the request logs and the ticket table.

Sources are the stored tables read as file streams; a live deployment points
the same functions at the folder the log is delivered into.  Every query
checkpoints its progress (and its operator state) under a folder the caller
names, so a restart resumes without losing or repeating rows:

* plain transformations write to a file sink, which commits each batch once;
* results kept up to date batch by batch go through ``foreachBatch`` into an
  append-only ``BatchLog`` (see ``state.py``): a batch writes only its own rows
  and commits once, and the current result is derived when it is read.

``run_*`` functions process everything available (``availableNow``) and return
the final result as a batch DataFrame.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.functions import hour_start, is_blank, month_start, name_key
from railspark.functions.time import utc_instant, utc_wall_clock
from railspark.plans import booking
from railspark.session import cut_lineage
from railspark.sources.schemas import TABLES
from railspark.sources.tables import RailTables, read_table
from railspark.sources.warehouse import publish_tables, read_published
from railspark.streaming.state import BatchLog

HOLD_MINUTES = 10

# The hold decision travels with its job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` below ``root`` with its declared schema."""
    reader = spark.readStream.schema(TABLES[name]).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def run_available(query_builder, checkpoint: str) -> None:
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------ dedup stream

def booking_dedup(requests: DataFrame) -> DataFrame:
    """Pass each request id on once; the seen ids are kept as operator state."""
    return requests.dropDuplicates(["request_id"])


def run_booking_dedup(spark: SparkSession, root: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    stream = booking_dedup(read_stream(spark, root, "booking_request", max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").option("path", f"{work}/out")
         .outputMode("append"), f"{work}/checkpoint")
    return spark.read.schema(TABLES["booking_request"]).parquet(f"{work}/out")


# ---------------------------------------------------------- request volume

def request_volume(requests: DataFrame) -> DataFrame:
    """Distinct requests per 10-minute window of request time, kind and channel.

    Windows are whole ten minutes of the stored wall-clock times, whatever the
    session zone.  No window is ever closed, so a request counts however late
    it arrives; the state holds the seen ids and one row per window and key.
    """
    events = requests.withColumn("_event", utc_instant("requested_at"))
    return (events.dropDuplicates(["request_id"])
            .groupBy(F.window("_event", "10 minutes"), "request_kind", "channel")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(utc_wall_clock("window.start").alias("window_start"),
                    utc_wall_clock("window.end").alias("window_end"), "request_kind", "channel",
                    "requests"))


def run_request_volume(spark: SparkSession, root: str, work: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{work}/log")
    stream = request_volume(read_stream(spark, root, "booking_request", max_files_per_trigger))
    run_available(stream.writeStream.outputMode("update").foreachBatch(_append(log, "request_volume")),
         f"{work}/checkpoint")
    return log.latest_per_key("request_volume", ["window_start", "request_kind", "channel"])


def _append(log: BatchLog, name: str):
    """foreachBatch function logging the rows that update mode emits (each the
    whole current row of its key); the newest row per key is the result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {name: batch})
    return write


# ---------------------------------------------------------- search demand

def search_demand(requests: DataFrame) -> DataFrame:
    """Hourly searches per (trimmed, lower-cased) station pair; requests without
    two distinct names are skipped."""
    frm, to = F.col("from_station"), F.col("to_station")
    usable = ~is_blank(frm) & ~is_blank(to) & (F.lower(frm) != F.lower(to))
    return (requests.filter(usable)
            .groupBy(hour_start("requested_at").alias("hour_start"),
                     name_key(frm).alias("from_key"), name_key(to).alias("to_key"))
            .agg(F.count(F.lit(1)).alias("requests")))


def run_search_demand(spark: SparkSession, root: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{work}/log")
    stream = search_demand(read_stream(spark, root, "search_request", max_files_per_trigger))
    run_available(stream.writeStream.outputMode("update").foreachBatch(_append(log, "search_demand")),
         f"{work}/checkpoint")
    return log.latest_per_key("search_demand", ["hour_start", "from_key", "to_key"])


# ----------------------------------------------------------- monthly sales

def _monthly_merge(log: BatchLog):
    """Log a batch's monthly partial sums with its count of first-seen
    (month, passenger) pairs, and the monthly table as it stands after the
    batch, in one commit.  No month is ever closed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        status = F.col("ticket_status")
        keyed = batch.withColumn("sale_month", month_start("ticket_created_at"))
        pairs = keyed.select("sale_month", "profile_id").distinct()
        seen = log.read("pairs")
        if seen is not None:
            pairs = pairs.join(seen.drop("batch_id"), ["sale_month", "profile_id"], "left_anti")
        pairs = cut_lineage(pairs)
        fresh = pairs.groupBy("sale_month").agg(F.count(F.lit(1)).alias("new_passengers"))
        sums = cut_lineage(keyed.groupBy("sale_month").agg(
            F.count(F.lit(1)).alias("total_tickets"),
            F.count(F.when(status == "PAID", 1)).alias("paid_tickets"),
            F.count(F.when(status == "REFUNDED", 1)).alias("refunded_tickets"),
            F.sum(F.when(status == "PAID", F.col("ticket_price")))
            .cast("decimal(20,2)").alias("revenue"),
            F.sum(F.when(status == "REFUNDED", F.col("ticket_price")))
            .cast("decimal(20,2)").alias("refunded_amount"))
            .join(fresh, "sale_month", "left"))
        earlier = log.read("sums")
        every = sums if earlier is None else earlier.drop("batch_id").unionByName(sums)
        log.write(batch_id, {"sums": sums, "pairs": pairs, "monthly": monthly_from_sums(every)})
    return write


def monthly_from_sums(sums: DataFrame) -> DataFrame:
    """Monthly statistics summed over per-batch sums."""
    totals = sums.groupBy("sale_month").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["total_tickets", "paid_tickets",
                                                  "refunded_tickets"]],
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("refunded_amount").cast("decimal(20,2)").alias("refunded_amount"),
        F.coalesce(F.sum("new_passengers"), F.lit(0)).cast("long").alias("unique_passengers"))
    return totals.select("sale_month", "total_tickets", "paid_tickets", "refunded_tickets",
                         "revenue", "refunded_amount", "unique_passengers",
                         F.when(F.col("paid_tickets") > 0,
                                F.col("revenue").cast("double") / F.col("paid_tickets"))
                         .alias("avg_ticket_price"))


def run_monthly_sales(spark: SparkSession, root: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the monthly table up to date batch by batch; returns its newest version."""
    log = BatchLog(spark, f"{work}/log")
    tickets = read_stream(spark, root, "ticket", max_files_per_trigger)
    run_available(tickets.writeStream.foreachBatch(_monthly_merge(log)), f"{work}/checkpoint")
    return log.latest_batch("monthly").orderBy(F.col("sale_month").desc())


# ------------------------------------------------------------ hold outcomes

HOLD_OUTCOME = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("seat_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("expires_at", T.TimestampNTZType()),
])


_NO_TIME = -(1 << 63)


def _decide_sorted(batches):
    """Decide HOLD requests streamed in (seat, request id) order.

    Per seat, a request is refused while a stored hold or an earlier accepted
    request is still live at the request's own time; the only state carried
    along is the seat's latest live-until time, so a partition is processed
    batch by batch without holding any seat's requests in memory.
    """
    hold_ns = HOLD_MINUTES * 60 * 1_000_000_000
    current_seat, live_until = None, _NO_TIME
    for pdf in batches:
        seats = pdf["seat_id"].tolist()
        times = pdf["requested_at"].astype("int64").tolist()
        stored = pdf["stored_until"].fillna(pd.Timestamp.min).astype("int64").tolist()
        accepted, expires = [], []
        for seat, t, held_until in zip(seats, times, stored):
            if seat != current_seat:
                current_seat, live_until = seat, _NO_TIME
            blocked = held_until > t or live_until > t
            accepted.append(not blocked)
            expires.append(_NO_TIME if blocked else t + hold_ns)
            if not blocked:
                live_until = max(live_until, t + hold_ns)
        expiry = pd.to_datetime(pd.Series(expires, dtype="int64"), unit="ns")
        expiry[pd.Series(expires) == _NO_TIME] = pd.NaT
        yield pd.DataFrame({"request_id": pdf["request_id"].to_numpy(),
                            "seat_id": pdf["seat_id"].to_numpy(), "accepted": accepted,
                            "expires_at": expiry.to_numpy()})


def hold_outcomes(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Outcomes of HOLD requests, each judged at its own request time.

    Stored holds enter as each seat's latest HELD expiry (one row per seat).
    Requests are hash-partitioned by seat and sorted by (seat, request id)
    inside each partition, then streamed through ``_decide_sorted``; the
    decision is sequential per seat by definition, but no seat's requests are
    ever collected into one group.
    """
    stored = (reservations.filter(F.col("status") == "HELD")
              .groupBy("seat_id").agg(F.max("expires_at").alias("stored_until")))
    keyed = (requests.select("request_id", "seat_id", "requested_at")
             .join(stored, "seat_id", "left")
             .repartition("seat_id")
             .sortWithinPartitions("seat_id", "request_id"))
    return keyed.mapInPandas(_decide_sorted, HOLD_OUTCOME)


def _hold_merge(log: BatchLog, reservations: DataFrame):
    """Log the batch's new HOLD requests and re-decide the seats it touches from
    every request seen, so a late request lands in its place in request-id
    order; the outcomes of a seat are those of the newest batch touching it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        # The stream already passes each request id once (its seen ids are
        # operator state), so the batch holds only new requests.
        fresh = cut_lineage(batch)
        seen = log.read("requests")
        touched = fresh.select("seat_id").distinct()
        history = fresh
        if seen is not None:
            history = (seen.drop("batch_id").join(touched, "seat_id", "left_semi")
                       .unionByName(fresh))
        log.write(batch_id, {"requests": fresh,
                             "outcomes": hold_outcomes(history, reservations)})
    return write


def run_hold_outcomes(spark: SparkSession, root: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{work}/log")
    holds = (read_stream(spark, root, "booking_request", max_files_per_trigger)
             .filter((F.col("request_kind") == "HOLD") & F.col("seat_id").isNotNull()
                     & F.col("profile_id").isNotNull() & F.col("start_stop_number").isNotNull()
                     & F.col("end_stop_number").isNotNull())
             .select("request_id", "seat_id", "profile_id", "start_stop_number",
                     "end_stop_number", "requested_at")
             .dropDuplicates(["request_id"]))
    reservations = read_table(spark, root, "seat_reservation")
    run_available(holds.writeStream.foreachBatch(_hold_merge(log, reservations)), f"{work}/checkpoint")
    outcomes = log.latest_group("outcomes", "seat_id")
    publish_tables(spark, {"seat_reservation": reservations.unionByName(
        accepted_holds(outcomes, log.read("requests"), reservations))}, _hold_tables(log, work))
    return outcomes


def _hold_tables(log: BatchLog, work: str) -> str:
    last = log.read("outcomes").agg(F.max("batch_id")).first()[0]
    return f"{work}/tables/after_batch={last}"


def read_held_reservations(spark: SparkSession, work: str) -> DataFrame:
    """The reservations, accepted holds included, as the last run in ``work`` left them."""
    return read_published(spark, _hold_tables(BatchLog(spark, f"{work}/log"), work), "seat_reservation")


def accepted_holds(outcomes: DataFrame, requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservation rows for accepted holds.

    A late request can still change a seat's decisions, so the rows are derived from
    the final outcomes when a run ends, not appended per batch.  A hold's id lies above
    the stored ones and depends on its request's id alone, so it is the same after
    every run.
    """
    details = requests.select("request_id", "profile_id", "start_stop_number",
                              "end_stop_number", "requested_at")
    accepted = outcomes.filter(F.col("accepted")).join(details, "request_id")
    stored = F.coalesce(reservations.agg(F.max("reservation_id")).scalar(), F.lit(0))
    own = F.abs("request_id") * 2 + (F.col("request_id") < 0).cast("long")
    return accepted.select(
        (stored + 1 + own).alias("reservation_id"),
        "seat_id", "profile_id", F.lit(None).cast("long").alias("ticket_id"),
        F.lit("HELD").alias("status"), "start_stop_number", "end_stop_number",
        F.col("requested_at").alias("created_at"), "expires_at")


# --------------------------------------------------------- purchase stream

def purchase_state(log: BatchLog, base: RailTables) -> RailTables:
    """The tables as the committed purchase batches left them: balances less
    the logged debits, tickets plus the issued ones, reservations marked with
    their logged purchases."""
    debits, issued, bought = log.read("debits"), log.read("tickets"), log.read("purchases")
    if debits is None:
        return base
    spent = debits.groupBy("user_id").agg(F.sum("spent").alias("_spent"))
    account = (base.account.join(spent, "user_id", "left")
               .withColumn("user_balance",
                           F.when(F.col("_spent").isNull(), F.col("user_balance"))
                           .otherwise((F.col("user_balance") - F.col("_spent"))
                                      .cast("decimal(10,2)")))
               .select(*base.account.columns))
    ticket = base.ticket.unionByName(issued.drop("batch_id"))
    marks = bought.select("reservation_id", F.col("ticket_id").alias("_ticket"))
    reservation = (base.seat_reservation.join(marks, "reservation_id", "left")
                   .withColumn("status", F.when(F.col("_ticket").isNotNull(), F.lit("PURCHASED"))
                               .otherwise(F.col("status")))
                   .withColumn("ticket_id", F.coalesce("_ticket", "ticket_id"))
                   .select(*base.seat_reservation.columns))
    return base.replace(account=account, ticket=ticket, seat_reservation=reservation)


def _purchase_batch(log: BatchLog, base: RailTables):
    """Buy a micro-batch of BUY requests against the state the committed
    batches left, then log its outcomes, debits, tickets and purchase marks
    as one commit."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        current = purchase_state(log, base)
        # Each request id reaches the sink once: the stream deduplicates it.
        outcomes = cut_lineage(booking.buy_tickets(current, batch))
        ok = outcomes.filter(F.col("error_code").isNull())
        log.write(batch_id, {
            "outcomes": outcomes.select(*booking.BUY_TICKETS_COLUMNS),
            "debits": ok.groupBy("user_id").agg(F.sum("price").alias("spent")),
            "tickets": booking.issued_tickets(outcomes),
            "purchases": ok.select("reservation_id", "ticket_id"),
        })
    return write


def run_purchase_stream(spark: SparkSession, root: str, work: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    log = BatchLog(spark, f"{work}/log")
    base = RailTables.load(spark, root)
    buys = (read_stream(spark, root, "booking_request", max_files_per_trigger)
            .filter((F.col("request_kind") == "BUY") & F.col("reservation_id").isNotNull()
                    & F.col("user_id").isNotNull())
            .select("request_id", "reservation_id", "user_id")
            .dropDuplicates(["request_id"]))
    run_available(buys.writeStream.foreachBatch(_purchase_batch(log, base)), f"{work}/checkpoint")
    return log.read("outcomes").drop("batch_id")


# ------------------------------------------------- statements of the results
# DuckDB statements of what each stream ends with, over the tables read as a
# batch; the tests compare the streams' final results with them.

BOOKING_DEDUP_SQL = "SELECT DISTINCT * FROM booking_request"

REQUEST_VOLUME_SQL = """
WITH req AS (SELECT DISTINCT request_id, request_kind, channel, requested_at
             FROM booking_request),
w AS (SELECT date_trunc('hour', requested_at)
             + (minute(requested_at) // 10) * INTERVAL 10 MINUTE AS window_start,
             request_kind, channel FROM req)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, request_kind, channel,
       count(*) AS requests
FROM w GROUP BY window_start, request_kind, channel
"""

SEARCH_DEMAND_SQL = """
SELECT date_trunc('hour', requested_at) AS hour_start,
       lower(trim(from_station, ' ')) AS from_key, lower(trim(to_station, ' ')) AS to_key,
       count(*) AS requests
FROM search_request
WHERE from_station IS NOT NULL AND trim(from_station, ' ') <> ''
  AND to_station IS NOT NULL AND trim(to_station, ' ') <> ''
  AND lower(from_station) <> lower(to_station)
GROUP BY 1, 2, 3
"""

HOLD_OUTCOMES_SQL = """
WITH RECURSIVE req AS (
  SELECT DISTINCT request_id, seat_id, requested_at FROM booking_request
  WHERE request_kind = 'HOLD' AND seat_id IS NOT NULL AND profile_id IS NOT NULL
    AND start_stop_number IS NOT NULL AND end_stop_number IS NOT NULL),
ordered AS (
  SELECT r.*, row_number() OVER (PARTITION BY seat_id ORDER BY request_id) AS rn,
         (SELECT max(expires_at) FROM seat_reservation sr
          WHERE sr.seat_id = r.seat_id AND sr.status = 'HELD') AS stored_until
  FROM req r),
walk AS (
  SELECT seat_id, CAST(0 AS BIGINT) AS rn, CAST(NULL AS TIMESTAMP) AS live_until,
         CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS BOOLEAN) AS accepted,
         CAST(NULL AS TIMESTAMP) AS expires_at
  FROM (SELECT DISTINCT seat_id FROM req) s
  UNION ALL
  SELECT o.seat_id, o.rn,
         CASE WHEN coalesce(o.stored_until > o.requested_at, false)
                OR coalesce(w.live_until > o.requested_at, false) THEN w.live_until
              WHEN w.live_until IS NULL
                OR w.live_until < o.requested_at + INTERVAL 10 MINUTE
                THEN o.requested_at + INTERVAL 10 MINUTE
              ELSE w.live_until END,
         o.request_id,
         NOT (coalesce(o.stored_until > o.requested_at, false)
              OR coalesce(w.live_until > o.requested_at, false)),
         CASE WHEN coalesce(o.stored_until > o.requested_at, false)
                OR coalesce(w.live_until > o.requested_at, false) THEN NULL
              ELSE o.requested_at + INTERVAL 10 MINUTE END
  FROM walk w JOIN ordered o ON o.seat_id = w.seat_id AND o.rn = w.rn + 1)
SELECT request_id, seat_id, accepted, expires_at FROM walk WHERE request_id IS NOT NULL
"""
