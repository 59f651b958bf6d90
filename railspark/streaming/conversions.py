"""Hold conversion: which seat holds led to a purchase request in time, and which lapsed.

Holds and requests arrive as two streams, in any order.  Each micro-batch only logs what it
brings: holds, purchase requests and the latest request time, which serves as the clock.  The
logs are what is waiting across restarts, so a hold may come long after its requests and a
request long after its hold.  Outcomes are put together when they are read.

Each run that finds newly lapsed holds also logs one event for each.  An event is final: if a
request in time turns up only after it, the outcome changes but no second event follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.session import cut_lineage
from railspark.sources.schemas import TABLES
from railspark.streaming.state import BatchLog
from railspark.streaming.streams import read_stream, run_available

HOLD_COLUMNS = ["reservation_id", "seat_id", "created_at", "expires_at"]
REQUEST_COLUMNS = ["request_id", "reservation_id", "requested_at"]


def _logged(spark: SparkSession, log: BatchLog, name: str, table: str, columns: list[str]) -> DataFrame:
    rows = log.read(name)
    return spark.createDataFrame([], TABLES[table]).select(*columns) if rows is None \
        else rows.select(*columns).distinct()


def hold_conversions(holds: DataFrame, purchases: DataFrame, latest_request: DataFrame) -> DataFrame:
    """The outcome of each hold and its earliest purchase request in time.

    ``latest_request`` has one row with the time up to which requests are known; holds that
    expire later are still ``OPEN``, and so are all if that time is NULL.
    """
    asked = purchases.select("reservation_id", F.struct("requested_at", "request_id").alias("asked"))
    at = F.col("asked.requested_at")
    in_time = (at >= F.col("created_at")) & (F.col("expires_at").isNull() | (F.col("expires_at") >= at))
    first = F.min(F.when(in_time, F.col("asked"))).alias("first")
    lapsed = F.col("expires_at") < latest_request.select("requested_at").scalar()
    return (holds.join(asked, "reservation_id", "left")
            .groupBy("reservation_id", "seat_id", "expires_at").agg(first)
            .select("reservation_id", "seat_id", "first.request_id", "first.requested_at",
                    F.when(F.col("first").isNotNull(), "BUY_REQUESTED").when(lapsed, "LAPSED")
                    .otherwise("OPEN").alias("outcome")))


def lapse_events(spark: SparkSession, work: str) -> DataFrame | None:
    """One row (``reservation_id``, ``seat_id``) per lapsed hold reported so far; None before the first."""
    return BatchLog(spark, f"{work}/events").read("lapsed")


def _report_lapsed(spark: SparkSession, work: str, outcomes: DataFrame) -> None:
    reported = lapse_events(spark, work)
    lapsed = outcomes.filter("outcome = 'LAPSED'").select("reservation_id", "seat_id")
    number = 0
    if reported is not None:
        lapsed = lapsed.join(reported, "reservation_id", "left_anti")
        number = reported.agg(F.max("batch_id") + 1).first()[0] or 0
    if not lapsed.isEmpty():
        BatchLog(spark, f"{work}/events").write(number, {"lapsed": lapsed})


def run_hold_conversion(spark: SparkSession, root: str, work: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in holds and requests that are new since the last run in ``work``; return all outcomes."""
    hold_log, request_log = BatchLog(spark, f"{work}/holds"), BatchLog(spark, f"{work}/requests")

    def log_holds(batch: DataFrame, batch_id: int) -> None:
        hold_log.write(batch_id, {"holds": batch})

    def log_requests(batch: DataFrame, batch_id: int) -> None:
        request_log.write(batch_id, {
            "purchases": batch.filter("request_kind = 'BUY' and reservation_id is not null").select(*REQUEST_COLUMNS),
            "clock": batch.agg(F.max("requested_at").alias("requested_at"))})

    holds = read_stream(spark, root, "seat_reservation", max_files_per_trigger) \
        .filter("status = 'HELD'").select(*HOLD_COLUMNS)
    run_available(holds.writeStream.foreachBatch(log_holds), f"{work}/hold_checkpoint")
    requests = read_stream(spark, root, "booking_request", max_files_per_trigger) \
        .select("request_kind", *REQUEST_COLUMNS)
    run_available(requests.writeStream.foreachBatch(log_requests), f"{work}/request_checkpoint")

    clock = _logged(spark, request_log, "clock", "booking_request", ["requested_at"])
    outcomes = cut_lineage(hold_conversions(
        _logged(spark, hold_log, "holds", "seat_reservation", HOLD_COLUMNS),
        _logged(spark, request_log, "purchases", "booking_request", REQUEST_COLUMNS),
        clock.agg(F.max("requested_at").alias("requested_at"))))
    _report_lapsed(spark, work, outcomes)
    return outcomes


HOLD_CONVERSION_SQL = """
WITH asked AS (
  SELECT h.reservation_id, b.request_id, b.requested_at,
         row_number() OVER (PARTITION BY h.reservation_id ORDER BY b.requested_at, b.request_id) AS place
  FROM seat_reservation h JOIN (SELECT DISTINCT * FROM booking_request) b ON b.reservation_id = h.reservation_id
  WHERE h.status = 'HELD' AND b.request_kind = 'BUY' AND b.requested_at >= h.created_at
    AND (h.expires_at IS NULL OR b.requested_at <= h.expires_at))
SELECT h.reservation_id, h.seat_id, a.request_id, a.requested_at,
       CASE WHEN a.request_id IS NOT NULL THEN 'BUY_REQUESTED'
            WHEN h.expires_at < (SELECT max(requested_at) FROM booking_request) THEN 'LAPSED'
            ELSE 'OPEN' END AS outcome
FROM seat_reservation h LEFT JOIN asked a ON a.reservation_id = h.reservation_id AND a.place = 1
WHERE h.status = 'HELD'
"""
