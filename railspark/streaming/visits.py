"""Visits: each client's booking requests grouped into sessions, however late they arrive.

Requests of one client in the same ten minutes always belong to one session.  So a micro-batch
only logs, per client and ten minutes, the first and last request and how many there were.  Such
rows can be merged in any order.  Sessions are put together from them when they are read, which
lets a late request join two sessions, and a client with very many requests is never more than
one row per ten minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railspark.functions import plus_minutes
from railspark.functions.time import utc_instant
from railspark.streaming.state import BatchLog
from railspark.streaming.streams import read_stream, run_available

# A session ends when nothing follows within this time, the lifetime of a hold.
GAP_MINUTES = 10
COUNTS = ["requests", "hold_requests", "buy_requests"]


def activity(requests: DataFrame) -> DataFrame:
    """First and last request and counts per client and ten minutes; request ids must be distinct."""
    slot = F.floor(F.unix_seconds(utc_instant("requested_at")) / (60 * GAP_MINUTES))
    return requests.groupBy("client_agent", slot.alias("slot")).agg(
        F.min("requested_at").alias("session_start"), F.max("requested_at").alias("session_end"),
        F.count("*").alias("requests"), F.count_if(F.col("request_kind") == "HOLD").alias("hold_requests"),
        F.count_if(F.col("request_kind") == "BUY").alias("buy_requests"))


def sessions(parts: DataFrame) -> DataFrame:
    """The sessions that rows of ``activity``, of any number of batches, make up."""
    slots = parts.groupBy("client_agent", "slot").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in COUNTS])
    in_order = Window.partitionBy("client_agent").orderBy("slot")
    before = F.lag("session_end").over(in_order)
    begins = before.isNull() | (F.col("session_start") > plus_minutes(before, GAP_MINUTES))
    numbered = slots.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("client_agent", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in COUNTS]).drop("session")


def run_booking_sessions(spark: SparkSession, root: str, work: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the requests that are new since the last run in ``work``; return all sessions."""
    log = BatchLog(spark, f"{work}/log")
    requests = read_stream(spark, root, "booking_request", max_files_per_trigger) \
        .select("request_id", "client_agent", "requested_at", "request_kind").dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch_id, {"activity": activity(batch)})

    run_available(requests.writeStream.foreachBatch(write), f"{work}/checkpoint")
    return sessions(log.read("activity"))


BOOKING_SESSIONS_SQL = """
WITH asked AS (SELECT DISTINCT request_id, client_agent, requested_at, request_kind FROM booking_request),
marked AS (
  SELECT *, coalesce(requested_at > lag(requested_at) OVER client + INTERVAL 10 MINUTE, true) AS begins
  FROM asked WINDOW client AS (PARTITION BY client_agent ORDER BY requested_at, request_id)),
numbered AS (
  SELECT *, count(*) FILTER (begins) OVER (PARTITION BY client_agent ORDER BY requested_at, request_id) AS session
  FROM marked)
SELECT client_agent, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
       count(*) FILTER (request_kind = 'HOLD') AS hold_requests, count(*) FILTER (request_kind = 'BUY') AS buy_requests
FROM numbered GROUP BY client_agent, session
"""
