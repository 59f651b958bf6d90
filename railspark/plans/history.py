"""What had last happened to a seat when a hold was requested."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.sources.tables import RailTables


def seat_state_at_request(t: RailTables) -> DataFrame:
    """For each HOLD request the seat's newest reservation of that time, whatever its segment.

    Of reservations made at the same time the one with the highest id counts.  The four
    columns about it are NULL if there is none.

    Requests and reservations are sorted together by time and the newest reservation is
    carried forward.  That happens day by day, so a busy seat is shared among many tasks; the
    last reservation of earlier days is added from a table with one row per seat and day.
    """
    requests = t.booking_request.filter("request_kind = 'HOLD'") \
        .select("request_id", "seat_id", "requested_at").dropDuplicates(["request_id"])
    reserved = F.struct(F.col("created_at").alias("reserved_at"), "reservation_id", "expires_at", "status")
    made = t.seat_reservation.select("seat_id", F.to_date("created_at").alias("day"), F.col("created_at").alias("at"),
                                     reserved.alias("reserved"))
    asked = requests.select("seat_id", F.to_date("requested_at").alias("day"), F.col("requested_at").alias("at"),
                            F.struct("request_id", "requested_at").alias("request"))
    both = made.unionByName(asked, allowMissingColumns=True)

    earlier = Window.partitionBy("seat_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy("seat_id", "day").agg(F.max("reserved").alias("newest")) \
        .select("seat_id", "day", F.max("newest").over(earlier).alias("before"))
    # At the same time a reservation comes before a request.
    so_far = Window.partitionBy("seat_id", "day").orderBy("at", F.col("request").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = both.withColumn("today", F.max("reserved").over(so_far)).filter("request is not null") \
        .join(before, ["seat_id", "day"], "left").withColumn("last", F.coalesce("today", "before"))
    return state.select("request.request_id", "seat_id", "request.requested_at", "last.reservation_id",
                        "last.reserved_at", "last.expires_at", "last.status")


SEAT_STATE_AT_REQUEST_SQL = """
WITH asked AS (SELECT DISTINCT request_id, seat_id, requested_at FROM booking_request WHERE request_kind = 'HOLD')
SELECT q.request_id, q.seat_id, q.requested_at, r.reservation_id, r.created_at AS reserved_at, r.expires_at, r.status
FROM asked q LEFT JOIN seat_reservation r ON r.seat_id = q.seat_id AND r.created_at <= q.requested_at
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY r.created_at DESC NULLS LAST, r.reservation_id DESC) = 1
"""
