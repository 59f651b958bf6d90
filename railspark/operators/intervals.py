"""Segment overlap operators: free seats per segment and double-sold seats.

Segments are half-open stop ranges ``[start, end)``.  Both operators join on
an equality key (travel or seat) and test the overlap as a residual, so each
row meets only rows of its own travel or seat and never a cross product of
unrelated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import overlaps

SEGMENT_KEYS = ["travel_id", "start_stop_number", "end_stop_number"]


def free_seat_counts(segments: DataFrame, seat: DataFrame, reservation: DataFrame,
                     taken_statuses: tuple[str, ...] = ("HELD", "PURCHASED")) -> DataFrame:
    """Free seats of each ``(travel_id, start_stop_number, end_stop_number)`` segment.

    A seat is taken for ``[s, e)`` when one of its reservations with a taken
    status (whatever its expiry) covers ``r.start < e and r.end > s``.
    Each seat's distinct reserved segments are first gathered in one row, which
    is met with the distinct segments asked for on its travel (their number is
    bounded by the route length).  A seat then counts once per segment, so plain
    counts per segment do, and no task has to remember which seats it has seen.
    Travels without seats give 0.
    """
    segments = segments.select(*SEGMENT_KEYS).distinct()
    seat_counts = seat.groupBy("travel_id").agg(F.count(F.lit(1)).alias("n_seats"))
    held = (reservation.filter(F.col("status").isin(*taken_statuses))
            .join(seat.select("seat_id", "travel_id"), "seat_id")
            .groupBy("seat_id", "travel_id")
            .agg(F.collect_set(F.struct("start_stop_number", "end_stop_number")).alias("held")))
    taken = (held.join(segments, "travel_id")
             .filter(F.exists("held", lambda r: overlaps(
                 r["start_stop_number"], r["end_stop_number"],
                 F.col("start_stop_number"), F.col("end_stop_number"))))
             .groupBy(*SEGMENT_KEYS)
             .agg(F.count(F.lit(1)).alias("taken")))
    return (segments.join(seat_counts, "travel_id", "left")
            .join(taken, SEGMENT_KEYS, "left")
            .select(*SEGMENT_KEYS,
                    (F.coalesce("n_seats", F.lit(0)) - F.coalesce("taken", F.lit(0)))
                    .cast("long").alias("available_seats")))


def overlapping_pairs(rows: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Pairs ``(key, id_a, id_b)`` with ``id_a < id_b`` whose segments overlap.

    For two well-formed segments (start < end) that overlap, the later-starting
    one's start lies inside the other.  So each segment meets only the distinct
    start values of its own key that fall inside it (an equality join on the
    key with a range residual), and then the segments starting there: every
    overlapping pair is found exactly once, at the later start, and a segment
    meets at most as many start values as its key has distinct stop numbers,
    whatever the numbers are.  A reversed segment (end <= start) lies inside
    nothing but can still satisfy the overlap inequality, so those few rows are
    matched against their key's rows with the inequality itself.
    """
    base = rows.select(F.col(key).alias("k"), F.col(id_col).alias("id"),
                       F.col(start).alias("s"), F.col(end).alias("e"))
    proper = base.filter(F.col("s") < F.col("e"))
    reversed_ = base.filter(F.col("s") >= F.col("e"))

    starts = proper.select("k", F.col("s").alias("at")).distinct()
    covering = (proper.select("k", F.col("id").alias("b_id"), F.col("s").alias("b_s"),
                              F.col("e").alias("b_e"))
                .join(starts, "k")
                .filter((F.col("b_s") <= F.col("at")) & (F.col("at") < F.col("b_e"))))
    firsts = proper.select("k", F.col("id").alias("a_id"), F.col("s").alias("at"))
    by_leg = (firsts.join(covering, ["k", "at"])
              .filter((F.col("b_s") < F.col("at"))
                      | ((F.col("b_s") == F.col("at")) & (F.col("b_id") < F.col("a_id"))))
              .select("k", "a_id", "b_id"))

    a = reversed_.alias("a")
    b = base.alias("b")
    odd = (a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.id") != F.col("b.id"))
                  & overlaps(F.col("a.s"), F.col("a.e"), F.col("b.s"), F.col("b.e")))
           .select(F.col("a.k").alias("k"), F.col("a.id").alias("a_id"),
                   F.col("b.id").alias("b_id")))

    # Two reversed segments never overlap, and proper pairs come only from the
    # leg join, so the union holds every pair once.
    pairs = by_leg.unionByName(odd)
    return (pairs.select(F.col("k").alias(key),
                         F.least("a_id", "b_id").alias(f"{id_col}_a"),
                         F.greatest("a_id", "b_id").alias(f"{id_col}_b")))
