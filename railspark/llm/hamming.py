"""Exact nearest neighbours among 64-bit codes by incremental multi-index hashing.

A code has four segments of 16 bits, and the index lists the codes by each segment's
value.  A query first looks up its own segments, then those with one bit changed, with
two, and so on, one segment after the other.  Once segments 0 to i are done with r changed
bits and the others with r - 1, every code at a distance up to 4 * r + i has been met.  So
a query with its k-th verified distance at d has no use for segments beyond d - 4 * r, and
ends when that leaves none.

Equal codes are one entry with its smallest ids, so frequent codes cost no more.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.session import cut_lineage

SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS


def sign_code(vector: Column) -> Column:
    """64 bits: whether the sum of every 64th component, from each of the first 64 on, is
    positive.  For 64 components that is the sign of each.  Null for a null or empty vector."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.aggregate(
        F.filter(vector, lambda x, j: j % 64 == i), F.lit(0.0), lambda a, x: a + x.cast("double")))
    code = F.aggregate(parts, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(
        F.when(x > 0, 1).otherwise(0).cast("long")))
    return F.when(F.size(vector) > 0, code)


def _segment(code: str, i: int) -> Column:
    return F.expr(f"cast(shiftrightunsigned({code}, {i * SEGMENT_BITS}) & {(1 << SEGMENT_BITS) - 1} as int)")


def _segments(code: str) -> Column:
    """The code's segments as (segment, value) rows."""
    return F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _segment(code, i).alias("value"))
                               for i in range(SEGMENTS)]))


def _first_meeting() -> Column:
    """When the codes ``asked`` and ``code`` meet first: 4 * changed bits + segment."""
    return F.least(*[F.bit_count(_segment("(asked ^ code)", i)) * SEGMENTS + i for i in range(SEGMENTS)])


def _masks(radius: int) -> Column:
    """One row for each way to change ``radius`` bits of a segment."""
    masks = (sum(1 << bit for bit in bits) for bits in combinations(range(SEGMENT_BITS), radius))
    return F.explode(F.expr(f"array({', '.join(map(str, masks))})"))


def _smallest(rows: DataFrame, by: str, order: list[str], most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("_place", place).filter(F.col("_place") <= most).drop("_place")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of each query, with smaller ids first among equals.

    Both tables have the columns id and code; a query does not find its own id.  Returns
    ``query_id``, ``rank`` (from 1 on), ``id`` and ``distance``.  Rows with a null id or
    code are left out and repeated rows count once.  With fewer than ``k`` codes, all are
    returned.
    """
    codes, queries = (x.select("id", "code").dropna().distinct() for x in (codes, queries))
    most = k + 1  # a query may meet itself
    entries = cut_lineage(_smallest(codes, "code", ["id"], most)
                          .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = (entries.select("code", "ids", _segments("code").alias("s"))
             .select("s.segment", "s.value", "code", "ids"))
    enough = min(most, entries.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0])
    asked = cut_lineage(queries.select(F.col("code").alias("asked")).distinct())
    best, waiting = None, asked.withColumn("far", F.lit(64))
    for radius in range(SEGMENT_BITS + 1):
        probes = (waiting.select("asked", "far", _segments("asked").alias("s"))
                  .filter(F.col("s.segment") <= F.col("far") - SEGMENTS * radius)
                  .select("asked", "far", "s", _masks(radius).alias("mask"))
                  .select("asked", "far", "s.segment", F.expr("s.value ^ mask").alias("value")))
        distance = F.bit_count(F.expr("asked ^ code"))
        new = ((probes.segment == index.segment) & (probes.value == index.value)
               & (distance <= F.col("far"))
               & (_first_meeting() == SEGMENTS * radius + probes.segment))
        met = probes.join(index, new).select("asked", distance.alias("distance"),
                                             F.explode("ids").alias("id"))
        best = cut_lineage(_smallest(met if best is None else met.union(best),
                                     "asked", ["distance", "id"], most))
        reached = best.groupBy("asked").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        far = F.when(F.col("n") >= enough, F.col("far")).otherwise(64)
        waiting = (asked.join(reached, "asked", "left").select("asked", far.alias("far"))
                   .filter(F.col("far") >= SEGMENTS * (radius + 1)))
        if waiting.isEmpty():
            break
    pairs = (queries.select(F.col("id").alias("query_id"), F.col("code").alias("asked"))
             .join(best, "asked").filter("id <> query_id"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return (pairs.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))
