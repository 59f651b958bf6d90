"""Ordered budget fold: debit payers in request order, skipping what they cannot afford.

For each payer, attempts run in ascending request id.  A *candidate* attempt
is accepted when the payer's remaining balance covers its price, and then
reduces the balance; other attempts never debit.  This is a sequential
process, but it splits into parallel steps:

1. Running sums of candidate prices per payer, computed as a two-level scan:
   rows are grouped into (payer, request-id range) buckets of bounded size,
   bucket totals give offsets, and each bucket is scanned on its own.  A payer
   holding a large share of all requests is thereby spread over many tasks.
2. While the running sum stays within the balance every candidate is
   accepted (prices are positive, so the sum only grows).
3. After the first refusal the remainder ``rem0`` is smaller than that price.
   From then on at most ``floor(rem0 / v)`` further candidates of price ``v``
   can be accepted, and a candidate of price ``v`` beyond the first
   ``floor(rem0 / v)`` of that price is always refused (either an earlier one
   was refused, so the balance was already below ``v``, or they all passed
   and used up at least that much).  Only that bounded set is folded
   sequentially, as a short sorted array per payer.

The result is exact; no step holds an unbounded group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.operators.skew import salted_join
from railspark.session import cut_lineage

# Target number of rows per (payer, id range) scan bucket.
SCAN_BUCKET_ROWS = 50_000
# Wide decimal for balances inside the fold, so sums never change type.
WIDE = T.DecimalType(38, 2)


def _entry_type(money: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("id", T.LongType()), T.StructField("p", money)])


def _scan_buckets(df: DataFrame, order_col: str) -> Column:
    """Bucket number by ranges of ``order_col`` sized for ``SCAN_BUCKET_ROWS`` rows.

    The range start and width come from one aggregate over ``df``: two numbers,
    used as literals in the plan that follows.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if stats.n == 0:
        return F.lit(0).cast("long")
    width = max(1.0, (stats.hi - stats.lo + 1) * SCAN_BUCKET_ROWS / stats.n)
    return F.floor((F.col(order_col) - F.lit(stats.lo)).cast("double")
                   / F.lit(width)).cast("long")


def _running(df: DataFrame, key: str, order_col: str, value: str, out: str,
             kind: str) -> DataFrame:
    """Inclusive running ``sum`` or ``max`` of ``value`` per ``key`` in order.

    Two-level scan: per (key, id-range bucket) totals, their running totals
    across buckets, then a window inside each bucket, so no key is scanned by
    a single task as a whole.
    """
    agg = F.sum if kind == "sum" else F.max
    bucketed = df.withColumn("_bucket", _scan_buckets(df, order_col))
    totals = bucketed.groupBy(key, "_bucket").agg(agg(value).alias("_total"))
    before = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = agg("_total").over(before)
    if kind == "sum":
        prior = F.coalesce(prior, F.lit(0).cast(totals.schema["_total"].dataType))
    offsets = totals.select(key, "_bucket", prior.alias("_offset"))
    within = (Window.partitionBy(key, "_bucket").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    here = agg(value).over(within)
    combined = (F.col("_offset") + here) if kind == "sum" else F.greatest("_offset", here)
    return (bucketed.join(offsets, [key, "_bucket"])
            .withColumn(out, combined)
            .drop("_bucket", "_offset"))


def running_sum(df: DataFrame, key: str, order_col: str, value: str, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``order_col`` order."""
    return _running(df, key, order_col, value, out, "sum")


def running_max(df: DataFrame, key: str, order_col: str, value: str, out: str) -> DataFrame:
    """Inclusive running maximum of ``value`` (NULLs skipped) per ``key``."""
    return _running(df, key, order_col, value, out, "max")


def budget_fold(attempts: DataFrame, balances: DataFrame, payer: str = "user_id",
                order_col: str = "request_id", price: str = "price",
                candidate: str = "candidate", balance: str = "balance") -> DataFrame:
    """Decide the candidates of ``attempts`` and the balance each attempt meets.

    ``attempts`` holds ``payer, order_col, price, candidate`` (prices of
    candidates must be positive); ``balances`` holds ``payer, balance``.
    Returns ``attempts`` plus ``accepted`` (true only for accepted candidates)
    and ``balance_before`` (the payer's balance when the attempt runs, NULL
    for a payer without a balance).
    """
    money = attempts.schema[price].dataType
    rows = cut_lineage(
        salted_join(attempts, balances.select(payer, balance), payer, "left")
        .withColumn("_debit", F.when(F.col(candidate) & F.col(balance).isNotNull(),
                                     F.col(price)).otherwise(F.lit(0).cast(money))))
    scanned = cut_lineage(running_sum(rows, payer, order_col, "_debit", "_upto"))
    # First candidate per payer whose running total exceeds the balance.
    over = scanned.filter((F.col("_debit") > 0) & (F.col("_upto") > F.col(balance)))
    breaks = (over.groupBy(payer)
              .agg(F.min_by(F.struct(order_col, "_upto", "_debit"), order_col).alias("_b"))
              .select(payer, F.col(f"_b.{order_col}").alias("_break_at"),
                      (F.col("_b._upto") - F.col("_b._debit")).alias("_spent")))
    scanned = cut_lineage(scanned.join(breaks, payer, "left"))
    rem0 = F.col(balance) - F.col("_spent")

    # Candidates after the break that could still fit: the first floor(rem0 / v) of each price v.
    tail = (scanned.filter(F.col("_break_at").isNotNull() & (F.col(order_col) > F.col("_break_at"))
                           & (F.col("_debit") > 0) & (F.col("_debit") <= rem0))
            .withColumn("_room", F.floor(rem0 / F.col("_debit")).cast("long")))
    bound = tail.agg(F.coalesce(F.max("_room"), F.lit(0))).first()[0]
    per_price = Window.partitionBy(payer, "_debit").orderBy(order_col)
    tail = (tail.withColumn("_rank", F.row_number().over(per_price))
            .filter(F.col("_rank") <= F.lit(int(bound)))
            .filter(F.col("_rank") <= F.col("_room")))
    entry = F.struct(F.col(order_col).alias("id"), F.col("_debit").alias("p"))
    no_wins = F.array().cast(T.ArrayType(_entry_type(money)))
    folded = (tail.groupBy(payer, balance, "_spent")
              .agg(F.array_sort(F.collect_list(entry)).alias("_queue"))
              .select(payer, F.aggregate(
                  "_queue",
                  F.struct(rem0.cast(WIDE).alias("rem"), no_wins.alias("won")),
                  lambda acc, x: F.when(x["p"] <= acc["rem"],
                                        F.struct((acc["rem"] - x["p"]).cast(WIDE).alias("rem"),
                                                 F.array_append(acc["won"], x).alias("won")))
                  .otherwise(acc)).getField("won").alias("_won")))

    result = scanned.join(folded, payer, "left")
    order = F.col(order_col)
    wins = F.coalesce(F.col("_won"), no_wins)
    won_before = F.aggregate(F.filter(wins, lambda x: x["id"] < order), F.lit(0).cast(WIDE),
                             lambda acc, x: (acc + x["p"]).cast(WIDE))
    in_prefix = F.col("_break_at").isNull() | (order < F.col("_break_at"))
    debited_before = F.when(in_prefix, F.col("_upto") - F.col("_debit")).otherwise(
        F.col("_spent") + won_before)
    won_here = F.exists(wins, lambda x: x["id"] == order)
    accepted = (F.col("_debit") > 0) & (in_prefix | won_here)
    return (result
            .withColumn("accepted", F.coalesce(accepted, F.lit(False)))
            .withColumn("balance_before", (F.col(balance) - debited_before).cast(WIDE))
            .drop("_debit", "_upto", "_break_at", "_spent", "_won", balance))
