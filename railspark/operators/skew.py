"""Joins that spread hot keys over many tasks.

A shuffle join of a fact table to a dimension that is unique on the join key
sends every row of one key to one task; an agency profile holding a tenth (or
a third) of all tickets would then make one task do that share of the work.
When the dimension is provably small it is broadcast instead: the fact is not
shuffled at all, so no key can pile up.  Otherwise the salted join finds the
hot keys with a partial aggregation, gives each fact row of a hot key one of
``salts`` salt values (a hash of the row), and copies only the hot keys'
dimension rows once per salt.  Every other row joins with salt 0, so the
result is exactly the plain join's.

Rows without any key pile up in the same way in a left join, and are spread too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.operators.joins import row_count_at_most

# A key is hot when it holds at least this share of the fact's rows (and at
# least HOT_MIN_ROWS rows); there are therefore at most 1 / HOT_SHARE hot keys,
# which bounds the broadcast list of hot keys.
HOT_SHARE = 0.001
HOT_MIN_ROWS = 1_000_000
SALTS = 64
# A dimension with at most this many rows is broadcast instead of salted.
BROADCAST_DIM_ROWS = 200_000


def hot_keys(fact: DataFrame, key: str, share: float | None = None,
             min_rows: int | None = None) -> DataFrame:
    """Keys holding at least ``share`` of the rows (and ``min_rows`` rows)."""
    share = HOT_SHARE if share is None else share
    min_rows = HOT_MIN_ROWS if min_rows is None else min_rows
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    limit = F.greatest(F.lit(min_rows).cast("double"), total.cast("double") * share)
    return counts.filter(F.col("_n") >= limit).select(key, F.lit(True).alias("_hot"))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                salts: int | None = None, share: float | None = None,
                min_rows: int | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` unique on ``key``: a broadcast
    join when ``dim`` has at most ``BROADCAST_DIM_ROWS`` rows, else a shuffle
    join with hot keys spread over ``salts`` partitions.  ``how`` is ``inner``
    or ``left``."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if row_count_at_most(dim, BROADCAST_DIM_ROWS):
        return fact.join(F.broadcast(dim), key, how)
    salts = SALTS if salts is None else salts
    hot = F.broadcast(hot_keys(fact, key, share, min_rows))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))
    fact_salted = (fact.join(hot, key, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), spread)
                               .otherwise(F.lit(0).cast("long")))
                   .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1)
                                              .cast("long"))).otherwise(
        F.array(F.lit(0).cast("long")))
    dim_salted = (dim.join(hot, key, "left")
                  .withColumn("_salt", F.explode(copies))
                  .drop("_hot"))
    return fact_salted.join(dim_salted, [key, "_salt"], how).drop("_salt")


def join_where_known(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """``fact.join(dim, key, "left")`` for a ``key`` (a long) that many rows of ``fact`` lack.

    Rows without a key match nothing, yet a shuffle join deals them all to one task.
    A second key, a hash of the row where the first is missing, spreads them.
    """
    hashed = [c for c, kind in fact.dtypes if "map<" not in kind]
    spread = F.coalesce(F.col(key), F.xxhash64(*hashed))
    known = F.col("_known_key")
    return (fact.join(dim.withColumnRenamed(key, "_known_key"),
                      (F.col(key) == known) & (spread == known), "left")
            .drop("_known_key"))
