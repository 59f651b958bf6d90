"""Documents dealt to numbered shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a table of
shards.  When shards are appended, a row either stays or moves into a new shard, and only
the share that the new shards need moves.  Everything here is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in so many slices at a time, each by its own task.
SLICES = 256
# A key jumps about ln(shards) times; more jumps than this do not occur (below 1 in 10^40
# for two billion shards).
MOST_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (from 0 on) of ``key`` among ``shards``.

    The key jumps from shard to shard, always forward, by draws that depend only on the
    key and the place reached; the last place below ``shards`` is its shard.  Keys count by
    their text, so a number has the same shard whatever its type.  Null is a key too.
    """
    seed = F.xxhash64(key.cast("string"))

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(seed, at.next), 33) + 1) / F.lit(float(1 << 31))
        onward = F.struct(at.next.alias("shard"), F.floor((at.next + 1) / draw).alias("next"))
        return F.when(at.next < shards, onward).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda at: at.shard.cast("int"))


def shard_rows(rows: DataFrame, shards: int, key_column: str = "doc_id") -> DataFrame:
    """``rows`` with their ``shard`` and their ``slot``, the place within it from 0 on.

    The new columns replace those of the same name.  Rows with equal keys, and all rows
    without a key, share a shard.  Slots have no gaps; the same rows get the same slots in
    every run, up to exact copies changing places.

    A shard is numbered in slices by a hash of the whole row, so neither a large shard nor
    a frequent key is one task's work.
    """
    hashed = [F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()]
    dealt = rows.select(F.struct("*").alias("row"), F.col(f"`{key_column}`").alias("key"),
                        jump_hash(F.col(f"`{key_column}`"), shards).alias("shard"),
                        F.xxhash64(*hashed).alias("order"))
    dealt = dealt.withColumn("slice", F.pmod("order", F.lit(SLICES)))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "slice").count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "slice").orderBy("key", "order")
    slot = F.col("start") + F.row_number().over(within) - 1
    return dealt.join(starts, ["shard", "slice"]).select("row", "shard", slot.alias("slot")).select(
        *[F.col(f"row.`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")],
        "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_rows`` as Parquet: a folder per shard, files in slot order.

    ``path`` must not exist yet.  Tasks get equal shares of rows, so a large shard becomes
    several files.
    """
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
