"""Fresh surrogate keys for appended rows, assigned without a global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.session import cut_lineage


def max_id(existing: DataFrame, id_col: str) -> Column:
    """Largest id already used (0 when the table is empty), as a scalar subquery."""
    return existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def ids_after(existing: DataFrame, id_col: str, batch: DataFrame, batch_key: str) -> Column:
    """A new id for each batch row, derived from a unique integer key of the batch.

    ``new = max(existing ids) + (key - min(batch keys) + 1)``: distinct because
    the keys are, unused because every value exceeds the stored maximum, and
    independent of partitioning and task retries.
    """
    low = batch.agg(F.min(batch_key).cast("long")).scalar()
    return max_id(existing, id_col) + (F.col(batch_key).cast("long") - low + F.lit(1))


def dense_index(df: DataFrame, order_cols: list[str], start: Column | int = 1,
                out_col: str = "dense_index") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, in parallel.

    Rows are range-partitioned on the order, each partition counts its rows,
    the (few) per-partition counts give offsets, and rows are numbered within
    their partition.  The range-partitioned data is checkpointed so that the
    counts and the numbering see the same partitions.
    """
    start_col = F.lit(start) if isinstance(start, int) else start
    ranged = cut_lineage(df.repartitionByRange(*order_cols)
                         .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_pid").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out_col, start_col + F.col("_offset") - 1
                              + F.row_number().over(within))
                  .drop("_pid", "_offset"))
