"""An append-only log of micro-batch outputs for ``foreachBatch`` sinks.

Each micro-batch writes only its own rows, table by table, into a folder of
its own attempt, ``<root>/<table>/batch_id=<id>/attempt=<uuid>/``, and then a
commit marker naming that attempt.  Readers see committed attempts only.  A
batch replayed after a restart writes a new attempt (the failed one is simply
never committed) or, when the batch is already committed, writes nothing, so
every batch lands exactly once, no file is ever replaced, and the cost of a
batch is proportional to the batch, not to the history.

Current state is derived when read: the newest row per key
(``latest_per_key``), or sums over all batches, whichever a job needs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.sources.warehouse import is_missing

COMMITS = "_commits"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema("batch_id long, attempt string")
                    .option("recursiveFileLookup", "true").json(f"{self.root}/{COMMITS}"))
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise

    def committed(self, batch_id: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.filter(
            F.col("batch_id") == batch_id).isEmpty()

    def write(self, batch_id: int, frames: dict[str, DataFrame]) -> bool:
        """Append the batch's rows of each table, then commit the batch.

        Returns False (and writes nothing) when the batch is already committed.
        """
        if self.committed(batch_id):
            return False
        attempt = "a" + uuid.uuid4().hex  # a letter first keeps it a string column
        for name, df in frames.items():
            df.write.mode("errorifexists").parquet(
                f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        (self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"),
                                    F.lit(attempt).alias("attempt"))
         .write.mode("errorifexists")
         .json(f"{self.root}/{COMMITS}/commit={batch_id}-{attempt}"))
        return True

    def read(self, name: str) -> DataFrame | None:
        """All committed rows of ``name`` with their ``batch_id``."""
        commits = self._commits()
        if commits is None:
            return None
        try:
            rows = self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise
        rows = rows.withColumn("attempt", F.col("attempt").cast("string"))
        return rows.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def latest_per_key(self, name: str, keys: list[str]) -> DataFrame | None:
        """The row of the newest committed batch for each key (NULL keys group
        together), without the ``batch_id`` column; an aggregation with a
        partial step, so a key updated by many batches stays cheap."""
        rows = self.read(name)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
        ordered = [F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                   for c in rows.columns if c != "batch_id"]
        return rows.groupBy(*keys).agg(newest).select(*ordered)

    def latest_group(self, name: str, key: str) -> DataFrame | None:
        """All rows that the newest committed batch touching each ``key`` wrote,
        without the ``batch_id`` column (for outputs re-decided per key)."""
        rows = self.read(name)
        if rows is None:
            return None
        newest = rows.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        return (rows.join(newest, [key, "batch_id"], "left_semi")
                .select(*[c for c in rows.columns if c != "batch_id"]))

    def latest_batch(self, name: str) -> DataFrame | None:
        """The rows of ``name`` from the newest committed batch that wrote any."""
        rows = self.read(name)
        if rows is None:
            return None
        newest = rows.agg(F.max("batch_id")).scalar()
        return rows.filter(F.col("batch_id") == newest).drop("batch_id")
