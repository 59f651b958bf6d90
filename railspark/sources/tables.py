"""The ticketing tables of one warehouse folder, read lazily as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railspark.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a warehouse folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no sampling)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class RailTables:
    """All ticketing tables of one warehouse folder.

    Attributes are read on first use, so a job only scans what it touches, and
    Catalyst prunes columns and pushes filters into each Parquet scan.  Tests
    and in-memory pipelines pass DataFrames directly with ``from_frames``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RailTables":
        return cls(spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "RailTables":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES:
                raise KeyError(f"unknown table {name!r}")
            if self.root is None:
                self._frames[name] = self.spark.createDataFrame([], TABLES[name])
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "RailTables":
        """A copy in which some tables are swapped for other DataFrames."""
        merged = {**self._frames, **frames}
        return RailTables(self.spark, root=self.root, frames=merged)

    station = property(lambda self: self.table("station"))
    station_feature = property(lambda self: self.table("station_feature"))
    travel = property(lambda self: self.table("travel"))
    travel_route = property(lambda self: self.table("travel_route"))
    seat = property(lambda self: self.table("seat"))
    account = property(lambda self: self.table("account"))
    passenger_profile = property(lambda self: self.table("passenger_profile"))
    ticket = property(lambda self: self.table("ticket"))
    seat_reservation = property(lambda self: self.table("seat_reservation"))
    booking_request = property(lambda self: self.table("booking_request"))
    search_request = property(lambda self: self.table("search_request"))
    route_change = property(lambda self: self.table("route_change"))
    station_lookup = property(lambda self: self.table("station_lookup"))
