"""Rail ticketing analytics on Spark.

Reports, connection search, rule validation, bulk booking, station ingestion and
sample-data generation for a train ticketing system, each written as DataFrame
transformations over the ticketing tables (see ``railspark.sources.tables``).
"""

__all__ = ["RailTables"]

from railspark.sources.tables import RailTables
