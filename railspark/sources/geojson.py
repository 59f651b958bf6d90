"""GeoJSON station feed.

Feeds are FeatureCollection files.  They are read with a declared schema (no
inference), so a feature whose ``properties`` is null is just a NULL struct and
never fails the read.  A multi-line file cannot be split, so large feeds scale
by file count; files with one feature per line are split like any text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railspark.sources.schemas import FEATURE_GEOMETRY, FEATURE_PROPERTIES

FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", FEATURE_PROPERTIES),
    T.StructField("geometry", FEATURE_GEOMETRY),
])
COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])


def read_feature_collections(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Features of FeatureCollection files, one row each, shaped like ``station_feature``."""
    files = (spark.read.schema(COLLECTION).option("multiLine", True).json(paths)
             .withColumn("feed_file", F.col("_metadata.file_path")))
    return (files.select("feed_file", F.posexplode("features").alias("feature_index", "f"))
            .select("feed_file", F.col("feature_index").cast("int"),
                    F.col("f.type").alias("feature_type"),
                    F.col("f.properties").alias("properties"),
                    F.col("f.geometry").alias("geometry")))


def read_feature_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Features stored one JSON object per line (splittable), shaped like ``station_feature``."""
    lines = (spark.read.schema(FEATURE).json(paths)
             .withColumn("feed_file", F.col("_metadata.file_path")))
    return lines.select("feed_file", F.lit(None).cast("int").alias("feature_index"),
                        F.col("type").alias("feature_type"), "properties", "geometry")


def station_names(features: DataFrame) -> DataFrame:
    """Distinct usable names: properties and name present and not empty.

    Names made only of white space are kept, and nothing is trimmed or
    case-folded; repeated features give one row.
    """
    name = F.col("properties.name")
    return (features.filter(F.col("properties").isNotNull() & name.isNotNull() & (name != ""))
            .select(name.alias("station_name")).distinct())
