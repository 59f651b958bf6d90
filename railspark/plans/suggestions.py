"""Stations to suggest for typed names that match none, although they are nearly right.

Two names that are at most k edits apart agree in one of k + 1 pieces of the one: k edits
cannot touch them all.  Earlier edits shift the piece by k characters at most.  So stations are
indexed by their pieces, each typed name looks its own up there, and only names that share one
are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.functions import name_key
from railspark.sources.tables import RailTables


def _cut(length: Column, part: Column, parts: int) -> Column:
    """Where piece ``part`` starts in a name of ``length`` characters."""
    return F.floor(length * part / parts).cast("int")


def station_name_suggestions(t: RailTables, max_edits: int = 2) -> DataFrame:
    """Stations at most ``max_edits`` edits from typed names that equal no station's name.

    Case and outer spaces do not count.  An edit inserts, deletes or replaces one character.
    """
    parts = max_edits + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    stations = t.station.select("station_id", "station_name", name_key(F.col("station_name")).alias("station_key"))
    typed = t.station_lookup.groupBy(name_key(F.col("typed_name")).alias("typed_key")) \
        .agg(F.count("*").alias("lookups")).filter("typed_key <> ''") \
        .join(stations.select(F.col("station_key").alias("typed_key")), "typed_key", "left_anti")

    known = stations.select("station_key").distinct() \
        .select("station_key", F.char_length("station_key").alias("length"), part.alias("part"))
    start, end = (_cut(F.col("length"), F.col("part") + i, parts) for i in (0, 1))
    known = known.select("station_key", "length", "part",
                         F.substr("station_key", start + 1, end - start).alias("piece"))

    size, near = F.char_length("typed_key"), F.sequence(F.lit(-max_edits), F.lit(max_edits))
    asked = typed.select("typed_key", F.explode(F.transform(near, lambda more: size + more)).alias("length")) \
        .select("typed_key", "length", part.alias("part")) \
        .select("typed_key", "length", "part", F.explode(near).alias("shift"))
    first = start + F.col("shift")
    asked = asked.filter((first >= 0) & (end + F.col("shift") <= size)) \
        .select("typed_key", "length", "part", F.substr("typed_key", first + 1, end - start).alias("piece")).distinct()

    pairs = asked.join(known, ["length", "part", "piece"]).select("typed_key", "station_key").distinct() \
        .withColumn("edits", F.levenshtein("typed_key", "station_key")).filter(F.col("edits") <= max_edits)
    return pairs.join(typed, "typed_key").join(stations, "station_key") \
        .select("typed_key", "station_id", "station_name", "edits", "lookups")
