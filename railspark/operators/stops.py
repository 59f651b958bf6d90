"""Route stop lookup.

Many reports resolve both ends of a segment ``[start, end)`` to route stops and
stations.  Instead of joining the (large) fact table to ``travel_route`` twice
on a composite key, each travel's route is folded into one row holding a map
from stop number to stop details.  Routes are short and bounded by the
timetable, so the map is small; the fact table then needs a single join on
``travel_id`` and two map lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.joins import checked_broadcast

STOP_FIELDS = ["travel_station_stop_id", "travel_distance", "travel_price",
               "arrival_offset_minutes", "departure_offset_minutes"]


def stations_small(station: DataFrame) -> DataFrame:
    """The station dimension, broadcast when its size allows."""
    return checked_broadcast(station.select("station_id", "station_name", "station_city"))


def route_stop_map(travel_route: DataFrame, station: DataFrame | None = None,
                   station_required: bool = True,
                   fields: list[str] | None = None) -> DataFrame:
    """One row per travel: ``travel_id, stops`` where ``stops`` maps stop number
    to a struct of the stop's columns (and its station's name and city).

    ``fields`` picks the stop columns to carry (all of ``STOP_FIELDS`` by
    default): Catalyst cannot prune inside the collected map, so callers name
    what they read and the map, and its shuffle, stay small.  With
    ``station_required`` a stop whose station is unknown is left out of the
    map, so looking it up gives NULL just as an inner join would drop it.
    """
    wanted = STOP_FIELDS if fields is None else fields
    route = travel_route.select("travel_id", "travel_stop_number",
                                *sorted(set(wanted) | ({"travel_station_stop_id"}
                                                       if station is not None else set())))
    values = [F.col(c) for c in wanted]
    if station is not None:
        how = "inner" if station_required else "left"
        route = route.join(stations_small(station),
                           route.travel_station_stop_id == F.col("station_id"), how)
        values += [F.col("station_name"), F.col("station_city")]
    fields = values
    value = F.struct(*fields) if fields else F.struct(F.lit(True).alias("present"))
    entry = F.struct(F.col("travel_stop_number").alias("key"), value.alias("value"))
    return (route.groupBy("travel_id")
                 .agg(F.map_from_entries(F.collect_list(entry)).alias("stops")))


def stop_at(stops: Column | str, stop_number: Column | str) -> Column:
    """The stop struct for ``stop_number``, NULL when the route has no such stop."""
    stops = F.col(stops) if isinstance(stops, str) else stops
    stop_number = F.col(stop_number) if isinstance(stop_number, str) else stop_number
    return F.try_element_at(stops, stop_number)


def with_segment_stops(facts: DataFrame, stop_map: DataFrame, start_col: str = "start_stop_number",
                       end_col: str = "end_stop_number", require_both: bool = True) -> DataFrame:
    """Attach ``start_stop`` and ``end_stop`` structs to rows keyed by ``travel_id``.

    With ``require_both`` rows whose travel lacks either stop are dropped, as an
    inner join to both stops would do.
    """
    joined = facts.join(stop_map, "travel_id", "inner" if require_both else "left")
    joined = (joined.withColumn("start_stop", stop_at("stops", start_col))
                    .withColumn("end_stop", stop_at("stops", end_col))
                    .drop("stops"))
    if require_both:
        joined = joined.filter(F.col("start_stop").isNotNull() & F.col("end_stop").isNotNull())
    return joined
