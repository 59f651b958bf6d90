"""Journeys with changes of train: the earliest arrival for every search request.

The search runs in rounds, one per train ridden.  It keeps, for each day and place of
departure that requests name, the earliest known arrival at every station.  A round takes
the stations that the round before reached earlier than ever, boards all trains of that day
that can still be caught there, and rides them to all later stops.  It ends when a round
reaches no station earlier.  Requests with the same day and origin share one search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import plus_minutes
from railspark.plans.search import request_errors, travels_on_days
from railspark.session import cut_lineage
from railspark.sources.tables import RailTables

ORIGIN = ["travel_date", "from_key"]


def _timetable(t: RailTables, days: DataFrame) -> DataFrame:
    """All stops of the travels of these days, with their times."""
    travels = travels_on_days(t, days).select("travel_id", "travel_departure", "travel_duration_minutes",
                                              F.to_date("travel_departure").alias("travel_date"))
    start = F.col("travel_departure")
    return t.travel_route.join(travels, "travel_id").select(
        "travel_date", "travel_id", F.col("travel_stop_number").alias("stop"),
        F.col("travel_station_stop_id").alias("station_id"),
        plus_minutes(start, "departure_offset_minutes").alias("departure"),
        F.coalesce(plus_minutes(start, "arrival_offset_minutes"),
                   plus_minutes(start, "travel_duration_minutes")).alias("arrival"))


def _one_train_further(reached: DataFrame, stops: DataFrame) -> DataFrame:
    """The earliest arrivals after one more train from the ``reached`` stations.

    Of the stops where a train can be caught only the first matters, since later ones lead
    nowhere else.
    """
    catching = F.col("arrival").isNull() | (F.col("departure") >= F.col("arrival"))
    boarded = (reached.join(stops.drop("arrival"), ["travel_date", "station_id"]).filter(catching)
               .groupBy(*ORIGIN, "travel_id").agg(F.min(F.struct("stop", "travel_ids")).alias("boarded")))
    return (boarded.join(stops.drop("departure", "travel_date"), "travel_id")
            .filter((F.col("stop") > F.col("boarded.stop")) & F.col("arrival").isNotNull())
            .select(*ORIGIN, "station_id", "arrival",
                    F.concat("boarded.travel_ids", F.array("travel_id")).alias("travel_ids")))


def earliest_arrivals(origins: DataFrame, stations: DataFrame, stops: DataFrame) -> DataFrame:
    """The earliest arrival at every station that can be reached from each origin.

    ``origins`` has the distinct ``travel_date`` and ``from_key`` (a lower-cased name),
    ``stations`` ``station_id`` and ``station_key``.  The result adds ``station_id``,
    ``arrival``, ``trains`` and ``travel_ids``; the origin itself has 0 trains and no arrival.
    """
    start = origins.join(stations, F.col("from_key") == F.col("station_key")).select(
        *ORIGIN, "station_id", F.lit(None).cast("timestamp_ntz").alias("arrival"),
        F.lit(0).alias("trains"), F.array().cast("array<bigint>").alias("travel_ids"))
    known = cut_lineage(start)
    trains = 0
    while not known.filter(F.col("trains") == trains).isEmpty():
        further = _one_train_further(known.filter(F.col("trains") == trains), stops)
        trains += 1
        # A null arrival (the origin) comes first; of equal arrivals the one with fewer trains.
        known = cut_lineage(
            known.unionByName(further.withColumn("trains", F.lit(trains)))
            .groupBy(*ORIGIN, "station_id")
            .agg(F.min(F.struct("arrival", "trains", "travel_ids")).alias("best"))
            .select(*ORIGIN, "station_id", "best.*"))
    return known


def journey_search_batch(t: RailTables, requests: DataFrame | None = None, as_of=None) -> DataFrame:
    """Per accepted search request the earliest arrival with any number of changes.

    All trains of a journey depart from their first stop on the requested day.  ``trains`` is
    the fewest that arrive then, and ``travel_ids`` are those of one such journey in order.
    The three are NULL if there is no journey.
    """
    asked = request_errors(t.search_request if requests is None else requests, as_of) \
        .filter("error_code is null") \
        .select("request_seq", "travel_date", F.lower("from_station").alias("from_key"),
                F.lower("to_station").alias("to_key"))
    stations = t.station.select("station_id", F.lower("station_name").alias("station_key"))
    stops = cut_lineage(_timetable(t, asked))
    arrivals = earliest_arrivals(asked.select(*ORIGIN).distinct(), stations, stops)
    wanted = asked.select(*ORIGIN, "to_key").distinct() \
        .join(stations, F.col("to_key") == F.col("station_key"))
    answers = wanted.join(arrivals.filter("trains > 0"), [*ORIGIN, "station_id"]) \
        .groupBy(*ORIGIN, "to_key").agg(F.min(F.struct("arrival", "trains", "travel_ids")).alias("best"))
    return asked.join(answers, [*ORIGIN, "to_key"], "left").select(
        "request_seq", F.col("best.arrival").alias("arrival_datetime"), "best.trains", "best.travel_ids")
