"""Approximate reports: distinct passengers per month, fare quantiles per train
and the most sold station pairs.

Sketches merge across partitions, so each report is one partial and one final
aggregation with no shuffle of raw values to a single task, and a passenger
or train that holds many tickets costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import month_start
from railspark.operators.stops import route_stop_map, with_segment_stops
from railspark.sources.tables import RailTables

# HyperLogLog++ relative standard deviation; estimates stay far inside 5 %.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_PAIRS = 20


def approx_unique_passengers_monthly(t: RailTables) -> DataFrame:
    """Exact tickets and estimated distinct passengers per month of sale."""
    return (t.ticket.groupBy(month_start("ticket_created_at").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.greatest(F.lit(1.0), F.approx_count_distinct("profile_id", DISTINCT_RSD)
                            .cast("double")).alias("unique_passengers_estimate")))


def approx_fare_quantiles(t: RailTables) -> DataFrame:
    """Median and 90th percentile of PAID prices per train name."""
    paid = (t.ticket.filter(F.col("ticket_status") == "PAID")
            .select("travel_id", "ticket_price"))
    quantiles = F.percentile_approx(F.col("ticket_price").cast("double"),
                                    [0.5, 0.9], QUANTILE_ACCURACY)
    return (paid.join(t.travel.select("travel_id", "travel_train"), "travel_id")
            .groupBy("travel_train")
            .agg(F.count(F.lit(1)).alias("paid_tickets"), quantiles.alias("_q"))
            .select("travel_train", "paid_tickets",
                    F.col("_q")[0].alias("price_p50"), F.col("_q")[1].alias("price_p90")))


def approx_top_connections(t: RailTables, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` station pairs with the most PAID tickets.

    Counts are exact: tickets are first counted per (travel, start, end)
    segment, which the route lookup then maps to station pairs; the top ``k``
    is taken by a distributed ordered limit.
    """
    per_segment = (t.ticket.filter(F.col("ticket_status") == "PAID")
                   .groupBy("travel_id", "start_stop_number", "end_stop_number")
                   .agg(F.count(F.lit(1)).alias("n")))
    stops = route_stop_map(t.travel_route, fields=["travel_station_stop_id"])
    located = with_segment_stops(per_segment, stops)
    return (located.groupBy(
                F.col("start_stop.travel_station_stop_id").alias("from_station_id"),
                F.col("end_stop.travel_station_stop_id").alias("to_station_id"))
            .agg(F.sum("n").cast("double").alias("tickets_estimate"))
            .orderBy(F.col("tickets_estimate").desc(), "from_station_id", "to_station_id")
            .limit(k))
