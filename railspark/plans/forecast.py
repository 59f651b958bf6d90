"""Forecast of final ticket sales per coming departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import ntz
from railspark.functions.time import utc_instant
from railspark.sources.tables import RailTables


def _hours_ahead(departure: str, at: Column) -> Column:
    """Whole hours from ``at`` to the departure."""
    return F.floor((F.unix_seconds(utc_instant(departure)) - F.unix_seconds(utc_instant(at))) / 3600)


def travel_sales_forecast(t: RailTables, as_of=None) -> DataFrame:
    """Expected final number of paid tickets of each coming travel that has sold some.

    Past departures show which share of its tickets a travel has usually sold so many hours
    ahead, and how many travels sell in all.  Demand is taken to vary between travels by a
    gamma distribution with the mean and variance of past totals.  Given the tickets sold so
    far, the expected rest follows: early on it leans on the usual total, later on the
    travel's own sales.  Without past sales, what is sold so far is the forecast.

    Only tickets sold before ``as_of`` are read.  They are counted per travel and hour before
    anything else, so the running shares see one row per hour.
    """
    now = ntz(as_of)
    sold = t.ticket.filter((F.col("ticket_status") == "PAID") & (F.col("ticket_created_at") < now)) \
        .select("travel_id", "ticket_created_at")
    coming = F.col("travel_departure") >= now
    departures = t.travel.select("travel_id", "travel_departure")

    open_sales = (sold.groupBy("travel_id").agg(F.count("*").alias("sold_so_far"))
                  .join(departures.filter(coming), "travel_id")
                  .withColumn("hours", _hours_ahead("travel_departure", now)))
    past = departures.filter(~coming).join(sold, "travel_id", "left") \
        .groupBy("travel_id", _hours_ahead("travel_departure", F.col("ticket_created_at")).alias("hours")) \
        .agg(F.count("ticket_created_at").alias("n"))
    totals = past.groupBy("travel_id").agg(F.sum("n").alias("total")).agg(
        F.avg("total").alias("mean"), F.greatest(F.var_samp("total") - F.avg("total"), F.lit(0.0)).alias("spread"),
        F.sum("total").alias("all_sold"))

    # One row per hour, also for hours in which nothing was sold but a forecast is due.
    hourly = past.filter("hours is not null").select("hours", "n") \
        .unionByName(open_sales.select("hours", F.lit(0).cast("long").alias("n")).distinct()) \
        .groupBy("hours").agg(F.sum("n").alias("n"))
    earlier = F.sum("n").over(Window.orderBy(F.desc("hours")))
    shares = hourly.select("hours", earlier.alias("earlier"))

    share = F.coalesce(F.try_divide(F.col("earlier"), F.col("all_sold")), F.lit(0.0))
    spread = F.coalesce("spread", F.lit(0.0))
    rest = (1 - share) * F.try_divide(F.col("mean") * F.col("mean") + F.col("sold_so_far") * spread,
                                      F.col("mean") + share * spread)
    return (open_sales.join(shares, "hours").join(F.broadcast(totals))
            .select("travel_id", "sold_so_far",
                    (F.col("sold_so_far") + F.coalesce(rest, F.lit(0.0))).alias("forecast_tickets")))
