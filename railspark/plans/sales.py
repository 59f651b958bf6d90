"""Sales reports over paid tickets: how early trains sell, and subtotals for a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions import month_start
from railspark.sources.tables import RailTables


def sales_curve_by_train(t: RailTables) -> DataFrame:
    """Paid tickets per train and number of days before departure, with running totals.

    Tickets are counted per travel and day of sale before anything else, so running totals
    see one row per day, not tickets.
    """
    sold = t.ticket.filter("ticket_status = 'PAID'") \
        .groupBy("travel_id", F.to_date("ticket_created_at").alias("sold_on")).agg(F.count("*").alias("n"))
    days = F.date_diff(F.to_date("travel_departure"), "sold_on").alias("days_before")
    daily = sold.join(t.travel.select("travel_id", "travel_train", "travel_departure"), "travel_id") \
        .groupBy("travel_train", days).agg(F.sum("n").alias("tickets"))
    train = Window.partitionBy("travel_train")
    to_date = F.sum("tickets").over(train.orderBy(F.desc("days_before")))
    return daily.select("travel_train", "days_before", "tickets", to_date.alias("tickets_to_date"),
                        (to_date / F.sum("tickets").over(train)).alias("share_to_date"))


SALES_CURVE_BY_TRAIN_SQL = """
WITH sold AS (
  SELECT tv.travel_train,
         CAST(date_diff('day', CAST(tk.ticket_created_at AS DATE), CAST(tv.travel_departure AS DATE)) AS INTEGER)
           AS days_before
  FROM ticket tk JOIN travel tv ON tv.travel_id = tk.travel_id
  WHERE tk.ticket_status = 'PAID')
SELECT travel_train, days_before, count(*) AS tickets,
       (SELECT count(*) FROM sold b WHERE b.travel_train = a.travel_train AND b.days_before >= a.days_before)
         AS tickets_to_date,
       (SELECT count(*) FROM sold b WHERE b.travel_train = a.travel_train AND b.days_before >= a.days_before)
         / (SELECT count(*) FROM sold b WHERE b.travel_train = a.travel_train)::DOUBLE AS share_to_date
FROM sold a GROUP BY travel_train, days_before
"""


def sales_subtotals(t: RailTables) -> DataFrame:
    """Paid tickets and revenue by month, train and boarding station, with all subtotals.

    ``by_month``, ``by_train`` and ``by_station`` say what a row is broken down by, which
    tells a subtotal from a month, train or station that is unknown.

    Tickets are first counted per travel, stop and month; only these counts are joined to
    names and grouped eight ways.
    """
    counted = t.ticket.filter("ticket_status = 'PAID'") \
        .groupBy("travel_id", F.col("start_stop_number").alias("travel_stop_number"),
                 month_start("ticket_created_at").alias("sale_month")) \
        .agg(F.count("*").alias("n"), F.sum("ticket_price").alias("price"))
    stops = t.travel_route.select("travel_id", "travel_stop_number", F.col("travel_station_stop_id").alias("station_id")) \
        .dropDuplicates(["travel_id", "travel_stop_number"])
    named = counted.join(t.travel.select("travel_id", "travel_train"), "travel_id", "left") \
        .join(stops, ["travel_id", "travel_stop_number"], "left") \
        .join(t.station.select("station_id", F.col("station_name").alias("from_station")), "station_id", "left") \
        .groupBy("sale_month", "travel_train", "from_station").agg(F.sum("n").alias("n"), F.sum("price").alias("price"))
    return named.cube("sale_month", "travel_train", "from_station").agg(
        *[(F.grouping(column) == 0).alias(name) for column, name in (
            ("sale_month", "by_month"), ("travel_train", "by_train"), ("from_station", "by_station"))],
        F.sum("n").alias("tickets"), F.sum("price").cast("decimal(20,2)").alias("revenue")) \
        .filter("tickets is not null") \
        .select("by_month", "by_train", "by_station", "sale_month", "travel_train", "from_station", "tickets", "revenue")


_SUBSETS = [(m, t, s) for m in (True, False) for t in (True, False) for s in (True, False)]
SALES_SUBTOTALS_SQL = """
WITH sold AS (
  SELECT CAST(date_trunc('month', tk.ticket_created_at) AS TIMESTAMP) AS sale_month, tv.travel_train,
         st.station_name AS from_station, tk.ticket_price
  FROM ticket tk LEFT JOIN travel tv ON tv.travel_id = tk.travel_id
  LEFT JOIN travel_route r ON r.travel_id = tk.travel_id AND r.travel_stop_number = tk.start_stop_number
  LEFT JOIN station st ON st.station_id = r.travel_station_stop_id
  WHERE tk.ticket_status = 'PAID')
""" + " UNION ALL ".join(f"""
SELECT {m} AS by_month, {t} AS by_train, {s} AS by_station,
       {'sale_month' if m else 'NULL::TIMESTAMP'} AS sale_month, {'travel_train' if t else 'NULL'} AS travel_train,
       {'from_station' if s else 'NULL'} AS from_station, count(*) AS tickets,
       CAST(sum(ticket_price) AS DECIMAL(20,2)) AS revenue
FROM sold GROUP BY ALL HAVING count(*) > 0""" for m, t, s in _SUBSETS)
