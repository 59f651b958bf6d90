"""Listings and sales, occupancy and timetable reports.

Every report is a function of the ticketing tables (and a clock where it
needs one) that returns a DataFrame.  Fact tables are aggregated before they
are joined to dimensions wherever the report allows it, so the large side is
reduced by partial (map-side) aggregation before any shuffle, and a hot key
such as an agency profile collapses to one row per task early.

Each report has a DuckDB statement of the same result next to it
(``*_SQL``), used by the tests as an independent statement of what the report
returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.functions import month_start, ntz, plus_minutes
from railspark.operators.skew import join_where_known, salted_join
from railspark.operators.stops import route_stop_map, stations_small, with_segment_stops
from railspark.session import cut_lineage
from railspark.sources.tables import RailTables

AS_OF_SQL = "TIMESTAMP '2024-07-01 00:00:00'"


def _people(t: RailTables) -> DataFrame:
    """Passenger profiles with their account's email (both dimension-sized)."""
    return (t.passenger_profile.select("profile_id", "user_id", "profile_first_name",
                                       "profile_last_name")
            .join(t.account.select("user_id", "user_email"), "user_id"))


# ---------------------------------------------------------------- listings

def open_reservations(t: RailTables) -> DataFrame:
    """Reservations that are HELD or PURCHASED, whatever their expiry."""
    return (t.seat_reservation
            .filter(F.col("status").isin("HELD", "PURCHASED"))
            .select("reservation_id", "seat_id", "profile_id", "status", "created_at",
                    "expires_at"))


OPEN_RESERVATIONS_SQL = """
SELECT reservation_id, seat_id, profile_id, status, created_at, expires_at
FROM seat_reservation WHERE status IN ('HELD', 'PURCHASED')
"""


def travel_list(t: RailTables) -> DataFrame:
    """Every travel with train name, departure and duration."""
    return t.travel.select("travel_id", "travel_train", "travel_departure",
                           "travel_duration_minutes")


TRAVEL_LIST_SQL = """
SELECT travel_id, travel_train, travel_departure, travel_duration_minutes FROM travel
"""


def user_accounts(t: RailTables) -> DataFrame:
    """Every account, disabled ones included; the password is never read."""
    return t.account.select("user_id", "user_email", "user_balance", "user_role")


USER_ACCOUNTS_SQL = """
SELECT user_id, user_email, user_balance, user_role FROM account
"""


# ------------------------------------------------------------ join reports

def tickets_with_users(t: RailTables) -> DataFrame:
    """Tickets with the passenger's names and the paying account's email.

    Profiles are joined to accounts first, so the ticket fact is shuffled once,
    and a profile holding a large share of the tickets is salted over many tasks.
    """
    return (salted_join(t.ticket, _people(t), "profile_id")
            .select("ticket_id", "user_email", "profile_first_name", "profile_last_name",
                    "departure_date", "ticket_price", "ticket_status"))


TICKETS_WITH_USERS_SQL = """
SELECT tk.ticket_id, a.user_email, p.profile_first_name, p.profile_last_name,
       tk.departure_date, tk.ticket_price, tk.ticket_status
FROM ticket tk
JOIN passenger_profile p ON p.profile_id = tk.profile_id
JOIN account a ON a.user_id = p.user_id
"""


def route_stations(t: RailTables) -> DataFrame:
    """Route stops with their station's name and city."""
    route = t.travel_route
    return (route.join(stations_small(t.station),
                       route.travel_station_stop_id == F.col("station_id"))
            .select("travel_id", "station_name", "station_city", "travel_stop_number",
                    "travel_distance", "travel_price"))


ROUTE_STATIONS_SQL = """
SELECT r.travel_id, s.station_name, s.station_city, r.travel_stop_number,
       r.travel_distance, r.travel_price
FROM travel_route r JOIN station s ON s.station_id = r.travel_station_stop_id
"""


def purchase_history(t: RailTables) -> DataFrame:
    """Tickets of every status with buyer, passenger and train, by departure."""
    tickets = (t.ticket.select("ticket_id", "profile_id", "travel_id", "ticket_price",
                               "departure_date")
               .join(t.travel.select("travel_id", "travel_train"), "travel_id"))
    return (salted_join(tickets, _people(t), "profile_id")
            .select("user_email", "profile_first_name", "profile_last_name", "travel_train",
                    "ticket_price", "departure_date")
            # The other columns only break ties, so that a mass of equal (or NULL)
            # departures is still split across range partitions.
            .orderBy(F.col("departure_date").asc_nulls_last(), "user_email", "travel_train",
                     "ticket_price", "profile_first_name", "profile_last_name"))


PURCHASE_HISTORY_SQL = """
SELECT a.user_email, p.profile_first_name, p.profile_last_name, tv.travel_train,
       tk.ticket_price, tk.departure_date
FROM ticket tk
JOIN passenger_profile p ON p.profile_id = tk.profile_id
JOIN account a ON a.user_id = p.user_id
JOIN travel tv ON tv.travel_id = tk.travel_id
ORDER BY tk.departure_date ASC NULLS LAST
"""


def travel_schedule(t: RailTables) -> DataFrame:
    """Timetable: each stop's scheduled arrival and departure.

    A missing offset falls back to the travel's own departure, so the first
    stop arrives and the last stop departs at the departure time.
    """
    dep = F.col("travel_departure")
    route = t.travel_route
    return (route.join(t.travel.select("travel_id", "travel_train", "travel_departure"),
                       "travel_id")
            .join(stations_small(t.station), route.travel_station_stop_id == F.col("station_id"))
            .select("travel_id", "travel_train", "travel_departure", "travel_stop_number",
                    "station_name", "station_city",
                    F.col("travel_distance").alias("distance_from_start_km"),
                    F.col("travel_price").alias("price_from_start"),
                    F.coalesce(plus_minutes(dep, "arrival_offset_minutes"), dep)
                    .alias("scheduled_arrival"),
                    F.coalesce(plus_minutes(dep, "departure_offset_minutes"), dep)
                    .alias("scheduled_departure"))
            .orderBy("travel_id", "travel_stop_number"))


def ticket_details(t: RailTables) -> DataFrame:
    """Tickets with passenger, account, train, both end stations and seat number.

    A ticket drops out when its profile, account, travel, either end stop or
    either station is missing; an unknown or NULL seat only blanks the number.
    """
    stops = route_stop_map(t.travel_route, t.station, fields=[])
    travels = t.travel.select("travel_id", "travel_train")
    tickets = with_segment_stops(t.ticket.join(travels, "travel_id"), stops)
    seats = t.seat.select("seat_id", F.col("seat_number"))
    return (join_where_known(salted_join(tickets, _people(t), "profile_id"), seats, "seat_id")
            .select("ticket_id", "ticket_status", "ticket_price", "departure_date",
                    "ticket_created_at", "profile_id", "profile_first_name",
                    "profile_last_name", "user_email", "travel_id", "travel_train",
                    F.col("start_stop.station_name").alias("departure_station"),
                    F.col("start_stop.station_city").alias("departure_city"),
                    F.col("end_stop.station_name").alias("arrival_station"),
                    F.col("end_stop.station_city").alias("arrival_city"),
                    "seat_number", "start_stop_number", "end_stop_number"))


def live_holds(reservations: DataFrame, as_of) -> DataFrame:
    """HELD reservations that expire strictly after ``as_of``."""
    return reservations.filter((F.col("status") == "HELD") & (F.col("expires_at") > ntz(as_of)))


def active_reservations(t: RailTables, as_of=None) -> DataFrame:
    """Live seat holds with passenger, seat, train and the held segment's stations."""
    holds = live_holds(t.seat_reservation, as_of).select(
        "reservation_id", "status", "created_at", "expires_at", "start_stop_number",
        "end_stop_number", "profile_id", "seat_id")
    seats = t.seat.select("seat_id", "travel_id", "seat_number")
    travels = t.travel.select("travel_id", "travel_train", "travel_departure")
    stops = route_stop_map(t.travel_route, t.station, fields=[])
    profiles = t.passenger_profile.select("profile_id", "profile_first_name",
                                          "profile_last_name")
    held = with_segment_stops(holds.join(seats, "seat_id").join(travels, "travel_id"), stops)
    return (salted_join(held, profiles, "profile_id")
            .select("reservation_id", "status", "created_at", "expires_at",
                    (F.col("expires_at") - ntz(as_of)).alias("time_remaining"),
                    "start_stop_number", "end_stop_number", "profile_id",
                    "profile_first_name", "profile_last_name", "seat_id", "seat_number",
                    "travel_id", "travel_train", "travel_departure",
                    F.col("start_stop.station_name").alias("from_station"),
                    F.col("start_stop.station_city").alias("from_city"),
                    F.col("end_stop.station_name").alias("to_station"),
                    F.col("end_stop.station_city").alias("to_city")))


# ------------------------------------------------------- aggregate reports

def _money_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(20,2)")


def _ratio(total: str, count: str) -> F.Column:
    """``total / count`` as a double; NULL when the count is zero."""
    return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))


def sales_totals(t: RailTables) -> DataFrame:
    """Ticket count and revenue over every status; no tickets gives (0, NULL)."""
    return t.ticket.agg(F.count(F.lit(1)).alias("total_tickets"),
                        _money_sum("ticket_price").alias("total_revenue"))


SALES_TOTALS_SQL = """
SELECT count(*) AS total_tickets, CAST(sum(ticket_price) AS DECIMAL(20,2)) AS total_revenue
FROM ticket
"""


def travel_sales(t: RailTables) -> DataFrame:
    """Per travel with tickets: count, revenue and mean price over all statuses."""
    per_travel = (t.ticket.groupBy("travel_id")
                  .agg(F.count(F.lit(1)).alias("sold_tickets"),
                       _money_sum("ticket_price").alias("total_revenue")))
    return (per_travel.join(t.travel.select("travel_id", "travel_train"), "travel_id")
            .select("travel_id", "travel_train", "sold_tickets", "total_revenue",
                    _ratio("total_revenue", "sold_tickets").alias("average_ticket_price"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), "travel_id"))


TRAVEL_SALES_SQL = """
SELECT tv.travel_id, tv.travel_train, count(*) AS sold_tickets,
       CAST(sum(tk.ticket_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(tk.ticket_price) AS DOUBLE) / count(*) AS average_ticket_price
FROM ticket tk JOIN travel tv ON tv.travel_id = tk.travel_id
GROUP BY tv.travel_id, tv.travel_train
ORDER BY total_revenue DESC, tv.travel_id
"""


def _spend_by_profile(t: RailTables) -> DataFrame:
    return (t.ticket.groupBy("profile_id")
            .agg(F.count(F.lit(1)).alias("tickets_count"),
                 _money_sum("ticket_price").alias("total_spent")))


def above_average_spenders(t: RailTables) -> DataFrame:
    """Profiles whose spend is strictly above the mean spend of ticket holders.

    The mean is ``grand total / number of ticket-holding profiles``; comparing
    ``spend * holders > grand total`` keeps the test exact in decimals.  The
    per-profile totals are stored once, so the mean and the filter read that
    profile-sized table instead of scanning the tickets three times.
    """
    spend = cut_lineage(_spend_by_profile(t))
    holders = spend.agg(F.count(F.lit(1))).scalar()
    grand = spend.agg(F.sum("total_spent")).scalar()
    return (spend.filter(F.col("total_spent") * holders > grand)
            .join(t.passenger_profile.select("profile_id", "profile_first_name",
                                             "profile_last_name"), "profile_id")
            .select("profile_first_name", "profile_last_name", "total_spent")
            .orderBy(F.col("total_spent").desc()))


ABOVE_AVERAGE_SPENDERS_SQL = """
WITH spend AS (
  SELECT profile_id, CAST(sum(ticket_price) AS DECIMAL(20,2)) AS total_spent
  FROM ticket GROUP BY profile_id)
SELECT p.profile_first_name, p.profile_last_name, s.total_spent
FROM spend s JOIN passenger_profile p ON p.profile_id = s.profile_id
WHERE s.total_spent * (SELECT count(*) FROM spend) > (SELECT sum(total_spent) FROM spend)
ORDER BY s.total_spent DESC
"""


def station_popularity(t: RailTables) -> DataFrame:
    """Route calls per exact station name, most called first."""
    calls = t.travel_route.groupBy("travel_station_stop_id").agg(F.count(F.lit(1)).alias("n"))
    return (calls.join(stations_small(t.station),
                       calls.travel_station_stop_id == F.col("station_id"))
            .groupBy("station_name").agg(F.sum("n").cast("long").alias("total_travels"))
            .orderBy(F.col("total_travels").desc(), "station_name"))


STATION_POPULARITY_SQL = """
SELECT s.station_name, count(*) AS total_travels
FROM travel_route r JOIN station s ON s.station_id = r.travel_station_stop_id
GROUP BY s.station_name
ORDER BY total_travels DESC, s.station_name
"""


def train_occupancy(t: RailTables) -> DataFrame:
    """Per train name: seat rows paired with their reservations, as the source counts.

    A seat with k reservations adds k pairs (or one unpaired row when k = 0) to
    ``total_seats`` and k to ``reserved_seats``.  Reservations are counted per
    seat first, so no seat-reservation pair is ever materialised.
    """
    per_seat = t.seat_reservation.groupBy("seat_id").agg(F.count(F.lit(1)).alias("k"))
    seats = (t.seat.select("seat_id", "travel_id")
             .join(t.travel.select("travel_id", "travel_train"), "travel_id")
             .join(per_seat, "seat_id", "left")
             .withColumn("k", F.coalesce("k", F.lit(0))))
    return (seats.groupBy("travel_train")
            .agg(F.sum(F.greatest("k", F.lit(1))).cast("long").alias("total_seats"),
                 F.sum("k").cast("long").alias("reserved_seats"))
            .orderBy(F.col("reserved_seats").desc(), "travel_train"))


def profile_spending(t: RailTables) -> DataFrame:
    """Per profile with tickets: ticket count and spend over all statuses."""
    return (_spend_by_profile(t)
            .join(t.passenger_profile.select("profile_id", "profile_first_name",
                                             "profile_last_name"), "profile_id")
            .select("profile_first_name", "profile_last_name", "tickets_count", "total_spent")
            .orderBy(F.col("total_spent").desc()))


PROFILE_SPENDING_SQL = """
SELECT p.profile_first_name, p.profile_last_name, s.tickets_count, s.total_spent
FROM (SELECT profile_id, count(*) AS tickets_count,
             CAST(sum(ticket_price) AS DECIMAL(20,2)) AS total_spent
      FROM ticket GROUP BY profile_id) s
JOIN passenger_profile p ON p.profile_id = s.profile_id
ORDER BY s.total_spent DESC
"""


def seat_occupancy(t: RailTables, as_of=None) -> DataFrame:
    """Per seat: live holds, purchases and released reservations at ``as_of``."""
    status = F.col("status")
    live = (status == "HELD") & (F.col("expires_at") > ntz(as_of))
    per_seat = (t.seat_reservation.groupBy("seat_id")
                .agg(F.count(F.when(live, 1)).alias("active_holds"),
                     F.count(F.when(status == "PURCHASED", 1)).alias("purchased_count"),
                     F.count(F.when(status.isin("EXPIRED", "CANCELLED"), 1))
                     .alias("released_count")))
    counts = ["active_holds", "purchased_count", "released_count"]
    return (t.seat.select("seat_id", "travel_id", "seat_number")
            .join(t.travel.select("travel_id", "travel_train", "travel_departure"), "travel_id")
            .join(per_seat, "seat_id", "left")
            .select("travel_id", "travel_train", "travel_departure", "seat_id", "seat_number",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .orderBy("travel_id", "seat_number", "seat_id"))


def user_summary(t: RailTables) -> DataFrame:
    """Per profile: account details and ticket counts; spend counts PAID only."""
    status = F.col("ticket_status")
    per_profile = (t.ticket.groupBy("profile_id")
                   .agg(F.count(F.lit(1)).alias("total_tickets"),
                        F.count(F.when(status == "PAID", 1)).alias("paid_tickets"),
                        F.count(F.when(status == "REFUNDED", 1)).alias("refunded_tickets"),
                        F.sum(F.when(status == "PAID", F.col("ticket_price")))
                        .cast("decimal(20,2)").alias("total_spent")))
    counts = ["total_tickets", "paid_tickets", "refunded_tickets"]
    accounts = t.account.select("user_id", "user_email", "user_role", "user_balance",
                                "user_enabled", "user_created_at")
    return (t.passenger_profile.select("profile_id", "user_id", "profile_first_name",
                                       "profile_last_name")
            .join(accounts, "user_id")
            .join(per_profile, "profile_id", "left")
            .select("user_id", "user_email", "user_role", "user_balance", "user_enabled",
                    "user_created_at", "profile_id", "profile_first_name", "profile_last_name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                    F.coalesce("total_spent", F.lit(0).cast("decimal(20,2)"))
                    .alias("total_spent")))


def travel_revenue(t: RailTables) -> DataFrame:
    """Per travel, unsold ones included: paid ticket count and price statistics."""
    paid = t.ticket.filter(F.col("ticket_status") == "PAID")
    per_travel = (paid.groupBy("travel_id")
                  .agg(F.count(F.lit(1)).alias("tickets_sold"),
                       _money_sum("ticket_price").alias("total_revenue"),
                       F.min("ticket_price").alias("min_ticket_price"),
                       F.max("ticket_price").alias("max_ticket_price")))
    return (t.travel.select("travel_id", "travel_train", "travel_departure")
            .join(per_travel, "travel_id", "left")
            .select("travel_id", "travel_train", "travel_departure",
                    F.coalesce("tickets_sold", F.lit(0)).cast("long").alias("tickets_sold"),
                    "total_revenue",
                    _ratio("total_revenue", "tickets_sold").alias("avg_ticket_price"),
                    "min_ticket_price", "max_ticket_price")
            .orderBy(F.col("travel_departure").desc(), "travel_id"))


def popular_connections(t: RailTables) -> DataFrame:
    """Paid tickets per directed (boarding, alighting) station pair.

    Tickets are first reduced to one row per (travel, start, end) segment,
    which is all the station lookup needs; the station pair totals are then
    summed from those partial counts.
    """
    paid = t.ticket.filter(F.col("ticket_status") == "PAID")
    per_segment = (paid.groupBy("travel_id", "start_stop_number", "end_stop_number")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum("ticket_price").alias("price_sum"),
                        F.min("departure_date").alias("first_departure"),
                        F.max("departure_date").alias("last_departure")))
    located = with_segment_stops(per_segment, route_stop_map(t.travel_route, t.station, fields=[]))
    return (located
            .groupBy(F.col("start_stop.station_name").alias("from_station"),
                     F.col("start_stop.station_city").alias("from_city"),
                     F.col("end_stop.station_name").alias("to_station"),
                     F.col("end_stop.station_city").alias("to_city"))
            .agg(F.sum("n").cast("long").alias("tickets_sold"),
                 F.sum("price_sum").alias("price_sum"),
                 F.min("first_departure").alias("first_departure"),
                 F.max("last_departure").alias("last_departure"))
            .select("from_station", "from_city", "to_station", "to_city", "tickets_sold",
                    _ratio("price_sum", "tickets_sold").alias("avg_price"),
                    "first_departure", "last_departure")
            .orderBy(F.col("tickets_sold").desc(), "from_station", "to_station"))


def monthly_sales(t: RailTables) -> DataFrame:
    """Monthly sales statistics by month of ticket creation."""
    return monthly_sales_from(t.ticket)


def monthly_sales_from(tickets: DataFrame) -> DataFrame:
    """Monthly statistics of any ticket rows (also used by the streaming job)."""
    status = F.col("ticket_status")
    paid_price = F.when(status == "PAID", F.col("ticket_price"))
    return (tickets.groupBy(month_start("ticket_created_at").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("total_tickets"),
                 F.count(F.when(status == "PAID", 1)).alias("paid_tickets"),
                 F.count(F.when(status == "REFUNDED", 1)).alias("refunded_tickets"),
                 F.sum(paid_price).cast("decimal(20,2)").alias("revenue"),
                 F.sum(F.when(status == "REFUNDED", F.col("ticket_price")))
                 .cast("decimal(20,2)").alias("refunded_amount"),
                 F.count_distinct("profile_id").alias("unique_passengers"),
                 (F.sum(paid_price).cast("double") / F.count(paid_price))
                 .alias("avg_ticket_price"))
            .orderBy(F.col("sale_month").desc()))

