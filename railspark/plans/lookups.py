"""Lookups by email, train, seat or account.

Each lookup takes its parameter as a Python value or as a Spark column (for
example a scalar subquery), so a caller can look up a key that another query
derives without bringing anything to the driver.  The ``busiest_*`` helpers
derive such keys: the account, train and seat that carry the most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.skew import salted_join
from railspark.sources.tables import RailTables


def _value(param) -> Column:
    return param if isinstance(param, Column) else F.lit(param)


# ------------------------------------------------------- derived parameters

def busiest_account(t: RailTables) -> DataFrame:
    """The account whose profiles hold the most tickets (lowest id on ties)."""
    per_profile = t.ticket.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = (per_profile.join(t.passenger_profile.select("profile_id", "user_id"),
                                 "profile_id")
                .groupBy("user_id").agg(F.sum("n").alias("n")))
    return (per_user.join(t.account.select("user_id", "user_email"), "user_id")
            .orderBy(F.col("n").desc(), "user_id").limit(1)
            .select("user_id", "user_email"))


BUSIEST_ACCOUNT_CTE = """
busiest AS (
  SELECT a.user_id, a.user_email
  FROM ticket tk
  JOIN passenger_profile p ON p.profile_id = tk.profile_id
  JOIN account a ON a.user_id = p.user_id
  GROUP BY a.user_id, a.user_email
  ORDER BY count(*) DESC, a.user_id
  LIMIT 1)
"""


def busiest_train(t: RailTables) -> DataFrame:
    """The train name with the most travels (smallest name on ties)."""
    return (t.travel.groupBy("travel_train").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "travel_train").limit(1).select("travel_train"))


def busiest_seat(t: RailTables) -> DataFrame:
    """The seat id with the most reservations (smallest id on ties)."""
    return (t.seat_reservation.groupBy("seat_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "seat_id").limit(1).select("seat_id"))


# ----------------------------------------------------------------- lookups

def user_tickets(t: RailTables, email) -> DataFrame:
    """Tickets of every status of all profiles of the account(s) with this exact email."""
    accounts = t.account.filter(F.col("user_email") == _value(email)).select("user_id")
    profiles = t.passenger_profile.join(accounts, "user_id", "left_semi").select("profile_id")
    return (t.ticket.join(profiles, "profile_id", "left_semi")
            .select("ticket_id", "departure_date", "ticket_price", "ticket_status"))


USER_TICKETS_SQL = f"""
WITH {BUSIEST_ACCOUNT_CTE}
SELECT tk.ticket_id, tk.departure_date, tk.ticket_price, tk.ticket_status
FROM ticket tk
JOIN passenger_profile p ON p.profile_id = tk.profile_id
JOIN account a ON a.user_id = p.user_id
WHERE a.user_email = (SELECT user_email FROM busiest)
"""


def travels_by_train(t: RailTables, train) -> DataFrame:
    """Travels whose train name equals ``train`` exactly (case and spaces count)."""
    return (t.travel.filter(F.col("travel_train") == _value(train))
            .select("travel_id", "travel_departure", "travel_duration_minutes", "travel_train"))


TRAVELS_BY_TRAIN_SQL = """
SELECT travel_id, travel_departure, travel_duration_minutes, travel_train
FROM travel
WHERE travel_train = (SELECT travel_train FROM travel GROUP BY travel_train
                      ORDER BY count(*) DESC, travel_train LIMIT 1)
"""


def seat_reservations(t: RailTables, seat_id) -> DataFrame:
    """Every reservation of one seat, any status and expiry."""
    return (t.seat_reservation.filter(F.col("seat_id") == _value(seat_id))
            .select("reservation_id", "profile_id", "status", "start_stop_number",
                    "end_stop_number", "created_at", "expires_at"))


SEAT_RESERVATIONS_SQL = """
SELECT reservation_id, profile_id, status, start_stop_number, end_stop_number,
       created_at, expires_at
FROM seat_reservation
WHERE seat_id = (SELECT seat_id FROM seat_reservation GROUP BY seat_id
                 ORDER BY count(*) DESC, seat_id LIMIT 1)
"""


def user_balance(t: RailTables, email) -> DataFrame:
    """Balance of the account(s) with this exact email; one NULL row when none."""
    wanted = t.spark.range(1).select(_value(email).cast("string").alias("user_email"))
    return (wanted.join(t.account.select("user_email", "user_balance"), "user_email", "left")
            .select("user_balance"))


USER_BALANCE_SQL = f"""
WITH {BUSIEST_ACCOUNT_CTE}
SELECT a.user_balance
FROM busiest b LEFT JOIN account a ON a.user_email = b.user_email
"""


def paid_tickets(t: RailTables, user_id) -> DataFrame:
    """PAID tickets of all profiles of one account, earliest departure first."""
    profiles = t.passenger_profile.filter(F.col("user_id") == _value(user_id)).select("profile_id")
    return (t.ticket.filter(F.col("ticket_status") == "PAID")
            .join(profiles, "profile_id", "left_semi")
            .select("ticket_id", "travel_id", "profile_id", "seat_id", "ticket_price",
                    "departure_date", "start_stop_number", "end_stop_number",
                    "ticket_created_at", "ticket_status")
            .orderBy(F.col("departure_date").asc_nulls_last(), "ticket_id"))


PAID_TICKETS_SQL = f"""
WITH {BUSIEST_ACCOUNT_CTE}
SELECT tk.ticket_id, tk.travel_id, tk.profile_id, tk.seat_id, tk.ticket_price,
       tk.departure_date, tk.start_stop_number, tk.end_stop_number, tk.ticket_created_at,
       tk.ticket_status
FROM ticket tk
WHERE tk.ticket_status = 'PAID'
  AND tk.profile_id IN (SELECT profile_id FROM passenger_profile
                        WHERE user_id = (SELECT user_id FROM busiest))
ORDER BY tk.departure_date ASC NULLS LAST, tk.ticket_id
"""


# ------------------------------------------------------------ batch forms
# Each takes a DataFrame of requests and answers all of them in one join,
# returning the request key next to every answer row.

def user_tickets_for(t: RailTables, requests: DataFrame) -> DataFrame:
    """``requests[user_email]`` -> user_email plus the tickets of its accounts."""
    accounts = t.account.select("user_id", "user_email").join(
        requests.select("user_email").distinct(), "user_email")
    profiles = t.passenger_profile.select("profile_id", "user_id").join(accounts, "user_id")
    return (salted_join(t.ticket, profiles, "profile_id")
            .select("user_email", "ticket_id", "departure_date", "ticket_price", "ticket_status"))


def travels_by_train_for(t: RailTables, requests: DataFrame) -> DataFrame:
    """``requests[travel_train]`` -> the travels of each train name."""
    return (t.travel.join(requests.select("travel_train").distinct(), "travel_train")
            .select("travel_train", "travel_id", "travel_departure", "travel_duration_minutes"))


def seat_reservations_for(t: RailTables, requests: DataFrame) -> DataFrame:
    """``requests[seat_id]`` -> every reservation of each seat."""
    return (t.seat_reservation.join(requests.select("seat_id").distinct(), "seat_id")
            .select("seat_id", "reservation_id", "profile_id", "status", "start_stop_number",
                    "end_stop_number", "created_at", "expires_at"))


def user_balance_for(t: RailTables, requests: DataFrame) -> DataFrame:
    """``requests[user_email]`` -> one row per matching account, or one NULL row."""
    return (requests.select("user_email").distinct()
            .join(t.account.select("user_email", "user_balance"), "user_email", "left"))


def paid_tickets_for(t: RailTables, requests: DataFrame) -> DataFrame:
    """``requests[user_id]`` -> the PAID tickets of each account's profiles."""
    profiles = t.passenger_profile.select("profile_id", "user_id").join(
        requests.select("user_id").distinct(), "user_id")
    paid = t.ticket.filter(F.col("ticket_status") == "PAID")
    return (salted_join(paid, profiles, "profile_id")
            .select("user_id", "ticket_id", "travel_id", "profile_id", "seat_id", "ticket_price",
                    "departure_date", "start_stop_number", "end_stop_number",
                    "ticket_created_at", "ticket_status"))
