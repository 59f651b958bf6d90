"""SQL access: the tables and reports as temporary views, lookups as SQL functions.

After ``register(spark, root)`` a SQL user can write, for example::

    SELECT * FROM ticket_details WHERE travel_id = 42;
    SELECT * FROM user_tickets('someone@example.com');
    SELECT user_email, user_balance_of(user_email) FROM account;

Views are lazy: each query plans the report together with the caller's
filters, so Catalyst pushes them into the Parquet scans as usual.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from railspark.plans import quality, reports
from railspark.sources.schemas import TABLES
from railspark.sources.tables import RailTables

# Table functions of the lookups (SQL bodies over the registered table views).
LOOKUP_FUNCTIONS = [
    """CREATE OR REPLACE TEMPORARY FUNCTION user_tickets(email STRING)
       RETURNS TABLE (ticket_id BIGINT, departure_date TIMESTAMP_NTZ,
                      ticket_price DECIMAL(10,2), ticket_status STRING)
       RETURN SELECT tk.ticket_id, tk.departure_date, tk.ticket_price, tk.ticket_status
              FROM ticket tk
              JOIN passenger_profile p ON p.profile_id = tk.profile_id
              JOIN account a ON a.user_id = p.user_id
              WHERE a.user_email = user_tickets.email""",
    """CREATE OR REPLACE TEMPORARY FUNCTION travels_by_train(train STRING)
       RETURNS TABLE (travel_id BIGINT, travel_departure TIMESTAMP_NTZ,
                      travel_duration_minutes INT, travel_train STRING)
       RETURN SELECT travel_id, travel_departure, travel_duration_minutes, travel_train
              FROM travel WHERE travel_train = travels_by_train.train""",
    """CREATE OR REPLACE TEMPORARY FUNCTION seat_reservations(seat BIGINT)
       RETURNS TABLE (reservation_id BIGINT, profile_id BIGINT, status STRING,
                      start_stop_number INT, end_stop_number INT,
                      created_at TIMESTAMP_NTZ, expires_at TIMESTAMP_NTZ)
       RETURN SELECT reservation_id, profile_id, status, start_stop_number, end_stop_number,
                     created_at, expires_at
              FROM seat_reservation WHERE seat_id = seat_reservations.seat""",
    """CREATE OR REPLACE TEMPORARY FUNCTION paid_tickets(account_id BIGINT)
       RETURNS TABLE (ticket_id BIGINT, travel_id BIGINT, profile_id BIGINT, seat_id BIGINT,
                      ticket_price DECIMAL(10,2), departure_date TIMESTAMP_NTZ,
                      start_stop_number INT, end_stop_number INT,
                      ticket_created_at TIMESTAMP_NTZ, ticket_status STRING)
       RETURN SELECT tk.* FROM ticket tk
              JOIN passenger_profile p ON p.profile_id = tk.profile_id
              WHERE tk.ticket_status = 'PAID' AND p.user_id = paid_tickets.account_id""",
    """CREATE OR REPLACE TEMPORARY FUNCTION user_balance_of(email STRING)
       RETURNS DECIMAL(10,2)
       RETURN (SELECT max(user_balance) FROM account WHERE user_email = email)""",
]


def register(spark: SparkSession, root: str, as_of=None) -> list[str]:
    """Register tables, reports and lookup functions; returns the view names."""
    t = RailTables.load(spark, root)
    for name in TABLES:
        t.table(name).createOrReplaceTempView(name)
    views = {
        "open_reservations": reports.open_reservations(t),
        "travel_list": reports.travel_list(t),
        "user_accounts": reports.user_accounts(t),
        "tickets_with_users": reports.tickets_with_users(t),
        "route_stations": reports.route_stations(t),
        "travel_schedule": reports.travel_schedule(t),
        "ticket_details": reports.ticket_details(t),
        "active_reservations": reports.active_reservations(t, as_of),
        "seat_occupancy": reports.seat_occupancy(t, as_of),
        "user_summary": reports.user_summary(t),
        "travel_revenue": reports.travel_revenue(t),
        "popular_connections": reports.popular_connections(t),
        "monthly_sales": reports.monthly_sales(t),
        "station_departures_board": quality.station_departures_board(t),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for statement in LOOKUP_FUNCTIONS:
        spark.sql(statement)
    return sorted(list(TABLES) + list(views))
