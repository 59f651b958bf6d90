"""Runnable jobs: each takes a Spark session and a warehouse folder holding the
ticketing tables (``<root>/<table>.parquet``) and returns the job's result.

Lookups and searches take their parameters after these two; without them they look up the
busiest key of the data, or the first stored request with an answer.

Jobs that write take ``target``, the folder for their tables.  A job that is run again with
the same folder goes on from what is committed there: a published batch is not applied twice,
and a stream reads only what is new.  Without it each run gets a fresh folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.plans import (
    approx, booking, changes, forecast, generate, history, journeys, lookups, maintenance, quality, reports, sales,
    search, suggestions, validation,
)
from railspark.session import cut_lineage, ensure_checkpoint_dir, new_work_dir
from railspark.sources.tables import RailTables
from railspark.sources.warehouse import publish_tables, read_published
from railspark.streaming import conversions, streams, visits


def _tables(spark: SparkSession, root: str) -> RailTables:
    ensure_checkpoint_dir(spark)
    return RailTables.load(spark, root)


# reports
def open_reservations(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_reservations(_tables(spark, root))


def travel_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.travel_list(_tables(spark, root))


def user_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_accounts(_tables(spark, root))


def tickets_with_users(spark: SparkSession, root: str) -> DataFrame:
    return reports.tickets_with_users(_tables(spark, root))


def route_stations(spark: SparkSession, root: str) -> DataFrame:
    return reports.route_stations(_tables(spark, root))


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_history(_tables(spark, root))


def travel_schedule(spark: SparkSession, root: str) -> DataFrame:
    return reports.travel_schedule(_tables(spark, root))


def ticket_details(spark: SparkSession, root: str) -> DataFrame:
    return reports.ticket_details(_tables(spark, root))


def active_reservations(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_reservations(_tables(spark, root))


def sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_totals(_tables(spark, root))


def travel_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.travel_sales(_tables(spark, root))


def above_average_spenders(spark: SparkSession, root: str) -> DataFrame:
    return reports.above_average_spenders(_tables(spark, root))


def station_popularity(spark: SparkSession, root: str) -> DataFrame:
    return reports.station_popularity(_tables(spark, root))


def train_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return reports.train_occupancy(_tables(spark, root))


def profile_spending(spark: SparkSession, root: str) -> DataFrame:
    return reports.profile_spending(_tables(spark, root))


def seat_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return reports.seat_occupancy(_tables(spark, root))


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_summary(_tables(spark, root))


def travel_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.travel_revenue(_tables(spark, root))


def popular_connections(spark: SparkSession, root: str) -> DataFrame:
    return reports.popular_connections(_tables(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales(_tables(spark, root))


def sales_curve_by_train(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_curve_by_train(_tables(spark, root))


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_subtotals(_tables(spark, root))


def travel_sales_forecast(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return forecast.travel_sales_forecast(_tables(spark, root), as_of)


# lookups: each defaults to the busiest key of the data
def user_tickets(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    busiest = lookups.busiest_account(t).select("user_email").scalar()
    return lookups.user_tickets(t, busiest if email is None else email)


def travels_by_train(spark: SparkSession, root: str, train: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    busiest = lookups.busiest_train(t).select("travel_train").scalar()
    return lookups.travels_by_train(t, busiest if train is None else train)


def seat_reservations(spark: SparkSession, root: str, seat_id: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    busiest = lookups.busiest_seat(t).select("seat_id").scalar()
    return lookups.seat_reservations(t, busiest if seat_id is None else seat_id)


def user_balance(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    busiest = lookups.busiest_account(t).select("user_email").scalar()
    return lookups.user_balance(t, busiest if email is None else email)


def paid_tickets(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    t = _tables(spark, root)
    busiest = lookups.busiest_account(t).select("user_id").scalar()
    return lookups.paid_tickets(t, busiest if user_id is None else user_id)


# connection search
def connection_request_check(spark: SparkSession, root: str) -> DataFrame:
    return search.connection_request_check(_tables(spark, root))


def segment_fare(spark: SparkSession, root: str) -> DataFrame:
    return search.segment_fare(_tables(spark, root))


def available_seats(spark: SparkSession, root: str) -> DataFrame:
    return search.available_seats(_tables(spark, root))


def seat_availability_matrix(spark: SparkSession, root: str) -> DataFrame:
    return search.seat_availability_matrix(_tables(spark, root))


def connection_search_batch(spark: SparkSession, root: str) -> DataFrame:
    return search.connection_search_batch(_tables(spark, root))


def find_connections(spark: SparkSession, root: str, from_station: str | None = None,
                     to_station: str | None = None, travel_date: str | None = None) -> DataFrame:
    """Direct trains between two stations on a day; by default for the first stored request with an answer."""
    t = _tables(spark, root)
    if from_station is None and to_station is None and travel_date is None:
        return search.first_answered_connections(t)
    return search.find_connections(t, from_station, to_station,
                                   None if travel_date is None else dt.date.fromisoformat(travel_date))


def station_name_suggestions(spark: SparkSession, root: str, max_edits: int = 2) -> DataFrame:
    return suggestions.station_name_suggestions(_tables(spark, root), int(max_edits))


def journey_search_batch(spark: SparkSession, root: str) -> DataFrame:
    return journeys.journey_search_batch(_tables(spark, root))


# rule validation
def validate_tickets(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_tickets(_tables(spark, root))


def validate_route_inserts(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_route_inserts(_tables(spark, root))


def validate_route_updates(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_route_updates(_tables(spark, root))


def validate_route_deletes(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_route_deletes(_tables(spark, root))


def normalize_new_holds(spark: SparkSession, root: str) -> DataFrame:
    return validation.normalize_new_holds(_tables(spark, root))


def validate_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_status_changes(_tables(spark, root))


# data-quality checks
def double_sold_seats_by_travel(spark: SparkSession, root: str) -> DataFrame:
    return quality.double_sold_seats_by_travel(_tables(spark, root))


def leg_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return quality.leg_load_factor(_tables(spark, root))


def seat_double_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.seat_double_sales(_tables(spark, root))


def travels_without_tickets(spark: SparkSession, root: str) -> DataFrame:
    return quality.travels_without_tickets(_tables(spark, root))


def low_balance_accounts(spark: SparkSession, root: str) -> DataFrame:
    return quality.low_balance_accounts(_tables(spark, root))


def live_holds_by_travel(spark: SparkSession, root: str) -> DataFrame:
    return quality.live_holds_by_travel(_tables(spark, root))


def link_integrity_audit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check every link between stored tables and write the rows whose link leads nowhere."""
    t = _tables(spark, root)
    orphans = cut_lineage(quality.orphaned_rows(t))
    publish_tables(spark, {"link_quarantine": orphans}, target or new_work_dir(spark, "link_integrity_audit"))
    return quality.link_integrity_audit(t, orphans)


def route_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.route_integrity_check(_tables(spark, root))


def station_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    return quality.station_name_clashes(_tables(spark, root))


def reservation_ticket_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.reservation_ticket_mismatch(_tables(spark, root))


def station_departures_board(spark: SparkSession, root: str) -> DataFrame:
    return quality.station_departures_board(_tables(spark, root))


# booking
def reserve_seats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Place holds for the logged HOLD requests and write the grown reservation table."""
    t = _tables(spark, root)
    outcomes = cut_lineage(booking.reserve_seats(t))
    target = target or new_work_dir(spark, "reserve_seats")
    publish_tables(spark, {
        "seat_reservation": t.seat_reservation.unionByName(booking.held_reservations(outcomes)),
    }, target)
    return outcomes.select(*booking.RESERVE_SEATS_COLUMNS)


def buy_tickets(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Buy the logged BUY requests and publish account, ticket and reservations together."""
    t = _tables(spark, root)
    outcomes = cut_lineage(booking.buy_tickets(t))
    publish_tables(spark, {
        "account": booking.debited_accounts(t.account, outcomes),
        "ticket": t.ticket.unionByName(booking.issued_tickets(outcomes)),
        "seat_reservation": booking.purchased_reservations(t.seat_reservation, outcomes),
    }, target or new_work_dir(spark, "buy_tickets"))
    return outcomes.select(*booking.BUY_TICKETS_COLUMNS)


def status_change_apply(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply logged STATUS requests; write the new reservations and the refusals."""
    t = _tables(spark, root)
    judged = cut_lineage(booking.judge_status_sequence(t))
    final = cut_lineage(booking.final_statuses(t.seat_reservation, judged))
    refused = (judged.filter("error_code IS NOT NULL")
               .select("request_id", "reservation_id", "new_status", "error_code"))
    publish_tables(spark, {
        "seat_reservation": booking.applied_statuses(t.seat_reservation, final),
        "status_refusals": refused,
    }, target or new_work_dir(spark, "status_change_apply"))
    return final


def booking_batch_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One booking batch end to end: log ingest, holds, purchases, status changes, one snapshot."""
    t = _tables(spark, root)
    return maintenance.run_booking_batch(t, target or new_work_dir(spark, "booking_batch_run"))


def seat_state_at_request(spark: SparkSession, root: str) -> DataFrame:
    return history.seat_state_at_request(_tables(spark, root))


def hold_expiry_sweep(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Expire lapsed holds, write the new reservations and show which segments are free again."""
    t = _tables(spark, root)
    publish_tables(spark, {"seat_reservation": changes.swept_reservations(t.seat_reservation)},
                   target or new_work_dir(spark, "hold_expiry_sweep"))
    return changes.hold_expiry_sweep(t)


def cancellation_refund_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Refund logged cancellations; publish accounts, tickets and reservations together."""
    t = _tables(spark, root)
    outcomes = cut_lineage(changes.cancellation_refund_run(t))
    publish_tables(spark, changes.refunded_tables(t, outcomes),
                   target or new_work_dir(spark, "cancellation_refund_run"))
    return outcomes


def double_sale_reseating(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Give passengers on seats sold twice a free seat; publish reservations and tickets together."""
    t = _tables(spark, root)
    outcomes = cut_lineage(changes.double_sale_reseating(t))
    publish_tables(spark, changes.reseated_tables(t, outcomes),
                   target or new_work_dir(spark, "double_sale_reseating"))
    return outcomes


# sources, sinks and maintenance
def station_geojson_ingest(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.station_geojson_ingest(_tables(spark, root))


def station_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return maintenance.write_station_upsert(t, target or new_work_dir(spark, "station_upsert"))


def booking_log_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return maintenance.write_booking_log(t, target or new_work_dir(spark, "booking_log_ingest"))


def ticket_batch_append(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = _tables(spark, root)
    return maintenance.write_ticket_append(t, target or new_work_dir(spark, "ticket_batch_append"))


def reload_truncate_cascade(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Empty travel, route and seat with the tickets and reservations on them."""
    t = _tables(spark, root)
    return maintenance.write_truncate_cascade(t, target or new_work_dir(spark, "reload_truncate_cascade"))


def report_snapshot_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the revenue, connection and monthly reports laid out for lookups."""
    t = _tables(spark, root)
    return maintenance.write_report_snapshots(t, target or new_work_dir(spark, "report_snapshot_refresh"))


def report_snapshot_lookup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the reports anew, then find them by name and total what each holds."""
    target = target or new_work_dir(spark, "report_snapshot_lookup")
    report_snapshot_refresh(spark, root, target)
    return maintenance.report_snapshot_totals(spark, target)


def route_change_apply(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Judge route inserts, renumberings and deletions and write the new route table."""
    t = _tables(spark, root)
    return maintenance.write_route_changes(t, target or new_work_dir(spark, "route_change_apply"))


# sample data: sizes follow the stored tables, so the work grows with them
def generate_travels(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return generate.generate_travels(spark, t.travel.count())


def generate_routes(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_routes(_tables(spark, root))


def generate_seats(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_seats(_tables(spark, root))


def generate_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return generate.generate_users(spark, t.account.count())


def generate_profiles(spark: SparkSession, root: str) -> DataFrame:
    return generate.generate_profiles(_tables(spark, root))


def ticketless_profiles(spark: SparkSession, root: str) -> DataFrame:
    return generate.ticketless_profiles(_tables(spark, root))


def bookable_travels(spark: SparkSession, root: str) -> DataFrame:
    return generate.bookable_travels(_tables(spark, root))


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    return generate.assign_segments(_tables(spark, root))


def sample_bookings_generate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Book a drawn seat for each profile without a ticket; publish tickets, reservations and accounts."""
    t = _tables(spark, root)
    outcomes = cut_lineage(generate.sample_bookings(t))
    publish_tables(spark, generate.booked_tables(t, outcomes),
                   target or new_work_dir(spark, "sample_bookings_generate"))
    return outcomes.filter("error_code is null").select(
        "profile_id", "reservation_id", "ticket_id", "seat_id", "start_stop_number", "end_stop_number",
        F.col("price").alias("ticket_price"))


def sample_data_generate(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Generate all five sample tables at the stored sizes and write them."""
    t = _tables(spark, root)
    frames = generate.sample_tables(t, t.travel.count(), t.account.count())
    target = target or new_work_dir(spark, "sample_data_generate")
    publish_tables(spark, frames, target)
    counts = [read_published(spark, target, name).groupBy().count()
              .selectExpr(f"'{name}' AS table_name", "count AS row_count") for name in frames]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


# streams: each run processes what is available and returns the final result
def booking_dedup_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream the booking log and pass each request id on exactly once."""
    ensure_checkpoint_dir(spark)
    return streams.run_booking_dedup(spark, root, target or new_work_dir(spark, "booking_dedup_stream"))


def request_volume_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Requests per kind and channel in 10-minute windows of request time, late rows kept."""
    ensure_checkpoint_dir(spark)
    return streams.run_request_volume(spark, root, target or new_work_dir(spark, "request_volume_stream"))


def hold_outcomes_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Decide seat holds from the request stream, each at its own request time."""
    ensure_checkpoint_dir(spark)
    return streams.run_hold_outcomes(spark, root, target or new_work_dir(spark, "hold_outcomes_stream"))


def booking_sessions_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Group each client's booking requests from the stream into visits."""
    ensure_checkpoint_dir(spark)
    return visits.run_booking_sessions(spark, root, target or new_work_dir(spark, "booking_sessions_stream"))


def hold_conversion_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Follow each seat hold until its purchase is requested or it lapses."""
    ensure_checkpoint_dir(spark)
    return conversions.run_hold_conversion(spark, root, target or new_work_dir(spark, "hold_conversion_stream"))


def monthly_sales_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return streams.run_monthly_sales(spark, root, target or new_work_dir(spark, "monthly_sales_stream"))


def search_demand_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Hourly searches per station pair from the search request stream."""
    ensure_checkpoint_dir(spark)
    return streams.run_search_demand(spark, root, target or new_work_dir(spark, "search_demand_stream"))


def purchase_stream_apply(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Buy BUY requests from the stream, debiting and issuing tickets exactly once."""
    ensure_checkpoint_dir(spark)
    return streams.run_purchase_stream(spark, root, target or new_work_dir(spark, "purchase_stream_apply"))


# approximate reports
def approx_unique_passengers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_passengers_monthly(_tables(spark, root))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_fare_quantiles(_tables(spark, root))


def approx_top_connections(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_connections(_tables(spark, root))
