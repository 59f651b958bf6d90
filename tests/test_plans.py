"""Physical plans of the batch queries stay JVM-side and free of all-pairs joins."""

import contextlib
import io

import pytest

from railspark import RailTables
from railspark.plans import approx, quality, reports, search, validation

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]

BUILDERS = {
    **{n: getattr(reports, n) for n in [
        "open_reservations", "travel_list", "user_accounts", "tickets_with_users",
        "route_stations", "purchase_history", "travel_schedule", "ticket_details",
        "active_reservations", "sales_totals", "travel_sales", "above_average_spenders",
        "station_popularity", "train_occupancy", "profile_spending", "seat_occupancy",
        "user_summary", "travel_revenue", "popular_connections", "monthly_sales"]},
    **{n: getattr(search, n) for n in [
        "connection_request_check", "segment_fare", "available_seats",
        "seat_availability_matrix", "connection_search_batch"]},
    **{n: getattr(validation, n) for n in [
        "validate_tickets", "validate_route_inserts", "validate_route_updates",
        "validate_route_deletes", "normalize_new_holds", "validate_status_changes"]},
    **{n: getattr(quality, n) for n in [
        "seat_double_sales", "travels_without_tickets", "low_balance_accounts",
        "live_holds_by_travel", "route_integrity_check", "station_name_clashes",
        "reservation_ticket_mismatch", "station_departures_board",
        "double_sold_seats_by_travel", "leg_load_factor"]},
    **{n: getattr(approx, n) for n in [
        "approx_unique_passengers_monthly", "approx_fare_quantiles", "approx_top_connections"]},
}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_plan_has_no_python_or_all_pairs_join(spark, small_dir, name):
    plan = _plan(BUILDERS[name](RailTables.load(spark, small_dir)))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(reports.travel_revenue(RailTables.load(spark, small_dir)))
    wanted = "struct<travel_id:bigint,ticket_price:decimal(10,2),ticket_status:string>"
    assert f"ReadSchema: {wanted}" in plan
    assert "EqualTo(ticket_status,PAID)" in plan
