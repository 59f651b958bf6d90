"""Rule validation: DuckDB agreement and one case per rule."""

import datetime as dt

import pytest

from railspark import RailTables
from railspark.plans import quality as Q
from railspark.plans import validation as V
from tests.conftest import data_dir
from tests.frames import T0, route, tables
from tests.oracle import assert_matches_sql

SQL_CASES = {
    "validate_tickets": (V.validate_tickets, V.VALIDATE_TICKETS_SQL),
    "validate_route_inserts": (V.validate_route_inserts, V.VALIDATE_ROUTE_INSERTS_SQL),
    "validate_route_updates": (V.validate_route_updates, V.VALIDATE_ROUTE_UPDATES_SQL),
    "validate_route_deletes": (V.validate_route_deletes, V.VALIDATE_ROUTE_DELETES_SQL),
    "normalize_new_holds": (V.normalize_new_holds, V.NORMALIZE_NEW_HOLDS_SQL),
    "validate_status_changes": (V.validate_status_changes, V.VALIDATE_STATUS_CHANGES_SQL),
    "seat_double_sales": (Q.seat_double_sales, Q.SEAT_DOUBLE_SALES_SQL),
    "travels_without_tickets": (Q.travels_without_tickets, Q.TRAVELS_WITHOUT_TICKETS_SQL),
    "low_balance_accounts": (Q.low_balance_accounts, Q.LOW_BALANCE_ACCOUNTS_SQL),
    "live_holds_by_travel": (Q.live_holds_by_travel, Q.LIVE_HOLDS_BY_TRAVEL_SQL),
    "route_integrity_check": (Q.route_integrity_check, Q.ROUTE_INTEGRITY_CHECK_SQL),
    "station_name_clashes": (Q.station_name_clashes, Q.STATION_NAME_CLASHES_SQL),
    "reservation_ticket_mismatch": (Q.reservation_ticket_mismatch,
                                    Q.RESERVATION_TICKET_MISMATCH_SQL),
    "station_departures_board": (Q.station_departures_board, Q.STATION_DEPARTURES_BOARD_SQL),
    "double_sold_seats_by_travel": (Q.double_sold_seats_by_travel,
                                    Q.DOUBLE_SOLD_SEATS_BY_TRAVEL_SQL),
    "leg_load_factor": (Q.leg_load_factor, Q.LEG_LOAD_FACTOR_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    build, sql = SQL_CASES[name]
    assert_matches_sql(build(RailTables.load(spark, root)), root, sql)


def _codes(df, key):
    return {r[key]: r.error_code for r in df.collect()}


def test_ticket_rules_in_order(spark):
    t = tables(spark,
               travel=[{"travel_id": 1, "travel_departure": T0},
                       {"travel_id": 2, "travel_departure": T0 - dt.timedelta(minutes=1)}],
               travel_route=route(1, [1, 2, 3]) + route(2, [1, 2, 3]),
               seat=[{"seat_id": 10, "travel_id": 1}, {"seat_id": 20, "travel_id": 2}])
    rows = [
        # (ticket_id, travel, seat, start, end)
        (1, 1, None, 1, 3),    # accepted; departure exactly at as_of
        (2, 1, 999, 1, 2),     # unknown seat passes
        (3, 1, None, 9, 1),    # unknown start and end <= start: first rule wins
        (4, 1, None, 1, 9),
        (5, 1, None, 3, 2),
        (6, 2, None, 1, 2),
        (7, 1, 20, 1, 2),
        (8, 77, None, 1, 2),   # unknown travel fails at the first rule
    ]
    batch = tables(spark, ticket=[{"ticket_id": i, "travel_id": tr, "seat_id": s,
                                   "start_stop_number": a, "end_stop_number": b}
                                  for i, tr, s, a, b in rows]).ticket
    got = _codes(V.validate_tickets(t, batch, as_of=T0), "ticket_id")
    assert got == {1: None, 2: None, 3: "START_STOP_MISSING", 4: "END_STOP_MISSING",
                   5: "STOP_ORDER", 6: "DEPARTED", 7: "SEAT_MISMATCH",
                   8: "START_STOP_MISSING"}


def _changes(kind, rows):
    return [{"change_id": c, "travel_id": tr, "change_kind": kind, "old_stop_number": o,
             "new_stop_number": n} for c, tr, o, n in rows]


def test_route_inserts_accept_a_gapless_run(spark):
    t = tables(spark, travel_route=route(1, [1, 2, 3]),
               route_change=_changes("INSERT", [(1, 1, None, 4), (2, 1, None, 5),
                                                (3, 1, None, 7), (4, 1, None, 5),
                                                (5, 2, None, 2), (6, 2, None, 1),
                                                (7, 3, None, 2)]))
    got = _codes(V.validate_route_inserts(t), "change_id")
    assert got == {1: None, 2: None, 3: "STOP_NOT_NEXT", 4: "STOP_NOT_NEXT",
                   5: None, 6: None, 7: "FIRST_STOP_NOT_ONE"}


def test_route_updates_each_alone(spark):
    t = tables(spark, travel_route=route(1, [1, 2, 3]) + route(2, [5]),
               route_change=_changes("UPDATE", [(1, 1, 2, 2), (2, 1, 3, 3), (3, 1, 2, 4),
                                                (4, 2, 5, 1), (5, 2, 5, 2), (6, 1, 3, None),
                                                (7, 1, None, 4)]))
    got = _codes(V.validate_route_updates(t), "change_id")
    assert got == {1: "STOP_NOT_NEXT", 2: None, 3: None, 4: None, 5: "FIRST_STOP_NOT_ONE",
                   6: "STOP_NOT_NEXT", 7: None}


def test_route_deletes_take_a_suffix(spark):
    t = tables(spark, travel_route=route(1, [1, 2, 3, 4, 5]),
               route_change=_changes("DELETE", [(1, 1, 5, None), (2, 1, 4, None),
                                                (3, 1, 2, None), (4, 1, 5, None),
                                                (5, 1, 9, None)]))
    got = _codes(V.validate_route_deletes(t), "change_id")
    assert got == {1: None, 2: None, 3: "NOT_LAST_STOP", 4: "NOT_LAST_STOP",
                   5: "NOT_LAST_STOP"}


def test_new_hold_expiry(spark):
    t = tables(spark, seat_reservation=[
        {"reservation_id": 1, "status": "HELD", "expires_at": None},
        {"reservation_id": 2, "status": "HELD", "expires_at": T0 + dt.timedelta(seconds=60)},
        {"reservation_id": 3, "status": "HELD", "expires_at": T0 + dt.timedelta(seconds=61)},
        {"reservation_id": 4, "status": "PURCHASED", "expires_at": None}])
    got = {r.reservation_id: (r.expires_at, r.error_code)
           for r in V.normalize_new_holds(t, as_of=T0).collect()}
    assert got == {1: (T0 + dt.timedelta(minutes=15), None),
                   2: (T0 + dt.timedelta(seconds=60), "EXPIRY_TOO_SOON"),
                   3: (T0 + dt.timedelta(seconds=61), None)}


def test_status_change_rules(spark):
    t = tables(spark,
               seat_reservation=[
                   {"reservation_id": 1, "status": "CANCELLED"},
                   {"reservation_id": 2, "status": "PURCHASED"},
                   {"reservation_id": 3, "status": "HELD",
                    "expires_at": T0 - dt.timedelta(seconds=1)},
                   {"reservation_id": 4, "status": "HELD", "expires_at": T0},
                   {"reservation_id": 5, "status": "EXPIRED"}],
               booking_request=[
                   {"request_id": i, "request_kind": "STATUS", "reservation_id": r,
                    "new_status": s}
                   for i, r, s in [(1, 1, "HELD"), (2, 2, "HELD"), (3, 3, "PURCHASED"),
                                   (4, 4, "PURCHASED"), (5, 5, "EXPIRED"), (6, 99, "HELD")]])
    got = _codes(V.validate_status_changes(t, as_of=T0), "request_id")
    assert got == {1: "TERMINAL_STATUS", 2: None, 3: "HOLD_EXPIRED", 4: None, 5: None}


def test_double_sales_pairs(spark):
    rows = [(1, 7, 1, 3), (2, 7, 3, 5), (3, 7, 2, 4), (4, 7, 1, 6), (5, 8, 1, 2),
            (6, 8, 1, 2), (7, 7, 5, 2)]  # 7 is a reversed segment
    t = tables(spark, seat_reservation=[
        {"reservation_id": i, "seat_id": s, "status": "PURCHASED", "start_stop_number": a,
         "end_stop_number": b} for i, s, a, b in rows])
    got = sorted(tuple(r) for r in Q.seat_double_sales(t).collect())
    want = sorted((sa, ia, ib) for ia, sa, a1, b1 in rows for ib, sb, a2, b2 in rows
                  if sa == sb and ia < ib and a1 < b2 and a2 < b1)
    assert got == want
    assert (7, 4, 7) in got and (7, 3, 7) not in got and (7, 1, 2) not in got


def test_leg_load_factor_counts_live_holds_and_purchases(spark):
    t = tables(spark,
               travel_route=route(1, [1, 2, 4]),
               seat=[{"seat_id": s, "travel_id": 1} for s in (1, 2, 3, 4)],
               seat_reservation=[
                   {"reservation_id": 1, "seat_id": 1, "status": "PURCHASED",
                    "start_stop_number": 1, "end_stop_number": 2},
                   {"reservation_id": 2, "seat_id": 2, "status": "HELD", "start_stop_number": 2,
                    "end_stop_number": 4, "expires_at": T0 + dt.timedelta(minutes=1)},
                   {"reservation_id": 3, "seat_id": 3, "status": "HELD", "start_stop_number": 1,
                    "end_stop_number": 4, "expires_at": T0},
                   {"reservation_id": 4, "seat_id": 4, "status": "CANCELLED",
                    "start_stop_number": 1, "end_stop_number": 4}])
    got = {(r.start_stop_number, r.end_stop_number): (r.taken_seats, r.load_factor)
           for r in Q.leg_load_factor(t, as_of=T0).collect()}
    assert got == {(1, 2): (1, 0.25), (2, 4): (1, 0.25)}


def test_double_sales_with_huge_stop_numbers(spark):
    # Made-up corrupt stop numbers: the pair search must not depend on their size.
    rows = [(1, 9, 1, 2_000_000_000), (2, 9, 5, 7), (3, 9, 1_999_999_999, 2_000_000_000)]
    t = tables(spark, seat_reservation=[
        {"reservation_id": i, "seat_id": s, "status": "PURCHASED", "start_stop_number": a,
         "end_stop_number": b} for i, s, a, b in rows])
    got = sorted(tuple(r) for r in Q.seat_double_sales(t).collect())
    assert got == [(9, 1, 2), (9, 1, 3)]
