"""Hand-written edge cases for reports, search and booking rules."""

import datetime as dt

from railspark.plans import booking as B
from railspark.plans import reports as R
from railspark.plans import search as S
from tests.frames import T0, money, route, tables

MIN = dt.timedelta(minutes=1)


def test_sales_totals_of_no_tickets(spark):
    t = tables(spark, ticket=[])
    assert [tuple(r) for r in R.sales_totals(t).collect()] == [(0, None)]


def test_only_the_profile_above_the_mean_spend(spark):
    t = tables(spark,
               passenger_profile=[{"profile_id": i, "user_id": 1, "profile_first_name": f"P{i}"}
                                  for i in (1, 2, 3)],
               ticket=[{"ticket_id": i, "profile_id": i, "ticket_price": money(10 * i)}
                       for i in (1, 2, 3)])
    got = [(r.profile_first_name, r.total_spent) for r in R.above_average_spenders(t).collect()]
    assert got == [("P3", money(30))]


def test_train_occupancy_counts_seat_rows_per_reservation(spark):
    t = tables(spark, travel=[{"travel_id": 1, "travel_train": "IC 1"}],
               seat=[{"seat_id": 1, "travel_id": 1}, {"seat_id": 2, "travel_id": 1}],
               seat_reservation=[{"reservation_id": i, "seat_id": 1, "status": "CANCELLED"}
                                 for i in (1, 2, 3)])
    got = [tuple(r) for r in R.train_occupancy(t).collect()]
    assert got == [("IC 1", 4, 3)]


def test_hold_expiring_at_the_clock_counts_nowhere(spark):
    t = tables(spark, travel=[{"travel_id": 1}], seat=[{"seat_id": 1, "travel_id": 1}],
               seat_reservation=[{"reservation_id": 1, "seat_id": 1, "status": "HELD",
                                  "expires_at": T0}])
    row = R.seat_occupancy(t, as_of=T0).first()
    assert (row.active_holds, row.purchased_count, row.released_count) == (0, 0, 0)


def test_refund_only_counts_as_no_sale(spark):
    t = tables(spark, travel=[{"travel_id": 1, "travel_departure": T0}],
               account=[{"user_id": 1}], passenger_profile=[{"profile_id": 1, "user_id": 1}],
               ticket=[{"ticket_id": 1, "travel_id": 1, "profile_id": 1,
                        "ticket_price": money(20), "ticket_status": "REFUNDED"}])
    summary = R.user_summary(t).first()
    assert (summary.total_tickets, summary.refunded_tickets, summary.total_spent) == \
        (1, 1, money(0))
    revenue = R.travel_revenue(t).first()
    assert (revenue.tickets_sold, revenue.total_revenue, revenue.avg_ticket_price) == \
        (0, None, None)


def test_segment_fare_may_be_negative(spark):
    t = tables(spark, travel_route=route(1, [1, 2], prices=[80, 50]),
               ticket=[{"ticket_id": 1, "travel_id": 1, "start_stop_number": 1,
                        "end_stop_number": 2}])
    assert S.segment_fare(t).first().segment_price == money(-30)


def test_touching_segments_do_not_conflict_and_lapsed_holds_still_take(spark):
    t = tables(spark, seat=[{"seat_id": 1, "travel_id": 1}, {"seat_id": 2, "travel_id": 1}],
               seat_reservation=[
                   {"reservation_id": 1, "seat_id": 1, "status": "PURCHASED",
                    "start_stop_number": 1, "end_stop_number": 3},
                   {"reservation_id": 2, "seat_id": 2, "status": "HELD",
                    "start_stop_number": 5, "end_stop_number": 6, "expires_at": T0 - MIN}],
               ticket=[{"ticket_id": i, "travel_id": 1, "start_stop_number": a,
                        "end_stop_number": b}
                       for i, a, b in [(1, 3, 5), (2, 2, 4), (3, 4, 6)]])
    got = {(r.start_stop_number, r.end_stop_number): r.available_seats
           for r in S.available_seats(t).collect()}
    assert got == {(3, 5): 2, (2, 4): 1, (4, 6): 1}


def test_search_in_reverse_route_order_finds_nothing(spark):
    t = tables(spark,
               station=[{"station_id": 101, "station_name": "Alpha"},
                        {"station_id": 102, "station_name": "Beta"}],
               travel=[{"travel_id": 1, "travel_departure": T0 + dt.timedelta(days=1),
                        "travel_duration_minutes": 60, "travel_train": "IC 1"}],
               travel_route=route(1, [1, 2]), seat=[{"seat_id": 1, "travel_id": 1}])
    day = (T0 + dt.timedelta(days=1)).date()
    forward = S.find_connections(t, "alpha", "BETA", day, as_of=T0).collect()
    assert [(r.start_stop, r.end_stop, r.price, r.available_seats) for r in forward] == \
        [(1, 2, money(10), 1)]
    assert S.find_connections(t, "Beta", "Alpha", day, as_of=T0).count() == 0


def test_hold_on_purchased_seat_and_disjoint_requests(spark):
    t = tables(spark,
               seat_reservation=[{"reservation_id": 1, "seat_id": 5, "status": "PURCHASED",
                                  "start_stop_number": 1, "end_stop_number": 2}],
               booking_request=[{"request_id": i, "request_kind": "HOLD", "seat_id": 5,
                                 "profile_id": 1, "start_stop_number": a, "end_stop_number": b}
                                for i, a, b in [(1, 3, 4), (2, 5, 6)]])
    got = {r.request_id: (r.error_code, r.expires_at)
           for r in B.reserve_seats(t, as_of=T0).collect()}
    assert got == {1: (None, T0 + 10 * MIN), 2: ("SEAT_HELD", None)}


def test_purchase_at_expiry_and_after_departure(spark):
    t = tables(spark,
               travel=[{"travel_id": 1, "travel_departure": T0},
                       {"travel_id": 2, "travel_departure": T0 - MIN}],
               travel_route=route(1, [1, 2]) + route(2, [1, 2]),
               seat=[{"seat_id": 1, "travel_id": 1}, {"seat_id": 2, "travel_id": 2}],
               seat_reservation=[
                   {"reservation_id": 1, "seat_id": 1, "status": "HELD", "start_stop_number": 1,
                    "end_stop_number": 2, "expires_at": T0},
                   {"reservation_id": 2, "seat_id": 2, "status": "HELD", "start_stop_number": 1,
                    "end_stop_number": 2, "expires_at": T0 + MIN}],
               account=[{"user_id": 7, "user_balance": money(100)}],
               booking_request=[{"request_id": i, "request_kind": "BUY", "reservation_id": i,
                                 "user_id": 7} for i in (1, 2)],
               ticket=[])
    out = B.buy_tickets(t, as_of=T0)
    got = {r.request_id: (r.error_code, r.balance_after) for r in out.collect()}
    assert got == {1: (None, money(90)), 2: ("DEPARTED", None)}
    marked = {r.reservation_id: r.status
              for r in B.purchased_reservations(t.seat_reservation, out).collect()}
    assert marked == {1: "PURCHASED", 2: "HELD"}
    assert B.debited_accounts(t.account, out).first().user_balance == money(90)


def test_second_payer_is_deferred_and_repeat_is_already_processed(spark):
    t = tables(spark,
               travel=[{"travel_id": 1, "travel_departure": T0 + MIN}],
               travel_route=route(1, [1, 2]), seat=[{"seat_id": 1, "travel_id": 1}],
               seat_reservation=[{"reservation_id": 1, "seat_id": 1, "status": "HELD",
                                  "start_stop_number": 1, "end_stop_number": 2}],
               account=[{"user_id": u, "user_balance": money(100)} for u in (7, 8)],
               booking_request=[{"request_id": i, "request_kind": "BUY", "reservation_id": 1,
                                 "user_id": u} for i, u in [(1, 7), (2, 8), (3, 7)]],
               ticket=[])
    got = {r.request_id: r.error_code for r in B.buy_tickets(t, as_of=T0).collect()}
    assert got == {1: None, 2: "DEFERRED", 3: "ALREADY_PROCESSED"}
