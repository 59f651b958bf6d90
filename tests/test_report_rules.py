"""Eight reports on small tables with expected rows worked out by hand."""

import datetime as dt

import pytest

from railspark.plans import reports as R
from tests.frames import T0, money, route, tables

HOUR = dt.timedelta(hours=1)


def _ticket(number, profile, price, status, seat=None, start=1, end=2, travel=1, made=T0):
    return {"ticket_id": number, "travel_id": travel, "profile_id": profile, "seat_id": seat,
            "ticket_price": money(price), "ticket_status": status, "start_stop_number": start,
            "end_stop_number": end, "departure_date": T0 + start * HOUR, "ticket_created_at": made}


def _hold(number, seat, status, expires, profile=1, end=2):
    return {"reservation_id": number, "seat_id": seat, "profile_id": profile, "status": status,
            "start_stop_number": 1, "end_stop_number": end, "created_at": T0, "expires_at": expires}


@pytest.fixture(scope="module")
def t(spark):
    june = dt.datetime(2024, 6, 30, 23, 59)
    return tables(
        spark,
        station=[{"station_id": 100 + i, "station_name": n, "station_city": c}
                 for i, n, c in ((1, "A", "X"), (2, "B", None), (3, "C", "Z"))],
        travel=[{"travel_id": i, "travel_departure": T0 + i * HOUR, "travel_train": f"T{i}"}
                for i in (1, 2)],
        travel_route=route(1, [1, 2, 3]),
        seat=[{"seat_id": s, "travel_id": 1, "seat_number": s - 10} for s in (11, 12)],
        account=[{"user_id": 7, "user_email": "a@example.org", "user_balance": money(5)}],
        passenger_profile=[{"profile_id": p, "user_id": u} for p, u in ((1, 7), (2, 7), (3, 8))],
        ticket=[_ticket(1, 1, 10, "PAID", seat=11), _ticket(2, 1, 20, "PAID", end=3),
                _ticket(3, 1, 40, "REFUNDED", seat=99), _ticket(4, 3, 80, "PAID", end=3),
                _ticket(5, 1, 5, "PAID", end=9, made=june)],
        seat_reservation=[_hold(1, 11, "HELD", T0 + HOUR), _hold(2, 11, "HELD", T0),
                          _hold(3, 11, "PURCHASED", None), _hold(4, 11, "CANCELLED", T0),
                          _hold(5, 11, "HELD", None), _hold(6, 55, "HELD", T0 + HOUR),
                          _hold(7, 11, "HELD", T0 + HOUR, end=9)])


def test_travel_schedule_falls_back_to_the_departure(spark):
    stops = [(3, 103, 50, None), (1, 101, None, 0), (2, 102, 20, 25), (4, 999, 60, None)]
    t = tables(
        spark, station=[{"station_id": i, "station_name": n, "station_city": "X"} for i, n in ((101, "A"), (102, "B"), (103, "C"))],
        travel=[{"travel_id": 1, "travel_departure": T0, "travel_train": "T1"}],
        travel_route=[{"travel_id": travel, "travel_stop_number": n, "travel_station_stop_id": station,
                       "travel_distance": 10 * n, "travel_price": money(n), "arrival_offset_minutes": arrival,
                       "departure_offset_minutes": departure}
                      for travel in (1, 2) for n, station, arrival, departure in stops])
    minute = dt.timedelta(minutes=1)
    assert [tuple(r) for r in R.travel_schedule(t).collect()] == [  # stop 4 has no station, travel 2 is unknown
        (1, "T1", T0, 1, "A", "X", 10, money(1), T0, T0),
        (1, "T1", T0, 2, "B", "X", 20, money(2), T0 + 20 * minute, T0 + 25 * minute),
        (1, "T1", T0, 3, "C", "X", 30, money(3), T0 + 50 * minute, T0)]


def test_ticket_details_drop_rows_without_passenger_account_or_stop(t):
    rows = {r.ticket_id: r for r in R.ticket_details(t).collect()}
    assert set(rows) == {1, 2, 3}  # 4 has no account, 5 ends at an unknown stop
    assert [rows[i].seat_number for i in (1, 2, 3)] == [1, None, None]
    assert (rows[2].departure_station, rows[2].arrival_station, rows[1].arrival_city) == ("A", "C", None)


def test_active_reservations_are_holds_that_have_not_expired(t):
    rows = R.active_reservations(t, as_of=T0).collect()
    assert [r.reservation_id for r in rows] == [1]  # 6 has no seat, 7 an unknown stop
    assert rows[0].time_remaining == HOUR and rows[0].to_station == "B"


def test_train_occupancy_counts_a_free_seat_once(t):
    assert [tuple(r) for r in R.train_occupancy(t).collect()] == [("T1", 7, 6)]


def test_seat_occupancy_counts_by_state(t):
    rows = [(r.seat_id, r.active_holds, r.purchased_count, r.released_count)
            for r in R.seat_occupancy(t, as_of=T0).collect()]
    assert rows == [(11, 2, 1, 1), (12, 0, 0, 0)]


def test_user_summary_keeps_passengers_without_tickets(t):
    rows = {r.profile_id: (r.total_tickets, r.paid_tickets, r.refunded_tickets, r.total_spent)
            for r in R.user_summary(t).collect()}
    assert rows == {1: (4, 3, 1, money(35)), 2: (0, 0, 0, money(0))}


def test_travel_revenue_keeps_unsold_travels_and_leaves_out_refunds(t):
    rows = [(r.travel_id, r.tickets_sold, r.total_revenue, r.avg_ticket_price, r.max_ticket_price)
            for r in R.travel_revenue(t).collect()]
    assert rows == [(2, 0, None, None, None), (1, 4, money(115), 28.75, money(80))]


def test_popular_connections_count_paid_tickets_between_known_stops(t):
    rows = [(r.from_station, r.to_station, r.tickets_sold, r.avg_price)
            for r in R.popular_connections(t).collect()]
    assert rows == [("A", "C", 2, 50.0), ("A", "B", 1, 10.0)]


def test_monthly_sales_go_by_the_month_of_sale(t):
    rows = [(r.sale_month.month, r.total_tickets, r.paid_tickets, r.revenue, r.refunded_amount,
             r.unique_passengers) for r in R.monthly_sales(t).collect()]
    assert rows == [(7, 4, 3, money(110), money(40), 2), (6, 1, 1, money(5), None, 1)]
