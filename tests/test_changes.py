"""Lapsed holds, refunds and reseating against one-row-at-a-time models."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railspark import RailTables
from railspark.plans import changes as C
from railspark.plans.validation import status_requests, validate_tickets
from tests.conftest import data_dir
from tests.frames import T0, money, route, tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lapsed_holds(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    assert assert_matches_sql(C.hold_expiry_sweep(t), data_dir(scale), C.HOLD_EXPIRY_SWEEP_SQL) > 0
    swept = t.replace(seat_reservation=C.swept_reservations(t.seat_reservation))
    assert C.hold_expiry_sweep(swept).count() == 0
    assert swept.seat_reservation.filter("status <> 'EXPIRED'").count() + \
        C.hold_expiry_sweep(t).count() == t.seat_reservation.filter("status <> 'EXPIRED'").count()


def refunded_in_order(t, rules):
    reservations = {r.reservation_id: [r.status, r.ticket_id] for r in t.seat_reservation.collect()}
    tickets = {r.ticket_id: [r.ticket_status, r.profile_id, r.ticket_price] for r in t.ticket.collect()}
    owner = {r.profile_id: r.user_id for r in t.passenger_profile.collect()}
    balance = {r.user_id: r.user_balance for r in t.account.collect()}
    for r in sorted(status_requests(t).filter("new_status = 'CANCELLED'").collect()):
        reservation = reservations.get(r.reservation_id)
        ticket = reservation and tickets.get(reservation[1])
        user = ticket and owner.get(ticket[1])
        error = ("NO_RESERVATION" if not reservation else "NOT_PURCHASED" if reservation[0] != "PURCHASED"
                 else "NO_TICKET" if not ticket else "NOT_PAID" if ticket[0] != "PAID"
                 else rules.get(reservation[1]) or ("NO_USER" if balance.get(user) is None else None))
        if error:
            yield r.request_id, r.reservation_id, None, None, None, error
        else:
            reservation[0], ticket[0] = "CANCELLED", "REFUNDED"
            yield r.request_id, r.reservation_id, reservation[1], user, ticket[2], None


def check_refunds(t):
    rules = {r.ticket_id: r.error_code for r in validate_tickets(t).collect()}
    got = [tuple(r) for r in C.cancellation_refund_run(t).collect()]
    assert sorted(got, key=str) == sorted(refunded_in_order(t, rules), key=str)
    return got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refunds_match_one_by_one(spark, scale):
    assert any(r[5] is None for r in check_refunds(RailTables.load(spark, data_dir(scale))))


def test_a_ticket_is_refunded_once(spark):
    ticket = {"travel_id": 1, "ticket_price": money(30), "start_stop_number": 1, "end_stop_number": 2,
              "ticket_created_at": T0, "ticket_status": "PAID"}
    bought = {"seat_id": 1, "profile_id": 1, "status": "PURCHASED", "start_stop_number": 1, "end_stop_number": 2,
              "created_at": T0}
    asked = {"request_kind": "STATUS", "new_status": "CANCELLED", "requested_at": T0, "received_at": T0,
             "channel": "web", "client_agent": "x"}
    t = tables(
        spark, travel=[{"travel_id": 1, "travel_departure": T0 + dt.timedelta(1), "travel_train": "T"}],
        travel_route=route(1, [1, 2]), account=[{"user_id": 7, "user_balance": money(5)}, {"user_id": 8}],
        passenger_profile=[{"profile_id": 1, "user_id": 7}, {"profile_id": 2, "user_id": 8}],
        ticket=[ticket | {"ticket_id": i, "profile_id": p} for i, p in ((1, 1), (2, 2), (3, 1), (4, 99))],
        seat_reservation=[bought | {"reservation_id": i, "ticket_id": n} for i, n in
                          ((1, 1), (2, 1), (3, 2), (4, 3), (5, None), (6, 4))],
        booking_request=[asked | {"request_id": i, "reservation_id": r} for i, r in
                         enumerate([2, 1, 2, 1, 3, 4, 4, 5, 6, 77])])
    got = {r[0]: r[5] for r in check_refunds(t)}
    assert got == {0: None, 1: "NOT_PAID", 2: "NOT_PURCHASED", 3: "NOT_PAID", 4: "NO_USER", 5: None,
                   6: "NOT_PURCHASED", 7: "NO_TICKET", 8: "NO_USER", 9: "NO_RESERVATION"}
    after = C.refunded_tables(t, C.cancellation_refund_run(t))
    assert {r.user_id: r.user_balance for r in after["account"].collect()} == {7: money(65), 8: None}
    assert [r.ticket_id for r in after["ticket"].filter("ticket_status = 'REFUNDED'").orderBy("ticket_id").collect()] == [1, 3]
    assert sorted(r.reservation_id for r in after["seat_reservation"].filter("status = 'CANCELLED'").collect()) == [2, 4]
    assert all(after[name].schema == t.table(name).schema for name in after)


def reseated_in_order(t):
    coming = {r.travel_id for r in t.travel.collect() if r.travel_departure >= T0}
    seats = {r.seat_id: r for r in t.seat.collect() if r.travel_id in coming}
    taken, moving = defaultdict(list), []
    booked = sorted((r for r in t.seat_reservation.collect() if r.seat_id in seats), key=lambda r: r.reservation_id)

    def clash(seat_id, r):
        return any(r.start_stop_number < e and s < r.end_stop_number for s, e in taken[seat_id])

    for r in booked:
        if r.status == "PURCHASED":
            if clash(r.seat_id, r):
                moving.append(r)
            else:
                taken[r.seat_id].append((r.start_stop_number, r.end_stop_number))
    for r in booked:
        if r.status == "HELD":
            taken[r.seat_id].append((r.start_stop_number, r.end_stop_number))
    order = sorted(seats.values(), key=lambda s: (s.seat_number, s.seat_id))
    for r in moving:
        travel = seats[r.seat_id].travel_id
        free = next((s.seat_id for s in order if s.travel_id == travel and not clash(s.seat_id, r)), None)
        if free is not None:
            taken[free].append((r.start_stop_number, r.end_stop_number))
        yield r.reservation_id, travel, r.seat_id, free


def check_reseating(t):
    outcomes = C.double_sale_reseating(t)
    got = [tuple(r) for r in outcomes.collect()]
    assert sorted(got, key=str) == sorted(reseated_in_order(t), key=str)
    after = C.reseated_tables(t, outcomes)
    assert all(after[name].schema == t.table(name).schema for name in after)
    assert after["ticket"].count() == t.ticket.count()
    again = C.double_sale_reseating(t.replace(**after))
    left = {r[0] for r in got if r[3] is None}
    assert {r.reservation_id for r in again.collect()} <= left
    return got, after


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reseating_matches_one_by_one(spark, scale):
    assert check_reseating(RailTables.load(spark, data_dir(scale)))[0]


def test_reseating_on_full_travels(spark):
    draw = random.Random(2)
    booked = [{"reservation_id": i, "seat_id": draw.randint(1, 18), "profile_id": 1, "ticket_id": i,
               "status": draw.choice(["PURCHASED", "PURCHASED", "PURCHASED", "HELD", "CANCELLED"]),
               "start_stop_number": (start := draw.randint(1, 6)), "end_stop_number": start + draw.randint(-1, 3),
               "created_at": T0} for i in range(90)]
    t = tables(spark, seat_reservation=booked,
               travel=[{"travel_id": i, "travel_departure": T0 + dt.timedelta(i - 1), "travel_train": "T"} for i in range(3)],
               seat=[{"seat_id": i, "travel_id": i % 3, "seat_number": 20 - i // 3} for i in range(1, 19)],
               ticket=[{"ticket_id": i, "travel_id": 1, "profile_id": 1, "seat_id": 1} for i in range(90)])
    got, after = check_reseating(t)
    assert any(r[3] is None for r in got) and any(r[3] for r in got)
    seats = {r.ticket_id: r.seat_id for r in after["ticket"].collect()}
    assert seats == dict.fromkeys(range(90), 1) | {r[0]: r[3] for r in got if r[1] == 1 and r[3]}


def test_nothing_to_change(spark):
    t = tables(spark)
    assert [f(t).count() for f in (C.hold_expiry_sweep, C.cancellation_refund_run, C.double_sale_reseating)] == [0] * 3
    assert t.seat_reservation.select(F.count("*")).first()[0] == 0
