"""Bulk booking agrees with a one-request-at-a-time model."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from railspark import RailTables
from railspark.operators import fold
from railspark.plans import booking as B
from tests.booking_model import model_buy, model_reserve, model_status
from tests.conftest import data_dir
from tests.frames import T0, money, route, tables


def _as_map(df, key, *cols):
    return {r[key]: (tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]])
            for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reserve_matches_model(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    got = _as_map(B.reserve_seats(t, as_of=T0), "request_id", "error_code")
    assert got == model_reserve(t, T0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_buy_matches_model(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    got = _as_map(B.buy_tickets(t, as_of=T0), "request_id", "error_code", "balance_after")
    assert got == model_buy(t, T0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_walk_matches_model(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    final, codes = model_status(t, T0)
    got_final = _as_map(B.status_change_apply(t, as_of=T0), "reservation_id", "status")
    assert got_final == final
    got_codes = _as_map(B.judge_status_sequence(t, as_of=T0), "request_id", "error_code")
    assert got_codes == codes


def _random_batch(spark, seed, n_requests=160):
    """Made-up bookings: a few payers, one of them hot, random segments and balances."""
    rng = random.Random(seed)
    travels = [{"travel_id": 1, "travel_departure": T0 + dt.timedelta(days=1)},
               {"travel_id": 2, "travel_departure": T0 - dt.timedelta(hours=1)}]
    routes = route(1, list(range(1, 8))) + route(2, [1, 2, 3])
    seats = [{"seat_id": s, "travel_id": 1 if s < 40 else 2, "seat_number": s}
             for s in range(1, 50)]
    reservations, requests = [], []
    for rid in range(1, 120):
        a = rng.randint(1, 6)
        b = rng.choice([a + rng.randint(1, 7 - a), a])
        status = rng.choice(["HELD"] * 6 + ["PURCHASED", "EXPIRED", "CANCELLED"])
        expires = T0 + dt.timedelta(minutes=rng.choice([-5, 0, 5, 10]))
        reservations.append({"reservation_id": rid, "seat_id": rng.randint(1, 55),
                             "profile_id": rid, "status": status, "start_stop_number": a,
                             "end_stop_number": b, "created_at": T0, "expires_at": expires})
    accounts = [{"user_id": u, "user_email": f"user{u}@example.test", "user_created_at": T0,
                 "user_role": "USER", "user_enabled": True,
                 "user_balance": None if u == 5 else money(rng.choice([0, 25, 50, 90, 400]))}
                for u in range(1, 6)]
    for q in range(1, n_requests + 1):
        payer = 1 if rng.random() < 0.5 else rng.randint(1, 7)
        requests.append({"request_id": q * 3, "request_kind": "BUY", "requested_at": T0,
                         "received_at": T0, "reservation_id": rng.randint(1, 125),
                         "user_id": payer, "channel": "web", "client_agent": "test"})
    return tables(spark, travel=travels, travel_route=routes, seat=seats,
                  seat_reservation=reservations, account=accounts,
                  booking_request=requests, ticket=[])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_buy_random_batches_with_small_scan_buckets(spark, seed, monkeypatch):
    monkeypatch.setattr(fold, "SCAN_BUCKET_ROWS", 7)
    t = _random_batch(spark, seed)
    got = _as_map(B.buy_tickets(t, as_of=T0), "request_id", "error_code", "balance_after")
    want = model_buy(t, T0)
    assert got == want
    assert any(c == "INSUFFICIENT_FUNDS" for c, _ in want.values())
    assert any(c is None for c, _ in want.values())


def test_balance_is_not_a_running_sum(spark):
    # Balance 50 and prices 40, 30, 10: the first and third purchases pass.
    t = tables(spark,
               travel=[{"travel_id": 1, "travel_departure": T0}],
               travel_route=route(1, [1, 2, 3, 4, 5]),
               seat=[{"seat_id": s, "travel_id": 1} for s in (1, 2, 3)],
               seat_reservation=[
                   {"reservation_id": 1, "seat_id": 1, "status": "HELD", "start_stop_number": 1,
                    "end_stop_number": 5, "expires_at": T0 + dt.timedelta(minutes=5)},
                   {"reservation_id": 2, "seat_id": 2, "status": "HELD", "start_stop_number": 1,
                    "end_stop_number": 4, "expires_at": T0},
                   {"reservation_id": 3, "seat_id": 3, "status": "HELD", "start_stop_number": 2,
                    "end_stop_number": 3, "expires_at": None}],
               account=[{"user_id": 9, "user_balance": money(50)}],
               booking_request=[{"request_id": i, "request_kind": "BUY", "reservation_id": i,
                                 "user_id": 9} for i in (1, 2, 3)],
               ticket=[])
    out = B.buy_tickets(t, as_of=T0)
    got = _as_map(out, "request_id", "error_code", "balance_after")
    assert got == {1: (None, money(10)), 2: ("INSUFFICIENT_FUNDS", None), 3: (None, money(0))}
    new_accounts = B.debited_accounts(t.account, out).collect()
    assert new_accounts[0].user_balance == Decimal("0.00")
    tickets = B.issued_tickets(out).orderBy("ticket_id").collect()
    assert [r.ticket_price for r in tickets] == [money(40), money(10)]
    # The route rows carry no departure offsets, and a NULL offset gives a NULL departure.
    assert tickets[0].departure_date is None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_apply_matches_sql(spark, scale):
    from tests.oracle import assert_matches_sql

    root = data_dir(scale)
    assert_matches_sql(B.status_change_apply(RailTables.load(spark, root), as_of=T0), root,
                       B.STATUS_CHANGE_APPLY_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_buy_matches_sql(spark, scale):
    from tests.oracle import assert_matches_sql

    root = data_dir(scale)
    out = B.buy_tickets(RailTables.load(spark, root), as_of=T0)
    assert_matches_sql(out.select(*B.BUY_TICKETS_COLUMNS), root, B.BUY_TICKETS_SQL)
