"""Sequential models of holds, purchases and status changes, one request at a time."""

from __future__ import annotations

from decimal import Decimal


def _rows(df):
    return [r.asDict() for r in df.collect()]


def model_reserve(t, as_of):
    blocked = {r["seat_id"] for r in _rows(t.seat_reservation)
               if r["status"] == "HELD" and r["expires_at"] is not None and r["expires_at"] > as_of}
    reqs = {}
    for r in _rows(t.booking_request):
        if (r["request_kind"] == "HOLD" and r["seat_id"] is not None
                and r["profile_id"] is not None and r["start_stop_number"] is not None
                and r["end_stop_number"] is not None):
            reqs[r["request_id"]] = r
    taken = set(blocked)
    out = {}
    for rid in sorted(reqs):
        seat = reqs[rid]["seat_id"]
        if seat in taken:
            out[rid] = "SEAT_HELD"
        else:
            taken.add(seat)
            out[rid] = None
    return out


def model_buy(t, as_of):
    res = {r["reservation_id"]: r for r in _rows(t.seat_reservation)}
    seats = {r["seat_id"]: r["travel_id"] for r in _rows(t.seat)}
    travels = {r["travel_id"]: r["travel_departure"] for r in _rows(t.travel)}
    stops = {(r["travel_id"], r["travel_stop_number"]) for r in _rows(t.travel_route)}
    balance = {r["user_id"]: r["user_balance"] for r in _rows(t.account)}
    reqs = {}
    for r in _rows(t.booking_request):
        if (r["request_kind"] == "BUY" and r["reservation_id"] is not None
                and r["user_id"] is not None):
            reqs[r["request_id"]] = r
    first_payer = {}
    for rid in sorted(reqs):
        first_payer.setdefault(reqs[rid]["reservation_id"], reqs[rid]["user_id"])
    bought = set()
    out = {}
    for rid in sorted(reqs):
        q = reqs[rid]
        user, rv = q["user_id"], res.get(q["reservation_id"])
        after = None
        if rv is None:
            code = "NO_RESERVATION"
        elif user != first_payer[q["reservation_id"]]:
            code = "DEFERRED"
        elif rv["status"] != "HELD" or q["reservation_id"] in bought:
            code = "ALREADY_PROCESSED"
        elif rv["expires_at"] is not None and rv["expires_at"] < as_of:
            code = "HOLD_EXPIRED"
        elif balance.get(user) is None:
            code = "NO_USER"
        else:
            start, end = rv["start_stop_number"], rv["end_stop_number"]
            price = Decimal(10 * (end - start)).quantize(Decimal("0.01"))
            travel = seats.get(rv["seat_id"])
            if balance[user] < price:
                code = "INSUFFICIENT_FUNDS"
            elif travel not in travels or (travel, start) not in stops:
                code = "START_STOP_MISSING"
            elif (travel, end) not in stops:
                code = "END_STOP_MISSING"
            elif end <= start:
                code = "STOP_ORDER"
            elif travels[travel] < as_of:
                code = "DEPARTED"
            else:
                code = None
                balance[user] -= price
                after = balance[user]
                bought.add(q["reservation_id"])
        out[rid] = (code, after)
    return out


def model_status(t, as_of):
    res = {r["reservation_id"]: r for r in _rows(t.seat_reservation)}
    state = {k: v["status"] for k, v in res.items()}
    reqs = {}
    for r in _rows(t.booking_request):
        if (r["request_kind"] == "STATUS" and r["reservation_id"] is not None
                and r["new_status"] is not None and r["reservation_id"] in res):
            reqs[r["request_id"]] = r
    codes = {}
    for rid in sorted(reqs):
        q = reqs[rid]
        k, new = q["reservation_id"], q["new_status"]
        cur, exp = state[k], res[k]["expires_at"]
        if cur == "HELD" and new == "PURCHASED" and exp is not None and exp < as_of:
            codes[rid] = "HOLD_EXPIRED"
        elif cur in ("EXPIRED", "CANCELLED") and new != cur:
            codes[rid] = "TERMINAL_STATUS"
        else:
            codes[rid] = None
            state[k] = new
    return state, codes


def model_hold_outcomes(t, minutes=10):
    """HOLD requests in request-id order, each judged at its own request time."""
    import datetime as dt

    stored = {}
    for r in _rows(t.seat_reservation):
        if r["status"] == "HELD" and r["expires_at"] is not None:
            stored.setdefault(r["seat_id"], []).append(r["expires_at"])
    reqs = {}
    for r in _rows(t.booking_request):
        if (r["request_kind"] == "HOLD" and r["seat_id"] is not None
                and r["profile_id"] is not None and r["start_stop_number"] is not None
                and r["end_stop_number"] is not None):
            reqs[r["request_id"]] = r
    accepted_times = {}
    out = {}
    for rid in sorted(reqs):
        seat, at = reqs[rid]["seat_id"], reqs[rid]["requested_at"]
        blocked = any(e > at for e in stored.get(seat, []))
        blocked = blocked or any(a + dt.timedelta(minutes=minutes) > at
                                 for a in accepted_times.get(seat, []))
        if blocked:
            out[rid] = (False, None)
        else:
            accepted_times.setdefault(seat, []).append(at)
            out[rid] = (True, at + dt.timedelta(minutes=minutes))
    return out
