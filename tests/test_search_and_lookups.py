"""Lookups, request checks, fares, free seats and connection search."""

import datetime as dt

import pytest

from railspark import RailTables
from railspark.plans import lookups as L
from railspark.plans import search as S
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


def _busiest_email(t):
    return L.busiest_account(t).select("user_email").scalar()


SQL_CASES = {
    "user_tickets": (lambda t: L.user_tickets(t, _busiest_email(t)), L.USER_TICKETS_SQL),
    "travels_by_train": (lambda t: L.travels_by_train(
        t, L.busiest_train(t).select("travel_train").scalar()), L.TRAVELS_BY_TRAIN_SQL),
    "seat_reservations": (lambda t: L.seat_reservations(
        t, L.busiest_seat(t).select("seat_id").scalar()), L.SEAT_RESERVATIONS_SQL),
    "user_balance": (lambda t: L.user_balance(t, _busiest_email(t)), L.USER_BALANCE_SQL),
    "paid_tickets": (lambda t: L.paid_tickets(
        t, L.busiest_account(t).select("user_id").scalar()), L.PAID_TICKETS_SQL),
    "connection_request_check": (S.connection_request_check, S.CONNECTION_REQUEST_CHECK_SQL),
    "segment_fare": (S.segment_fare, S.SEGMENT_FARE_SQL),
    "available_seats": (S.available_seats, S.AVAILABLE_SEATS_SQL),
    "seat_availability_matrix": (S.seat_availability_matrix, S.SEAT_AVAILABILITY_MATRIX_SQL),
    "connection_search_batch": (S.connection_search_batch, S.CONNECTION_SEARCH_BATCH_SQL),
    "find_connections": (S.first_answered_connections, S.FIND_CONNECTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    build, sql = SQL_CASES[name]
    assert_matches_sql(build(RailTables.load(spark, root)), root, sql)


def test_lookup_of_unknown_keys_is_empty(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    assert L.user_tickets(t, "nobody@example.invalid").count() == 0
    assert L.travels_by_train(t, "NO SUCH TRAIN").count() == 0
    assert [r.user_balance for r in L.user_balance(t, "nobody@example.invalid").collect()] == [None]


def test_request_error_rules():
    day = dt.date(2024, 7, 1)
    assert S.request_error(None, "B", day) == "EMPTY_FROM"
    assert S.request_error("  ", "B", day) == "EMPTY_FROM"
    assert S.request_error("\t", "B", day) is None          # a tab is not a space
    assert S.request_error("A", " ", day) == "EMPTY_TO"
    assert S.request_error("Łódź", "łÓdŹ", day) == "SAME_STATION"
    assert S.request_error("A ", "a", day) is None          # names are not trimmed
    assert S.request_error("A", "B", None) == "NULL_DATE"
    assert S.request_error("A", "B", dt.date(2024, 6, 30)) == "PAST_DATE"
    assert S.request_error("A", "B", day) is None


def test_find_connections_raises_on_refused_request(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    with pytest.raises(ValueError, match="SAME_STATION"):
        S.find_connections(t, "X", "x", dt.date(2024, 7, 2))


def test_find_connections_scalar_form_matches_batch(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    req = S.first_answered_request(t).first()
    scalar = S.find_connections(t, req.from_station, req.to_station, req.travel_date)
    batch = S.connections_for(t, S.first_answered_request(t))
    assert scalar.collect() == batch.collect()
    assert scalar.count() > 0


def test_batch_lookups_agree_with_scalar_ones(spark, odd_dir):
    t = RailTables.load(spark, odd_dir)
    accounts = t.account.select("user_id", "user_email").limit(5).collect()
    emails = [a.user_email for a in accounts] + ["nobody@example.invalid"]
    requests = spark.createDataFrame([(e,) for e in emails], "user_email string")
    batch = L.user_tickets_for(t, requests)
    for email in emails:
        scalar = sorted(tuple(r) for r in L.user_tickets(t, email).collect())
        mine = sorted(tuple(r)[1:] for r in batch.filter(batch.user_email == email).collect())
        assert scalar == mine
    balances = {r.user_email: r.user_balance for r in L.user_balance_for(t, requests).collect()}
    for email in emails:
        assert [r.user_balance for r in L.user_balance(t, email).collect()] == [balances[email]]
    ids = spark.createDataFrame([(a.user_id,) for a in accounts], "user_id long")
    paid = L.paid_tickets_for(t, ids)
    for a in accounts:
        scalar = sorted(tuple(r) for r in L.paid_tickets(t, a.user_id).collect())
        mine = sorted(tuple(r)[1:] for r in paid.filter(paid.user_id == a.user_id).collect())
        assert scalar == mine
    busiest = L.busiest_train(t).first().travel_train
    trains = spark.createDataFrame([(busiest,)], "travel_train string")
    assert L.travels_by_train_for(t, trains).count() == L.travels_by_train(
        t, trains.first().travel_train).count()
    seats = spark.createDataFrame([(L.busiest_seat(t).first().seat_id,)], "seat_id long")
    assert L.seat_reservations_for(t, seats).count() == L.seat_reservations(
        t, seats.first().seat_id).count()
