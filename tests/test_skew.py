"""The salted join returns exactly the plain join, with and without hot keys."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from railspark import RailTables
from railspark.operators.skew import hot_keys, salted_join
from railspark.plans import maintenance, reports, search, validation
from railspark.plans.quality import orphaned_rows
from tests.conftest import data_dir
from tests.frames import T0, money, route, tables


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def no_broadcast(monkeypatch):
    from railspark.operators import skew

    # Take the salted path even for the small test dimensions.
    monkeypatch.setattr(skew, "BROADCAST_DIM_ROWS", 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how, no_broadcast):
    t = RailTables.load(spark, data_dir("odd"))
    # Keys with at least 1 % of the tickets count as hot here, so salting is used.
    hot = hot_keys(t.ticket, "profile_id", share=0.01, min_rows=1)
    assert hot.count() >= 1
    dim = t.passenger_profile.select("profile_id", "profile_first_name")
    plain = t.ticket.join(dim, "profile_id", how)
    salted = salted_join(t.ticket, dim, "profile_id", how, salts=7, share=0.01, min_rows=1)
    cols = ["ticket_id", "profile_id", "profile_first_name"]
    assert _rows(salted, cols) == _rows(plain, cols)


def test_no_hot_keys_by_default_on_small_data(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    assert hot_keys(t.ticket, "profile_id").count() == 0


def test_left_join_keeps_hot_rows_without_a_dimension_row(spark, no_broadcast):
    facts = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, 20)], "id long, k long")
    dim = spark.createDataFrame([(20, "b")], "k long, v string")
    got = sorted(tuple(r) for r in salted_join(facts, dim, "k", "left", salts=3,
                                               share=0.5, min_rows=1)
                 .select("id", "k", "v").collect())
    assert got == [(1, 10, None), (2, 10, None), (3, 10, None), (4, 20, "b")]


def test_jobs_agree_when_hot_keys_are_salted(spark, monkeypatch, no_broadcast):
    from railspark.operators import skew
    from railspark.plans import booking
    from tests.booking_model import model_buy
    from tests.oracle import assert_matches_sql

    # Treat every key with 1 % of the rows as hot, so the salted path runs.
    monkeypatch.setattr(skew, "HOT_SHARE", 0.01)
    monkeypatch.setattr(skew, "HOT_MIN_ROWS", 1)
    monkeypatch.setattr(skew, "SALTS", 5)
    root = data_dir("odd")
    t = RailTables.load(spark, root)
    assert_matches_sql(reports.tickets_with_users(t), root, reports.TICKETS_WITH_USERS_SQL)
    got = {r.request_id: (r.error_code, r.balance_after)
           for r in booking.buy_tickets(t, as_of=T0).collect()}
    assert got == model_buy(t, T0)


def test_small_dimension_is_broadcast_not_salted(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    dim = t.passenger_profile.select("profile_id", "profile_first_name")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        salted_join(t.ticket, dim, "profile_id").explain()
    assert "BroadcastHashJoin" in out.getvalue() and "_salt" not in out.getvalue()


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture()
def shuffle_joins(spark):
    """Joins of large tables: both sides are shuffled, and small partitions stay apart."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture()
def unseated(spark):
    """Two hundred tickets of one travel, of which only the first has a seat."""
    ticket = {"travel_id": 1, "profile_id": 1, "ticket_price": money(1), "departure_date": T0, "start_stop_number": 1,
              "end_stop_number": 2, "ticket_created_at": T0, "ticket_status": "PAID"}
    return tables(
        spark, station=[{"station_id": 100 + n, "station_name": f"S{n}"} for n in (1, 2)],
        travel=[{"travel_id": 1, "travel_departure": T0, "travel_train": "IC 1"}], travel_route=route(1, [1, 2]),
        seat=[{"seat_id": 7, "travel_id": 1, "seat_number": 3}], account=[{"user_id": 1, "user_email": "a"}],
        passenger_profile=[{"profile_id": 1, "user_id": 1}],
        ticket=[ticket | {"ticket_id": n, "seat_id": 7 if n == 0 else None} for n in range(200)])


def _most_in_a_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_ticket_details_spread_tickets_without_seat(unseated, shuffle_joins):
    details = reports.ticket_details(unseated)
    assert _most_in_a_partition(details) < 100
    assert sorted((r.ticket_id, r.seat_number) for r in details.collect()) == [(0, 3)] + [(n, None) for n in range(1, 200)]


def test_validation_spreads_tickets_without_seat(unseated, shuffle_joins):
    judged = validation.validate_tickets(unseated, as_of=T0)
    assert _most_in_a_partition(judged) < 100
    assert sorted(tuple(r) for r in judged.collect()) == [(n, None) for n in range(200)]


def test_append_spreads_tickets_without_seat(unseated, shuffle_joins):
    judged = maintenance.ticket_batch_append(unseated, as_of=T0)
    assert _most_in_a_partition(judged) < 100
    assert sorted(r.new_ticket_id for r in judged.collect()) == list(range(200, 400))


def test_append_does_not_sort_tickets(unseated, shuffle_joins):
    plan = _plan(maintenance.ticket_batch_append(unseated, as_of=T0))
    assert "SortMergeJoin" not in plan and plan.count("ShuffledHashJoin") == 3


def test_all_links_are_looked_up_in_one_join(spark, small_dir, shuffle_joins):
    assert _plan(orphaned_rows(RailTables.load(spark, small_dir))).count("Join ") == 1


def test_free_seats_are_counted_without_a_row_per_seat_and_segment(spark, small_dir, shuffle_joins):
    plan = _plan(search.seat_availability_matrix(RailTables.load(spark, small_dir)))
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("seat_id" in line and "start_stop_number" in line.split("functions=")[0] for line in grouped)
