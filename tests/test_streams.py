"""Streams end equal to the same computation over the table read as a batch."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railspark import RailTables
from railspark.functions import hour_start, is_blank, name_key
from railspark.plans import booking, reports
from railspark.streaming import streams as S
from tests.booking_model import model_hold_outcomes
from tests.conftest import data_dir
from tests.frames import T0, tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="railspark-stream-")


def test_dedup_stream_equals_distinct_rows(spark, small_dir, work):
    got = S.run_booking_dedup(spark, small_dir, work)
    want = RailTables.load(spark, small_dir).booking_request.distinct()
    assert _rows(got) == _rows(want)


def test_request_volume_equals_batch_counts(spark, odd_dir, work):
    got = S.run_request_volume(spark, odd_dir, work)
    log = RailTables.load(spark, odd_dir).booking_request.dropDuplicates(["request_id"])
    want = (log.groupBy(F.window("requested_at", "10 minutes"), "request_kind", "channel")
            .count().select("window.start", "window.end", "request_kind", "channel", "count"))
    assert _rows(got) == _rows(want)


def test_request_volume_counts_requests_that_arrive_ten_hours_late(spark, work):
    root = tempfile.mkdtemp(prefix="railspark-late-")
    for number, hour in enumerate([20, 21, 10]):
        rows = [{"request_id": number, "request_kind": "HOLD", "channel": "web",
                 "requested_at": T0.replace(hour=hour)}]
        (tables(spark, booking_request=rows).booking_request.coalesce(1)
         .write.mode("append").parquet(f"{root}/booking_request.parquet"))
        got = S.run_request_volume(spark, root, work, 1)
    assert sorted((r.window_start.hour, r.requests) for r in got.collect()) == [(10, 1), (20, 1), (21, 1)]


def test_search_demand_equals_batch_counts(spark, odd_dir, work):
    got = S.run_search_demand(spark, odd_dir, work)
    req = RailTables.load(spark, odd_dir).search_request
    frm, to = F.col("from_station"), F.col("to_station")
    want = (req.filter(~is_blank(frm) & ~is_blank(to) & (F.lower(frm) != F.lower(to)))
            .groupBy(hour_start("requested_at"), name_key(frm), name_key(to)).count())
    assert _rows(got) == _rows(want)


def test_monthly_stream_equals_report(spark, small_dir, work):
    got = S.run_monthly_sales(spark, small_dir, work)
    want = reports.monthly_sales(RailTables.load(spark, small_dir))
    assert _rows(got) == _rows(want)


def test_hold_outcomes_follow_request_time(spark, small_dir, work):
    got = S.run_hold_outcomes(spark, small_dir, work)
    t = RailTables.load(spark, small_dir)
    holds = booking.hold_requests(t).join(
        t.booking_request.select("request_id", "requested_at").dropDuplicates(["request_id"]),
        "request_id")
    assert got.count() == holds.count()
    want = S.hold_outcomes(holds, t.seat_reservation)
    assert _rows(got) == _rows(want)
    published = S.read_held_reservations(spark, work)
    accepted = got.filter("accepted").count()
    assert published.count() == t.seat_reservation.count() + accepted
    new = published.join(t.seat_reservation, "reservation_id", "left_anti")
    assert new.count() == accepted and new.filter("status = 'HELD'").count() == accepted


def test_purchase_stream_matches_batch(spark, small_dir, work):
    got = S.run_purchase_stream(spark, small_dir, work)
    want = booking.buy_tickets(RailTables.load(spark, small_dir)).select(
        *booking.BUY_TICKETS_COLUMNS)
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hold_outcomes_match_sequential_model(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    holds = booking.hold_requests(t).join(
        t.booking_request.select("request_id", "requested_at").dropDuplicates(["request_id"]),
        "request_id")
    got = {r.request_id: (r.accepted, r.expires_at)
           for r in S.hold_outcomes(holds, t.seat_reservation).collect()}
    assert got == model_hold_outcomes(t)


def test_hold_outcomes_with_unordered_times(spark):
    import datetime as dt

    m = dt.timedelta(minutes=1)
    rows = [(1, 7, T0 + 20 * m), (2, 7, T0 + 5 * m), (3, 7, T0 + 25 * m),
            (4, 7, T0 + 31 * m), (5, 8, T0 + 1 * m), (6, 8, T0 + 2 * m)]
    t = tables(spark,
               booking_request=[{"request_id": i, "request_kind": "HOLD", "seat_id": s,
                                 "profile_id": 1, "start_stop_number": 1, "end_stop_number": 2,
                                 "requested_at": at} for i, s, at in rows],
               seat_reservation=[{"reservation_id": 1, "seat_id": 8, "status": "HELD",
                                  "expires_at": T0 + 2 * m}])
    holds = booking.hold_requests(t).join(
        t.booking_request.select("request_id", "requested_at"), "request_id")
    got = {r.request_id: r.accepted for r in S.hold_outcomes(holds, t.seat_reservation).collect()}
    # 1 holds seat 7 until +30: 2 (at +5) and 3 (at +25) are refused, 4 (at +31) passes.
    # Seat 8 has a stored hold until +2: 5 (at +1) is refused, 6 (exactly +2) passes.
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: True}
    assert got == {k: v[0] for k, v in model_hold_outcomes(t).items()}


STREAM_ORDER = {"booking_request": "received_at", "ticket": "ticket_created_at",
                "search_request": "requested_at"}
STATIC_TABLES = ["seat_reservation", "seat", "account", "travel", "travel_route", "station"]


def _write_parts(spark, source, target, parts, which):
    """Append the streamed tables to ``target`` as one file per part, split in
    arrival (or creation) order; ``which`` picks the parts to write now."""
    for name, order in STREAM_ORDER.items():
        df = RailTables.load(spark, source).table(name)
        ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, df.columns[0])))
        for part in which:
            (ranked.filter(F.col("_part") == part).drop("_part").coalesce(1)
             .write.mode("append").parquet(f"{target}/{name}.parquet"))


def test_streams_survive_a_restart_between_many_batches(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="railspark-split-")
    for name in STATIC_TABLES:
        RailTables.load(spark, odd_dir).table(name).write.parquet(f"{target}/{name}.parquet")
    work = {name: tempfile.mkdtemp(prefix=f"railspark-{name}-")
            for name in ["dedup", "volume", "demand", "monthly", "holds", "buys"]}

    def run_all():
        return {
            "dedup": S.run_booking_dedup(spark, target, work["dedup"], 1),
            "volume": S.run_request_volume(spark, target, work["volume"], 1),
            "demand": S.run_search_demand(spark, target, work["demand"], 1),
            "monthly": S.run_monthly_sales(spark, target, work["monthly"], 1),
            "holds": S.run_hold_outcomes(spark, target, work["holds"], 1),
            "buys": S.run_purchase_stream(spark, target, work["buys"], 1),
        }

    _write_parts(spark, odd_dir, target, 4, [1, 2])
    run_all()
    _write_parts(spark, odd_dir, target, 4, [3, 4])
    got = run_all()

    t = RailTables.load(spark, odd_dir)
    assert _rows(got["dedup"]) == _rows(t.booking_request.distinct())
    assert _rows(got["monthly"]) == _rows(reports.monthly_sales(t))
    log = t.booking_request.dropDuplicates(["request_id"])
    volume = (log.groupBy(F.window("requested_at", "10 minutes"), "request_kind", "channel")
              .count().select("window.start", "window.end", "request_kind", "channel", "count"))
    assert _rows(got["volume"]) == _rows(volume)
    frm, to = F.col("from_station"), F.col("to_station")
    demand = (t.search_request.filter(~is_blank(frm) & ~is_blank(to)
                                      & (F.lower(frm) != F.lower(to)))
              .groupBy(hour_start("requested_at"), name_key(frm), name_key(to)).count())
    assert _rows(got["demand"]) == _rows(demand)
    assert ({r.request_id: (r.accepted, r.expires_at) for r in got["holds"].collect()}
            == model_hold_outcomes(t))
    held = S.read_held_reservations(spark, work["holds"])
    accepted = got["holds"].filter("accepted").count()
    assert held.count() == t.seat_reservation.count() + accepted
    assert held.join(t.seat_reservation, "reservation_id", "left_anti").count() == accepted

    # Purchases run batch by batch in arrival order, so they are checked for
    # their invariants: one outcome per request, no reservation sold twice, no
    # negative balance, and debits equal to the balance each payer lost.
    buys = got["buys"]
    distinct_buys = booking.buy_requests(t).count()
    assert buys.count() == buys.select("request_id").distinct().count() == distinct_buys
    ok = buys.filter("error_code IS NULL")
    assert ok.count() == ok.select("reservation_id").distinct().count()
    assert ok.filter("balance_after < 0").count() == 0
    balances = {r.user_id: r.user_balance for r in t.account.collect()}
    for r in ok.groupBy("user_id").agg(F.sum("price").alias("spent"),
                                       F.min("balance_after").alias("low")).collect():
        assert r.low == balances[r.user_id] - r.spent


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streams_match_their_statements(spark, scale):
    from tests.oracle import assert_matches_sql

    root = data_dir(scale)

    def work():
        return tempfile.mkdtemp(prefix="railspark-sql-")

    assert_matches_sql(S.run_booking_dedup(spark, root, work()), root, S.BOOKING_DEDUP_SQL)
    assert_matches_sql(S.run_request_volume(spark, root, work()), root, S.REQUEST_VOLUME_SQL)
    assert_matches_sql(S.run_search_demand(spark, root, work()), root, S.SEARCH_DEMAND_SQL)
    monthly = [tuple(r) for r in S.run_monthly_sales(spark, root, work()).collect()]
    whole = [tuple(r) for r in reports.monthly_sales(RailTables.load(spark, root)).collect()]
    assert sorted(monthly) == sorted(whole)
    assert_matches_sql(S.run_hold_outcomes(spark, root, work()), root, S.HOLD_OUTCOMES_SQL)
