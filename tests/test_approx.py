"""Approximate reports stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from railspark import RailTables
from railspark.functions import month_start
from railspark.plans import approx as A
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_passengers_within_five_percent(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    exact = {r[0]: (r[1], r[2]) for r in t.ticket.groupBy(month_start("ticket_created_at"))
             .agg(F.count(F.lit(1)), F.count_distinct("profile_id")).collect()}
    got = {r.sale_month: (r.tickets, r.unique_passengers_estimate)
           for r in A.approx_unique_passengers_monthly(t).collect()}
    assert set(got) == set(exact)
    for month, (tickets, estimate) in got.items():
        assert tickets == exact[month][0]
        assert estimate >= 1
        assert abs(estimate - exact[month][1]) <= 0.05 * exact[month][1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fare_quantiles_meet_the_rank_rule(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    paid = (t.ticket.filter("ticket_status = 'PAID'")
            .join(t.travel.select("travel_id", "travel_train"), "travel_id"))
    prices = {}
    for r in paid.select("travel_train", "ticket_price").collect():
        prices.setdefault(r.travel_train, []).append(float(r.ticket_price))
    got = A.approx_fare_quantiles(t).collect()
    assert len(got) == len(prices)

    def ok(values, v, q):
        # Tie-aware rank rule: the value's rank interval [share below, share at or
        # below] must come within 0.01 of q.  With tied prices the plain share can
        # jump past q, so no value would meet a point test.
        if v not in values:
            return False
        below = sum(1 for x in values if x < v) / len(values)
        upto = sum(1 for x in values if x <= v) / len(values)
        return below <= q + 0.01 and upto >= q - 0.01

    for r in got:
        values = prices[r.travel_train]
        assert r.paid_tickets == len(values)
        assert ok(values, r.price_p50, 0.5) and ok(values, r.price_p90, 0.9)


def test_top_connections_are_the_heaviest_pairs(spark):
    t = RailTables.load(spark, data_dir("sf0.01"))
    r1, r2 = t.travel_route.alias("a"), t.travel_route.alias("b")
    exact = (t.ticket.filter("ticket_status = 'PAID'").alias("k")
             .join(r1, (F.col("a.travel_id") == F.col("k.travel_id"))
                   & (F.col("a.travel_stop_number") == F.col("k.start_stop_number")))
             .join(r2, (F.col("b.travel_id") == F.col("k.travel_id"))
                   & (F.col("b.travel_stop_number") == F.col("k.end_stop_number")))
             .groupBy("a.travel_station_stop_id", "b.travel_station_stop_id").count())
    counts = {(r[0], r[1]): r[2] for r in exact.collect()}
    got = A.approx_top_connections(t).collect()
    assert len(got) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[len(got) - 1]
    listed = {(r.from_station_id, r.to_station_id) for r in got}
    for r in got:
        true = counts[(r.from_station_id, r.to_station_id)]
        assert abs(r.tickets_estimate - true) <= 0.01 * true
        assert true >= 0.98 * twentieth
    for pair, n in counts.items():
        if n > 1.02 * twentieth:
            assert pair in listed
