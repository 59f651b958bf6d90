"""Journeys with changes against a search that tries every train in turn."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from railspark import RailTables
from railspark.plans.journeys import journey_search_batch
from railspark.plans.search import travels_on_days
from tests.conftest import data_dir
from tests.frames import tables

DAY = dt.datetime(2024, 7, 2)


def run(travel_id, stops, start=0, duration=None, day=DAY):
    """A travel and its route; a stop is (station, arrival, departure) in minutes."""
    return ({"travel_id": travel_id, "travel_departure": day + dt.timedelta(minutes=start), "travel_train": "T",
             "travel_duration_minutes": duration},
            [{"travel_id": travel_id, "travel_stop_number": n, "travel_station_stop_id": station,
              "travel_distance": 0, "arrival_offset_minutes": arrival, "departure_offset_minutes": departure}
             for n, (station, arrival, departure) in enumerate(stops, 1)])


def asked(spark, runs, requests, names="ABCDEF"):
    """Answers as (minutes after midnight, trains, travel ids) by request."""
    t = tables(spark, travel=[r[0] for r in runs], travel_route=[s for r in runs for s in r[1]],
               station=[{"station_id": i, "station_name": name} for i, name in enumerate(names, 1)],
               search_request=[{"request_seq": i, "from_station": a, "to_station": b, "travel_date": DAY.date(),
                                "requested_at": DAY} for i, (a, b) in enumerate(requests)])
    return [r.arrival_datetime and ((r.arrival_datetime - DAY).total_seconds() / 60, r.trains, r.travel_ids)
            for r in journey_search_batch(t).orderBy("request_seq").collect()]


def test_changes_waits_and_ties(spark):
    runs = [run(1, [(1, None, 0), (2, 30, 35), (3, 90, None)]),
            run(2, [(2, None, 0), (3, 20, None)], start=30),          # caught in B without a wait
            run(3, [(2, None, 0), (4, 5, None)], start=29),           # missed by a minute
            run(4, [(1, None, 0), (3, 50, None)]),                    # direct, and as early as 1 and 2
            run(5, [(3, None, 0), (5, None, None)], start=60, duration=15),
            run(6, [(5, None, 0), (6, None, None)], start=80),        # no time of arrival
            run(7, [(1, None, 0), (4, 5, None)], day=DAY + dt.timedelta(1))]
    answers = asked(spark, runs, [("A", "C"), ("a", "b"), ("A", "D"), ("A", "E"), ("A", "F"), ("C", "A"), ("A", "nowhere")])
    assert answers == [(50, 1, [4]), (30, 1, [1]), None, (75, 2, [4, 5]), None, None, None]


def test_stations_that_share_a_name_are_not_one_place(spark):
    runs = [run(1, [(1, None, 0), (2, 10, None)]), run(2, [(3, None, 0), (4, 10, None)], start=20),
            run(3, [(1, None, 0), (3, 15, None)])]
    assert asked(spark, runs, [("A", "b"), ("A", "D"), ("B", "D")], ["A", "B", "b", "D"]) \
        == [(10, 1, [1]), (30, 2, [3, 2]), (30, 1, [2])]


def by_trying(t):
    """Relax all trains again and again until nothing arrives earlier."""
    days, stations = defaultdict(lambda: defaultdict(list)), defaultdict(set)
    travels = {r.travel_id: r for r in t.travel.collect()}
    for r in t.travel_route.collect():
        if r.travel_id in travels:
            days[travels[r.travel_id].travel_departure.date()][r.travel_id].append(r)
    for r in t.station.collect():
        stations[r.station_name.lower()].add(r.station_id)

    def after(travel, minutes):
        return None if minutes is None else travel.travel_departure + dt.timedelta(minutes=minutes)

    found = {}
    for day, origin in {(r.travel_date, (r.from_station or "").lower()) for r in t.search_request.collect()}:
        best = {station: (dt.datetime.min, 0) for station in stations[origin]}
        trains = 0
        while any(n == trains for _, n in best.values()):
            before, trains = dict(best), trains + 1
            for travel_id, stops in days[day].items():
                travel = travels[travel_id]
                for a in stops:
                    at, leaves = before.get(a.travel_station_stop_id), after(travel, a.departure_offset_minutes)
                    if at is None or (at[1] and (leaves is None or leaves < at[0])):
                        continue
                    for b in stops:
                        arrives = after(travel, b.arrival_offset_minutes) or after(travel, travel.travel_duration_minutes)
                        if b.travel_stop_number > a.travel_stop_number and arrives is not None \
                                and arrives < best.get(b.travel_station_stop_id, (dt.datetime.max, 0))[0]:
                            best[b.travel_station_stop_id] = arrives, trains
        found[day, origin] = best
    return found, stations


def check(t):
    found, stations = by_trying(t)
    requests = {r.request_seq: r for r in t.search_request.collect()}
    answered = journey_search_batch(t).collect()
    for r in answered:
        request = requests[r.request_seq]
        best = found[request.travel_date, request.from_station.lower()]
        expected = min((best[s] for s in stations[request.to_station.lower()] if s in best), default=(None, None))
        assert (r.arrival_datetime, r.trains) == expected
        assert r.trains is None or len(r.travel_ids) == r.trains
    return [r.trains for r in answered]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_requests_match_trying_all_trains(spark, scale):
    assert check(RailTables.load(spark, data_dir(scale)))


def test_dense_timetable_matches_trying_all_trains(spark):
    draw = random.Random(4)
    runs = []
    for travel_id in range(60):
        times = sorted(draw.sample(range(1, 120), 4))
        runs.append(run(travel_id, [(s, draw.choice([m, m, m, None]), draw.choice([m, m + 3, None])) for s, m in
                                    zip(draw.sample(range(1, 13), 4), times)],
                        start=draw.randint(0, 900), duration=draw.choice([None, 130])))
    names = [chr(96 + i) for i in range(1, 13)]
    t = tables(spark, travel=[r[0] for r in runs], travel_route=[s for r in runs for s in r[1]],
               station=[{"station_id": i, "station_name": n} for i, n in enumerate(names, 1)],
               search_request=[{"request_seq": 100 * i + j, "from_station": a, "to_station": b,
                                "travel_date": DAY.date(), "requested_at": DAY}
                               for i, a in enumerate(names) for j, b in enumerate(names) if a != b])
    trains = check(t)
    assert max(n or 0 for n in trains) >= 3


def test_days_are_read_by_range(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    plan = travels_on_days(t, t.search_request)._jdf.queryExecution().toString()
    pushed = plan.partition("PushedFilters: ")[2]
    assert pushed.startswith("[IsNotNull(travel_departure), GreaterThanOrEqual(travel_departure,")
    assert "LessThan(" in pushed
    assert travels_on_days(t, t.search_request.filter("request_seq is null")).count() == 0
