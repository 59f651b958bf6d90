"""Outcomes of holds from two streams equal those of the whole tables, in any order of arrival."""

import datetime as dt

import pytest

from railspark.streaming.conversions import HOLD_CONVERSION_SQL, lapse_events, run_hold_conversion
from tests.conftest import data_dir
from tests.frames import T0, frame
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcomes_match_sql(spark, scale, tmp_path):
    root = data_dir(scale)
    outcomes = run_hold_conversion(spark, root, str(tmp_path))
    assert assert_matches_sql(outcomes, root, HOLD_CONVERSION_SQL) > 0
    assert lapse_events(spark, str(tmp_path)).count() == outcomes.filter("outcome = 'LAPSED'").count() > 0


def test_holds_and_requests_wait_for_each_other_across_restarts(spark, tmp_path):
    root, work = f"{tmp_path}/data", f"{tmp_path}/work"

    def at(minute):
        return None if minute is None else T0 + dt.timedelta(minutes=minute)

    def arrive(holds, requests):
        for table, rows in (
                ("seat_reservation", [{"reservation_id": i, "seat_id": i, "status": "HELD", "created_at": at(0),
                                       "expires_at": at(end)} for i, end in holds]),
                ("booking_request", [{"request_id": i, "request_kind": kind, "reservation_id": hold, "requested_at": at(m)}
                                     for i, kind, hold, m in requests])):
            frame(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")
        outcomes = {r.reservation_id: (r.outcome, r.request_id) for r in run_hold_conversion(spark, root, work).collect()}
        events = lapse_events(spark, work)
        return outcomes, sorted(r.reservation_id for r in events.collect()) if events else []

    # A request for hold 3 comes before the hold; nothing has lapsed by minute 5.
    assert arrive([(1, 10), (2, None)], [(7, "BUY", 3, 5)]) == ({1: ("OPEN", None), 2: ("OPEN", None)}, [])
    # Requests at the expiry count, later ones don't; hold 1 lapses.
    outcomes, events = arrive([(3, 5), (4, 10)], [(8, "BUY", 1, 11), (9, "HOLD", 4, 5)])
    assert outcomes == {1: ("LAPSED", None), 2: ("OPEN", None), 3: ("BUY_REQUESTED", 7), 4: ("LAPSED", None)}
    assert events == [1, 4]
    # Late requests change outcomes, the earliest counts, and no event is repeated.
    outcomes, events = arrive([(5, 1)], [(6, "BUY", 4, 10), (5, "BUY", 4, 10), (4, "BUY", 2, 900), (7, "BUY", 3, 5)])
    assert outcomes == {1: ("LAPSED", None), 2: ("BUY_REQUESTED", 4), 3: ("BUY_REQUESTED", 7),
                        4: ("BUY_REQUESTED", 5), 5: ("LAPSED", None)}
    assert events == [1, 4, 5]
    assert run_hold_conversion(spark, root, work).count() == 5 and lapse_events(spark, work).count() == 3
