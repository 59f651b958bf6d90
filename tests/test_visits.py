"""Booking sessions from a stream equal those of the whole table, whatever the order of arrival."""

import datetime as dt

import pytest

from railspark.streaming.visits import BOOKING_SESSIONS_SQL, run_booking_sessions
from tests.conftest import data_dir
from tests.frames import T0, frame
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_match_sql(spark, scale, tmp_path):
    root = data_dir(scale)
    assert assert_matches_sql(run_booking_sessions(spark, root, str(tmp_path)), root, BOOKING_SESSIONS_SQL) > 0


def test_a_late_request_joins_two_sessions_after_a_restart(spark, tmp_path):
    root, work = f"{tmp_path}/data", f"{tmp_path}/work"

    def arrive(*requests):
        rows = [{"request_id": i, "client_agent": client, "requested_at": T0 + dt.timedelta(minutes=m), "received_at": T0,
                 "request_kind": kind, "channel": "web"} for i, client, m, kind in requests]
        frame(spark, "booking_request", rows).coalesce(1).write.mode("append").parquet(f"{root}/booking_request.parquet")
        return sorted(((r.session_start - T0).seconds // 60, (r.session_end - T0).seconds // 60, r.requests,
                       r.hold_requests, r.buy_requests)
                      for r in run_booking_sessions(spark, root, work).filter("client_agent = 'a'").collect())

    assert arrive((1, "a", 0, "HOLD"), (2, "a", 20, "BUY"), (3, "b", 9, "HOLD")) == [(0, 0, 1, 1, 0), (20, 20, 1, 0, 1)]
    assert arrive((4, "a", 10, "STATUS"), (1, "a", 0, "HOLD"), (5, "a", 31, "HOLD")) == [(0, 20, 3, 1, 1), (31, 31, 1, 1, 0)]
