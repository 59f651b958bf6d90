"""Results do not depend on the session time zone: all stored times are wall-clock."""

import tempfile

import pytest
from pyspark.sql import functions as F

from railspark import RailTables
from railspark.plans import reports, search
from railspark.streaming import streams as S
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_time_arithmetic_ignores_the_session_zone(spark, far_zone):
    root = data_dir("odd")
    t = RailTables.load(spark, root)
    late = reports.travel_schedule(t).filter("scheduled_departure > travel_departure")
    minutes = F.timestamp_diff("MINUTE", "travel_departure", "scheduled_departure")
    assert late.count() > 0 and late.join(t.travel_route, ["travel_id", "travel_stop_number"]) \
        .filter(minutes != F.col("departure_offset_minutes")).count() == 0
    assert_matches_sql(search.connection_request_check(t), root,
                       search.CONNECTION_REQUEST_CHECK_SQL)


def test_stream_windows_ignore_the_session_zone(spark, far_zone):
    root = data_dir("sf0.001")
    got = S.run_request_volume(spark, root, tempfile.mkdtemp(prefix="railspark-zone-"))
    log = RailTables.load(spark, root).booking_request.dropDuplicates(["request_id"])
    minute = F.minute("requested_at")
    start = F.make_timestamp_ntz(F.year("requested_at"), F.month("requested_at"),
                                 F.dayofmonth("requested_at"), F.hour("requested_at"),
                                 minute - minute % 10, F.lit(0))
    want = log.groupBy(start.alias("s"), "request_kind", "channel").count()
    got_rows = sorted((r.window_start, r.request_kind, r.channel, r.requests)
                      for r in got.collect())
    want_rows = sorted(tuple(r) for r in want.collect())
    assert got_rows == want_rows
