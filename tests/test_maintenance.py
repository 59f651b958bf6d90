"""Station loading, log ingestion, appends, reloads, snapshots and route edits."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from railspark import RailTables
from railspark.plans import maintenance as M
from railspark.sources import geojson
from railspark.sources.warehouse import read_published
from tests.conftest import data_dir
from tests.frames import T0, route, tables
from tests.oracle import assert_matches_sql

SQL_CASES = {
    "station_geojson_ingest": (M.station_geojson_ingest, M.STATION_GEOJSON_INGEST_SQL),
    "station_upsert": (M.station_upsert, M.STATION_UPSERT_SQL),
    "booking_log_ingest": (M.booking_log_ingest, M.BOOKING_LOG_INGEST_SQL),
    "ticket_batch_append": (lambda t: M.accepted_appends(M.ticket_batch_append(t)),
                            M.TICKET_BATCH_APPEND_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    build, sql = SQL_CASES[name]
    assert_matches_sql(build(RailTables.load(spark, root)), root, sql)


def test_geojson_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="railspark-geo-")
    features = [{"type": "Feature", "properties": {"name": n}, "geometry": None}
                for n in ["Łódź", "Łódź", "", " ", "\t"]]
    features += [{"type": "Feature", "properties": None, "geometry": None},
                 {"type": "Feature", "properties": {"name": None}, "geometry": None}]
    with open(os.path.join(folder, "a.geojson"), "w", encoding="utf-8") as out:
        json.dump({"type": "FeatureCollection", "features": features}, out, indent=2)
    read = geojson.read_feature_collections(spark, os.path.join(folder, "a.geojson"))
    assert read.count() == 7
    names = sorted(r.station_name for r in geojson.station_names(read).collect())
    assert names == ["\t", " ", "Łódź"]


def test_upsert_is_idempotent_and_keeps_ids(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    once = M.station_upsert(t).checkpoint()
    twice = M.station_upsert(t.replace(station=once))
    assert twice.count() == once.count()
    assert once.select("station_id").distinct().count() == once.count()
    kept = once.join(t.station, ["station_id", "station_name"], "left_semi").count()
    assert kept == t.station.count()


def test_ticket_append_ids_are_fresh(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    judged = M.ticket_batch_append(t, as_of=T0)
    accepted = M.accepted_appends(judged)
    assert accepted.count() == judged.filter("error_code IS NULL").count()
    clash = accepted.join(t.ticket, accepted.new_ticket_id == t.ticket.ticket_id, "left_semi")
    assert clash.count() == 0
    assert accepted.select("new_ticket_id").distinct().count() == accepted.count()


def test_truncate_and_publish(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    target = tempfile.mkdtemp(prefix="railspark-trunc-")
    out = {r.table_name: (r.rows_removed, r.row_count)
           for r in M.write_truncate_cascade(t, target).collect()}
    assert set(out) == set(M.CASCADE_TABLES)
    assert all(after == 0 for _, after in out.values())
    assert out["ticket"][0] == t.ticket.count()
    assert read_published(spark, target, "seat").schema == t.seat.schema
    assert_matches_sql(M.write_truncate_cascade(t, tempfile.mkdtemp()), small_dir,
                       M.RELOAD_TRUNCATE_CASCADE_SQL)


def test_report_snapshots_are_written(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    target = tempfile.mkdtemp(prefix="railspark-snap-")
    written = M.write_report_snapshots(t, target)
    rows = {r.snapshot: r.rows for r in written.collect()}
    assert rows["travel_revenue"] == t.travel.count()
    for name, count in rows.items():
        assert count > 0 and read_published(spark, target, name).count() == count


def test_booking_batch_publishes_once(spark, small_dir):
    t = RailTables.load(spark, small_dir)
    target = tempfile.mkdtemp(prefix="railspark-batch-")
    first = M.run_booking_batch(t, target, as_of=T0)
    distinct = t.booking_request.select("request_id").distinct().count()
    assert first.count() == distinct
    accounts = read_published(spark, target, "account")
    spent = (first.filter("request_kind = 'BUY' AND error_code IS NULL").count())
    new_tickets = read_published(spark, target, "ticket").count() - t.ticket.count()
    assert new_tickets == spent
    debit = (t.account.agg(F.sum("user_balance")).first()[0]
             - accounts.agg(F.sum("user_balance")).first()[0])
    issued = (read_published(spark, target, "ticket").join(t.ticket, "ticket_id", "left_anti")
              .agg(F.sum("ticket_price")).first()[0])
    assert debit == (issued or 0)
    assert not M.publish_tables(spark, {"account": accounts}, target)


def test_route_changes_apply(spark):
    t = tables(spark, travel_route=route(1, [1, 2, 3]) + route(2, [1, 2]),
               route_change=[
                   {"change_id": 1, "travel_id": 1, "change_kind": "INSERT",
                    "new_stop_number": 4, "travel_station_stop_id": 555},
                   {"change_id": 2, "travel_id": 2, "change_kind": "DELETE",
                    "old_stop_number": 2},
                   {"change_id": 3, "travel_id": 2, "change_kind": "DELETE",
                    "old_stop_number": 1}])
    target = tempfile.mkdtemp(prefix="railspark-route-")
    outcomes = {r.change_id: r.error_code for r in M.write_route_changes(t, target).collect()}
    assert outcomes == {1: None, 2: None, 3: None}
    stops = sorted((r.travel_id, r.travel_stop_number)
                   for r in read_published(spark, target, "travel_route").collect())
    assert stops == [(1, 1), (1, 2), (1, 3), (1, 4)]


def _edited(spark, stops, changes):
    rows = [{"change_id": i, "travel_id": 1, "change_kind": kind, "old_stop_number": old,
             "new_stop_number": new, "travel_station_stop_id": None if kind == "DELETE" else 900 + i}
            for i, (kind, old, new) in enumerate(changes)]
    t = tables(spark, travel_route=route(1, stops), route_change=rows)
    outcomes, edited = M.apply_route_changes(t)
    return ([r.error_code for r in outcomes.orderBy("change_id").collect()],
            sorted(r.travel_stop_number for r in edited.collect()))


def test_an_insert_follows_the_route_that_a_delete_left(spark):
    codes, stops = _edited(spark, [1, 2, 3, 4, 5], [("INSERT", None, 6), ("DELETE", 5, None)])
    assert codes[0] is not None and codes[1] is None
    assert stops == [1, 2, 3, 4]


def test_a_deleted_stop_cannot_be_updated(spark):
    codes, stops = _edited(spark, [1, 2, 3], [("UPDATE", 3, 3), ("DELETE", 3, None)])
    assert codes[0] is not None and codes[1] is None
    assert stops == [1, 2]


def test_geojson_lines_reader(spark):
    folder = tempfile.mkdtemp(prefix="railspark-geolines-")
    rows = [{"type": "Feature", "properties": {"name": "A"}, "geometry": None},
            {"type": "Feature", "properties": None, "geometry": None},
            {"type": "Feature", "properties": {"name": "A"}, "geometry": None}]
    with open(os.path.join(folder, "a.jsonl"), "w", encoding="utf-8") as out:
        out.write("\n".join(json.dumps(r) for r in rows))
    read = geojson.read_feature_lines(spark, os.path.join(folder, "a.jsonl"))
    assert read.count() == 3
    assert [r.station_name for r in geojson.station_names(read).collect()] == ["A"]
