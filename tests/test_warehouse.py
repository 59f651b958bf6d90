"""Publishing: versions appear whole or not at all, and are found by name."""

import pytest

from railspark import RailTables, jobs
from railspark.plans import maintenance, reports
from railspark.sources import warehouse as W
from tests.frames import T0, money, tables


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def stop_before(monkeypatch, table):
    """Let writing fail when it comes to ``table``, as if the run had been stopped there."""
    write = W.write_table

    def stopping(df, root, name, *args, **kwargs):
        if name == table:
            raise KeyboardInterrupt
        return write(df, root, name, *args, **kwargs)
    monkeypatch.setattr(W, "write_table", stopping)


def test_a_stopped_publish_is_repeated_whole(spark, tmp_path, monkeypatch):
    root, frames = f"{tmp_path}/batch", {"a": numbers(spark, 1, 2), "b": numbers(spark, 3)}
    with monkeypatch.context() as patched:
        stop_before(patched, "b")
        with pytest.raises(KeyboardInterrupt):
            W.publish_tables(spark, frames, root)
    with pytest.raises(FileNotFoundError):
        W.read_published(spark, root, "a")
    assert W.publish_tables(spark, frames, root)
    assert not W.publish_tables(spark, {"a": numbers(spark, 9)}, root)
    assert sorted(r.n for r in W.read_published(spark, root, "a").collect()) == [1, 2]
    assert [r.n for r in W.read_published(spark, root, "b").collect()] == [3]


def test_the_newest_version_with_a_table_counts(spark, tmp_path):
    for frames in ({"a": numbers(spark, 1), "b": numbers(spark, 1)}, {"a": numbers(spark, 2)}):
        W.publish_version(spark, frames, str(tmp_path))
    assert [W.read_published(spark, str(tmp_path), name).first().n for name in ("a", "b")] == [2, 1]
    assert W.published_version(spark, str(tmp_path))[0] == 2


def test_another_read_error_is_not_taken_for_nothing_published(spark, tmp_path):
    with pytest.raises(Exception, match="scheme"):
        W.published_version(spark, "nosuchscheme://x/y")


def sold(spark, n):
    return tables(
        spark, travel=[{"travel_id": 1, "travel_departure": T0, "travel_train": "T"}],
        ticket=[{"ticket_id": i, "travel_id": 1 + i % 2, "profile_id": 1, "ticket_price": money(1),
                 "start_stop_number": 1, "end_stop_number": 2, "ticket_created_at": T0, "ticket_status": "PAID"}
                for i in range(n)])


def totals(spark, root):
    return {r.report_name: (r.row_count, r.paid_tickets)
            for r in maintenance.report_snapshot_totals(spark, root).collect()}


def test_snapshots_stay_until_stored_again(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    maintenance.write_report_snapshots(sold(spark, 4), root)
    before = {"travel_revenue": (1, 2), "popular_connections": (0, 0), "monthly_sales": (1, 4)}
    assert totals(spark.newSession(), root) == before
    with monkeypatch.context() as patched:
        stop_before(patched, "monthly_sales")
        with pytest.raises(KeyboardInterrupt):
            maintenance.write_report_snapshots(sold(spark, 10), root)
    assert totals(spark, root) == before
    maintenance.write_report_snapshots(sold(spark, 10), root)
    assert totals(spark, root)["monthly_sales"] == (1, 10)


def test_snapshots_agree_with_their_reports(spark, small_dir, tmp_path):
    got = {r.report_name: (r.row_count, r.paid_tickets)
           for r in jobs.report_snapshot_lookup(spark, small_dir, f"{tmp_path}/reports").collect()}
    t = RailTables.load(spark, small_dir)
    for name, column in (("travel_revenue", "tickets_sold"), ("popular_connections", "tickets_sold"),
                         ("monthly_sales", "paid_tickets")):
        rows = getattr(reports, name)(t).collect()
        assert got[name] == (len(rows), sum(r[column] for r in rows))


def test_a_batch_run_again_debits_nobody_twice(spark, small_dir, tmp_path):
    target = f"{tmp_path}/batch"
    first = jobs.buy_tickets(spark, small_dir, target).collect()
    accounts = W.read_published(spark, target, "account").collect()
    assert sorted(jobs.buy_tickets(spark, small_dir, target).collect()) == sorted(first)
    assert sorted(W.read_published(spark, target, "account").collect(), key=str) == sorted(accounts, key=str)
    assert W.published_version(spark, target)[0] == 1
