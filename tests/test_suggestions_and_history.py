"""Name suggestions, seat history and the link audit against plainer ways to find them."""

import datetime as dt
import random

import pytest

from railspark import RailTables
from railspark.plans.history import SEAT_STATE_AT_REQUEST_SQL, seat_state_at_request
from railspark.plans.quality import LINK_INTEGRITY_AUDIT_SQL, link_integrity_audit, orphaned_rows
from railspark.plans.suggestions import station_name_suggestions
from tests.conftest import data_dir
from tests.frames import T0, tables
from tests.oracle import assert_matches_sql


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def check_suggestions(t, most):
    def key(name):
        return (name or "").strip(" ").lower()

    stations = [(r.station_id, r.station_name) for r in t.station.collect()]
    typed = [key(r.typed_name) for r in t.station_lookup.collect()]
    expected = [(k, i, name, edits(k, key(name)), typed.count(k))
                for k in set(typed) - {""} - {key(name) for _, name in stations}
                for i, name in stations if edits(k, key(name)) <= most]
    got = [tuple(r) for r in station_name_suggestions(t, most).collect()]
    assert sorted(got) == sorted(expected)
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggestions_match_comparing_all_names(spark, scale):
    assert check_suggestions(RailTables.load(spark, data_dir(scale)), 2)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_short_and_long_names(spark, most):
    draw = random.Random(most)
    names = ["", " ", "a", "ab", "Ł", "łó", "abcabc", "x" * 3000] + ["".join(draw.choices("abł ", k=draw.randint(1, 9))) for _ in range(60)]
    typed = [None, "", "  ", "\t", "b", " AB ", "ŁÓD", "x" * 2999 + "y", "𝄞a", "a" * 500] \
        + ["".join(draw.choices("ABł ", k=draw.randint(1, 9))) for _ in range(80)]
    t = tables(spark, station=[{"station_id": i, "station_name": n} for i, n in enumerate(names)],
               station_lookup=[{"lookup_id": i, "typed_name": n, "typed_at": T0} for i, n in enumerate(typed)])
    assert check_suggestions(t, most) or most == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_seat_state_and_links_match_sql(spark, scale):
    t = RailTables.load(spark, data_dir(scale))
    assert assert_matches_sql(seat_state_at_request(t), data_dir(scale), SEAT_STATE_AT_REQUEST_SQL) > 0
    assert assert_matches_sql(link_integrity_audit(t), data_dir(scale), LINK_INTEGRITY_AUDIT_SQL) == 10
    counted = {r.link: r.orphan_count for r in link_integrity_audit(t).collect() if r.orphan_count}
    assert {r.link: r["count"] for r in orphaned_rows(t).groupBy("link").count().collect()} == counted


def test_seat_state_over_days_and_ties(spark):
    day = dt.timedelta(1)
    made = [(1, 5, T0), (2, 5, T0), (3, 5, T0 + day), (4, 5, T0 + 3 * day + dt.timedelta(seconds=1)), (5, 6, T0)]
    asked = [(1, 5, T0 - day), (2, 5, T0), (3, 5, T0 + day / 2), (4, 5, T0 + 3 * day), (5, 5, T0 + 9 * day),
             (6, None, T0 + day), (7, 7, T0 + day), (7, 7, T0 + day)]
    t = tables(spark, seat_reservation=[{"reservation_id": i, "seat_id": s, "created_at": at, "status": "HELD"}
                                        for i, s, at in made],
               booking_request=[{"request_id": i, "seat_id": s, "requested_at": at, "request_kind": "HOLD"}
                                for i, s, at in asked])
    got = {r.request_id: r.reservation_id for r in seat_state_at_request(t).collect()}
    assert got == {1: None, 2: 2, 3: 2, 4: 3, 5: 4, 6: None, 7: None}
