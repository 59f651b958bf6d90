"""Sales reports agree with DuckDB statements, and their parts add up."""

import pytest

from railspark import RailTables
from railspark.plans import sales as S
from tests.conftest import data_dir
from tests.frames import T0, money, tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("report,sql", [(S.sales_curve_by_train, S.SALES_CURVE_BY_TRAIN_SQL),
                                        (S.sales_subtotals, S.SALES_SUBTOTALS_SQL)],
                         ids=["sales_curve_by_train", "sales_subtotals"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, report, sql, scale):
    assert assert_matches_sql(report(RailTables.load(spark, data_dir(scale))), data_dir(scale), sql) > 0


def test_unknown_values_are_told_from_subtotals(spark):
    sold = {"travel_id": 9, "profile_id": 1, "start_stop_number": 1, "ticket_created_at": T0}
    t = tables(spark, ticket=[sold | {"ticket_id": i, "ticket_price": money(i), "ticket_status": status}
                              for i, status in ((1, "PAID"), (2, "PAID"), (4, "REFUNDED"))])
    rows = S.sales_subtotals(t).collect()
    assert len({(r.by_month, r.by_train, r.by_station) for r in rows}) == len(rows) == 8
    assert {(r.tickets, r.revenue, r.travel_train, r.from_station) for r in rows} == {(2, money(3), None, None)}
    assert S.sales_curve_by_train(t).count() == 0


def test_no_sales(spark):
    assert S.sales_subtotals(tables(spark)).count() == S.sales_curve_by_train(tables(spark)).count() == 0
