"""Reports agree with independent DuckDB statements on the sample and odd tables."""

import pytest

from railspark import RailTables
from railspark.plans import reports as R
from tests.oracle import assert_matches_sql

CASES = [
    (R.open_reservations, R.OPEN_RESERVATIONS_SQL),
    (R.travel_list, R.TRAVEL_LIST_SQL),
    (R.user_accounts, R.USER_ACCOUNTS_SQL),
    (R.tickets_with_users, R.TICKETS_WITH_USERS_SQL),
    (R.route_stations, R.ROUTE_STATIONS_SQL),
    (R.purchase_history, R.PURCHASE_HISTORY_SQL),
    (R.sales_totals, R.SALES_TOTALS_SQL),
    (R.travel_sales, R.TRAVEL_SALES_SQL),
    (R.above_average_spenders, R.ABOVE_AVERAGE_SPENDERS_SQL),
    (R.station_popularity, R.STATION_POPULARITY_SQL),
    (R.profile_spending, R.PROFILE_SPENDING_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql(spark, report, sql, scale):
    from tests.conftest import data_dir

    root = data_dir(scale)
    assert_matches_sql(report(RailTables.load(spark, root)), root, sql)
