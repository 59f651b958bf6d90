"""Sales forecasts use only what is known, and come closer to final sales than sales so far."""

import datetime as dt

from pyspark.sql import functions as F

from railspark import RailTables
from railspark.plans.forecast import travel_sales_forecast
from tests.conftest import data_dir
from tests.frames import T0, tables


def test_forecast_halves_the_error_and_ignores_later_sales(spark):
    t = RailTables.load(spark, data_dir("sf0.1"))
    forecasts = travel_sales_forecast(t).collect()
    assert len(forecasts) >= 100
    final = {r.travel_id: r["count"] for r in t.ticket.filter("ticket_status = 'PAID'").groupBy("travel_id").count().collect()}
    error = sum(abs(r.forecast_tickets - final[r.travel_id]) for r in forecasts)
    assert error <= 0.5 * sum(final[r.travel_id] - r.sold_so_far for r in forecasts)
    assert all(r.forecast_tickets >= r.sold_so_far > 0 for r in forecasts)
    known = t.replace(ticket=t.ticket.filter(F.col("ticket_created_at") < F.lit(str(T0)).cast("timestamp_ntz")))
    assert sorted(travel_sales_forecast(known).collect()) == sorted(forecasts)


def test_forecast_without_past_departures(spark):
    travel = [{"travel_id": 1, "travel_departure": T0 + dt.timedelta(days=3)}]
    ticket = [{"ticket_id": i, "travel_id": 1, "ticket_status": status, "ticket_created_at": T0 + dt.timedelta(hours=h)}
              for i, status, h in ((1, "PAID", -1), (2, "REFUNDED", -1), (3, "PAID", 0))]
    assert [tuple(r) for r in travel_sales_forecast(tables(spark, travel=travel, ticket=ticket)).collect()] == [(1, 1, 1.0)]
    assert travel_sales_forecast(tables(spark, travel=travel)).count() == 0
