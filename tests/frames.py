"""Build small ticketing tables by hand for rule tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from railspark import RailTables
from railspark.sources.schemas import TABLES

T0 = dt.datetime(2024, 7, 1, 0, 0, 0)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table``'s schema; missing columns are NULL."""
    schema = TABLES[table]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows) -> RailTables:
    frames = {name: frame(spark, name, r) for name, r in rows.items()}
    return RailTables.from_frames(spark, **frames)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def route(travel_id: int, stops: list[int], prices=None) -> list[dict]:
    prices = prices or [10 * (n - 1) for n in stops]
    return [{"travel_id": travel_id, "travel_stop_number": n, "travel_station_stop_id": 100 + n,
             "travel_distance": 10 * n, "travel_price": money(p)} for n, p in zip(stops, prices)]
