"""Table maintenance: station loading, log ingestion, ticket appends, reloads,
report snapshots, route edits and the end-to-end booking batch.

Functions named after a query return the query's result as a DataFrame; the
``write_*``/``run_*`` functions also write their tables below a target folder
that the caller names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators.ids import dense_index, ids_after, max_id
from railspark.plans import booking, reports
from railspark.plans.validation import (
    TICKET_ERROR_CASE_SQL, VALIDATE_ROUTE_DELETES_SQL, VALIDATE_ROUTE_INSERTS_SQL,
    VALIDATE_ROUTE_UPDATES_SQL, status_requests, ticket_errors, validate_route_deletes,
    validate_route_inserts, validate_route_updates,
)
from railspark.session import cut_lineage
from railspark.sources import booking_log, geojson
from railspark.sources.schemas import TABLES
from railspark.sources.tables import RailTables, table_path
from railspark.sources.warehouse import publish_tables, publish_version, read_published

# ------------------------------------------------------------------ stations

def station_geojson_ingest(t: RailTables, features: DataFrame | None = None) -> DataFrame:
    """Distinct usable station names of the feed (``station_feature`` by default)."""
    return geojson.station_names(t.station_feature if features is None else features)


STATION_GEOJSON_INGEST_SQL = """
SELECT DISTINCT properties.name AS station_name FROM station_feature
WHERE properties IS NOT NULL AND properties.name IS NOT NULL AND properties.name <> ''
"""


def station_upsert(t: RailTables, names: DataFrame | None = None) -> DataFrame:
    """The station table plus every feed name it lacks (exact comparison).

    New stations get ids above the largest stored id, numbered in name order;
    existing rows are kept unchanged, so a rerun on the output adds nothing.
    """
    names = station_geojson_ingest(t) if names is None else names
    fresh = names.join(t.station.select("station_name"), "station_name", "left_anti")
    numbered = dense_index(fresh, ["station_name"], start=max_id(t.station, "station_id") + 1,
                           out_col="station_id")
    added = numbered.select("station_id", "station_name",
                            F.lit(None).cast("string").alias("station_city"))
    return t.station.select("station_id", "station_name", "station_city").unionByName(added)


STATION_UPSERT_SQL = """
WITH names AS (
  SELECT DISTINCT properties.name AS station_name FROM station_feature
  WHERE properties IS NOT NULL AND properties.name IS NOT NULL AND properties.name <> ''),
fresh AS (SELECT station_name FROM names WHERE station_name NOT IN
          (SELECT station_name FROM station WHERE station_name IS NOT NULL))
SELECT station_id, station_name, station_city FROM station
UNION ALL
SELECT (SELECT coalesce(max(station_id), 0) FROM station)
       + row_number() OVER (ORDER BY station_name COLLATE C) AS station_id,
       station_name, CAST(NULL AS VARCHAR) AS station_city
FROM fresh
"""


def write_station_upsert(t: RailTables, target_root: str) -> DataFrame:
    """Write the upserted station table below ``target_root`` and read it back."""
    publish_tables(t.spark, {"station": station_upsert(t)}, target_root)
    return read_published(t.spark, target_root, "station")


# -------------------------------------------------------------- booking log

def booking_log_ingest(t: RailTables) -> DataFrame:
    """One row per request id with its earliest arrival and a ``malformed`` flag."""
    return (booking_log.ingest(t.booking_request)
            .select("request_id", "request_kind", "requested_at", "received_at", "malformed"))


BOOKING_LOG_INGEST_SQL = """
SELECT request_id, request_kind, requested_at, min(received_at) AS received_at,
       bool_or(request_kind IS NULL OR request_kind NOT IN ('HOLD', 'BUY', 'STATUS')
         OR (request_kind = 'HOLD' AND (seat_id IS NULL OR profile_id IS NULL
             OR start_stop_number IS NULL OR end_stop_number IS NULL))
         OR (request_kind = 'BUY' AND (reservation_id IS NULL OR user_id IS NULL))
         OR (request_kind = 'STATUS' AND (reservation_id IS NULL OR new_status IS NULL)))
         AS malformed
FROM booking_request
GROUP BY request_id, request_kind, requested_at
"""


def write_booking_log(t: RailTables, target_root: str) -> DataFrame:
    """Write well-formed requests to ``booking_clean`` and the rest to
    ``booking_quarantine``; returns the ingest result."""
    ingested = cut_lineage(booking_log.ingest(t.booking_request))
    publish_tables(t.spark, {
        "booking_clean": ingested.filter(~F.col("malformed")).drop("malformed"),
        "booking_quarantine": ingested.filter(F.col("malformed")).drop("malformed"),
    }, target_root)
    return ingested.select("request_id", "request_kind", "requested_at", "received_at",
                           "malformed")


# ------------------------------------------------------------ ticket append

TICKET_APPEND_COLUMNS = ["source_ticket_id", "new_ticket_id", "travel_id", "profile_id",
                         "seat_id", "ticket_price", "departure_date", "start_stop_number",
                         "end_stop_number", "ticket_created_at", "ticket_status"]


def ticket_batch_append(t: RailTables, batch: DataFrame | None = None, as_of=None,
                        target: DataFrame | None = None) -> DataFrame:
    """Accepted rows of an incoming ticket batch with fresh ids for ``target``.

    Ids continue above the target's largest ticket id, in source-id order.
    Returns every batch row with ``error_code``; accepted rows have
    ``new_ticket_id``.
    """
    batch = t.ticket if batch is None else batch
    target = t.ticket if target is None else target
    judged = ticket_errors(batch, t, as_of)
    return judged.select(
        F.col("ticket_id").alias("source_ticket_id"),
        F.when(F.col("error_code").isNull(), ids_after(target, "ticket_id", batch, "ticket_id"))
        .alias("new_ticket_id"),
        *TICKET_APPEND_COLUMNS[2:], "error_code")


TICKET_BATCH_APPEND_SQL = f"""
WITH judged AS (
  SELECT tk.*, {TICKET_ERROR_CASE_SQL} AS error_code
  FROM ticket tk
  LEFT JOIN travel tv ON tv.travel_id = tk.travel_id
  LEFT JOIN seat se ON se.seat_id = tk.seat_id)
SELECT ticket_id AS source_ticket_id,
       (SELECT coalesce(max(ticket_id), 0) FROM ticket) + ticket_id
         - (SELECT min(ticket_id) FROM ticket) + 1 AS new_ticket_id,
       travel_id, profile_id, seat_id, ticket_price, departure_date, start_stop_number,
       end_stop_number, ticket_created_at, ticket_status
FROM judged WHERE error_code IS NULL
"""


def accepted_appends(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("error_code").isNull()).select(*TICKET_APPEND_COLUMNS)


def write_ticket_append(t: RailTables, target_root: str, as_of=None) -> DataFrame:
    """Validate the batch, quarantine rejects and publish the appended ticket table."""
    judged = cut_lineage(ticket_batch_append(t, as_of=as_of))
    accepted = accepted_appends(judged)
    new_rows = accepted.select(F.col("new_ticket_id").alias("ticket_id"),
                               *TICKET_APPEND_COLUMNS[2:])
    publish_tables(t.spark, {
        "ticket": t.ticket.unionByName(new_rows),
        "ticket_quarantine": judged.filter(F.col("error_code").isNotNull()),
    }, target_root)
    return accepted


# -------------------------------------------------------------- truncation

CASCADE_TABLES = ["travel", "travel_route", "seat", "ticket", "seat_reservation"]


def write_truncate_cascade(t: RailTables, target_root: str) -> DataFrame:
    """Empty travel, route and seat with the tickets and reservations that hang on
    them; station, account and profiles are not touched.  Returns per table the
    rows removed and the rows left (read back from what was written)."""
    spark = t.spark
    before = None
    for name in CASCADE_TABLES:
        counted = t.table(name).agg(F.count(F.lit(1)).alias("rows_removed")).select(
            F.lit(name).alias("table_name"), "rows_removed")
        before = counted if before is None else before.unionByName(counted)
    before = cut_lineage(before)
    publish_tables(spark, {name: spark.createDataFrame([], TABLES[name]) for name in CASCADE_TABLES},
                   target_root)
    after = None
    for name in CASCADE_TABLES:
        counted = read_published(spark, target_root, name).agg(
            F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                         "row_count")
        after = counted if after is None else after.unionByName(counted)
    return before.join(after, "table_name").select("table_name", "rows_removed", "row_count")


RELOAD_TRUNCATE_CASCADE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_removed, CAST(0 AS BIGINT) AS row_count "
    f"FROM {name}" for name in CASCADE_TABLES)


# ------------------------------------------------------- report snapshots

SNAPSHOT_LAYOUT = {
    "travel_revenue": ["travel_departure"],
    "popular_connections": ["from_station", "from_city"],
    "monthly_sales": ["sale_month"],
}


def write_report_snapshots(t: RailTables, target_root: str) -> DataFrame:
    """Store the revenue, connection and monthly reports as the next version below
    ``target_root``, where ``read_published`` finds them by name.

    Each is range-partitioned and sorted on its lookup key, so Parquet min/max statistics
    skip files and row groups for lookups by departure, origin station or month."""
    builders = {"travel_revenue": reports.travel_revenue,
                "popular_connections": reports.popular_connections,
                "monthly_sales": reports.monthly_sales}
    frames = {name: build(t).repartitionByRange(*SNAPSHOT_LAYOUT[name])
              .sortWithinPartitions(*SNAPSHOT_LAYOUT[name]) for name, build in builders.items()}
    folder = publish_version(t.spark, frames, target_root)
    written = None
    for name in frames:
        counted = t.spark.read.parquet(table_path(folder, name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("snapshot"), F.lit(", ".join(SNAPSHOT_LAYOUT[name])).alias("layout"), "rows")
        written = counted if written is None else written.unionByName(counted)
    return written


def report_snapshot_totals(spark: SparkSession, target_root: str) -> DataFrame:
    """Rows and paid tickets of each stored report, read from the snapshots alone."""
    totals = None
    for name in SNAPSHOT_LAYOUT:
        tickets = "paid_tickets" if name == "monthly_sales" else "tickets_sold"
        total = read_published(spark, target_root, name).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(tickets), F.lit(0)).cast("long").alias("paid_tickets")) \
            .select(F.lit(name).alias("report_name"), "row_count", "paid_tickets")
        totals = total if totals is None else totals.unionByName(total)
    return totals


# --------------------------------------------------------------- route edits

def _judged(changes: DataFrame, kind: str) -> DataFrame:
    return changes.select("change_id", "travel_id", F.lit(kind).alias("change_kind"),
                          *[F.col(c) if c in changes.columns else F.lit(None).cast("int").alias(c)
                            for c in ("old_stop_number", "new_stop_number")], "error_code")


def _refuse(judged: DataFrame, keys: DataFrame, on: list[str], code: str) -> DataFrame:
    """Accepted changes that have a row in ``keys`` get the error ``code``."""
    marked = keys.select(*on).distinct().withColumn("_refused", F.lit(True))
    error = F.when(F.col("error_code").isNull() & F.col("_refused"), F.lit(code)) \
        .otherwise(F.col("error_code"))
    return (judged.join(marked, on, "left").withColumn("error_code", error)
            .select("change_id", "travel_id", "change_kind", "old_stop_number", "new_stop_number",
                    "error_code"))


def _without_clashes(judged: DataFrame, apply) -> DataFrame:
    """Refuse the changes of travels that they would leave with two stops of one number."""
    judged = cut_lineage(judged)
    clashes = (apply(judged.filter("error_code is null"))
               .groupBy("travel_id", "travel_stop_number").count().filter("count > 1"))
    return cut_lineage(_refuse(judged, clashes, ["travel_id"], "CONFLICT"))


def apply_route_changes(t: RailTables) -> tuple[DataFrame, DataFrame]:
    """The outcome of every route change, and the route that the accepted ones give.

    Deletes come first, then updates, then inserts, each kind judged on the route that
    the one before left.  Updates of a stop that is not there are refused as
    UNKNOWN_STOP, and changes that would give a travel two stops of one number as
    CONFLICT.
    """
    details = t.route_change.select("change_id", "travel_station_stop_id").dropDuplicates(["change_id"])
    place = ["travel_id", "travel_stop_number"]
    columns = t.travel_route.columns

    deletes = cut_lineage(_judged(validate_route_deletes(t), "DELETE"))
    removed = (deletes.filter("error_code is null")
               .select("travel_id", F.col("old_stop_number").alias("travel_stop_number")))
    route = cut_lineage(t.travel_route.join(removed, place, "left_anti").select(*columns))

    def updated(accepted: DataFrame, route: DataFrame = route) -> DataFrame:
        new = (accepted.join(details.withColumnRenamed("travel_station_stop_id", "_station"),
                             "change_id", "left")
               .select("travel_id", F.col("old_stop_number").alias("travel_stop_number"),
                       F.col("new_stop_number").alias("_number"), "_station"))
        return (route.join(new, place, "left")
                .withColumn("travel_stop_number", F.coalesce("_number", "travel_stop_number"))
                .withColumn("travel_station_stop_id", F.coalesce("_station", "travel_station_stop_id"))
                .select(*columns))

    updates = _judged(validate_route_updates(t.replace(travel_route=route)), "UPDATE")
    known = route.select("travel_id", F.col("travel_stop_number").alias("old_stop_number"))
    unknown = updates.join(known, ["travel_id", "old_stop_number"], "left_anti")
    updates = _without_clashes(_refuse(updates, unknown, ["change_id"], "UNKNOWN_STOP"), updated)
    route = cut_lineage(updated(updates.filter("error_code is null")))

    def extended(accepted: DataFrame, route: DataFrame = route) -> DataFrame:
        new = (accepted.join(details, "change_id", "left")
               .select("travel_id", F.col("new_stop_number").alias("travel_stop_number"),
                       "travel_station_stop_id"))
        return route.unionByName(new, allowMissingColumns=True).select(*columns)

    inserts = _without_clashes(
        _judged(validate_route_inserts(t.replace(travel_route=route)), "INSERT"), extended)
    return (inserts.union(updates).union(deletes),
            extended(inserts.filter("error_code is null")))


def write_route_changes(t: RailTables, target_root: str) -> DataFrame:
    """Apply accepted changes, write the new ``travel_route`` table and return all outcomes."""
    outcomes, route = apply_route_changes(t)
    publish_tables(t.spark, {"travel_route": route}, target_root)
    return outcomes


# --------------------------------------------------------- the booking batch

def run_booking_batch(t: RailTables, target_root: str, as_of=None) -> DataFrame:
    """One booking batch end to end: ingest the log, place holds, buy tickets
    (against the reservations including the new holds), apply status changes,
    and publish account, ticket and seat_reservation together.

    Returns one row per distinct request: ``request_id, request_kind,
    error_code`` (MALFORMED for quarantined requests).  Rerunning into the
    same folder publishes nothing twice.
    """
    spark = t.spark
    log = cut_lineage(booking_log.ingest(t.booking_request))
    clean = t.replace(booking_request=log.filter(~F.col("malformed")).drop("malformed"))
    holds = cut_lineage(booking.reserve_seats(clean, as_of=as_of))
    reservations = t.seat_reservation.unionByName(booking.held_reservations(holds))
    after_holds = clean.replace(seat_reservation=reservations)
    buys = cut_lineage(booking.buy_tickets(after_holds, as_of=as_of))
    bought = booking.purchased_reservations(reservations, buys)
    after_buys = after_holds.replace(seat_reservation=bought)
    statuses = cut_lineage(booking.judge_status_sequence(after_buys, as_of=as_of))
    final = booking.applied_statuses(bought, booking.final_statuses(bought, statuses))
    publish_tables(spark, {
        "account": booking.debited_accounts(t.account, buys),
        "ticket": t.ticket.unionByName(booking.issued_tickets(buys)),
        "seat_reservation": final,
        "booking_quarantine": log.filter(F.col("malformed")),
    }, target_root)
    outcome = (holds.select("request_id", F.lit("HOLD").alias("request_kind"), "error_code")
               .unionByName(buys.select("request_id", F.lit("BUY").alias("request_kind"),
                                        "error_code"))
               .unionByName(statuses.select("request_id", F.lit("STATUS").alias("request_kind"),
                                            "error_code")))
    unknown = (status_requests(after_buys)
               .join(after_buys.seat_reservation.select("reservation_id"), "reservation_id",
                     "left_anti")
               .select("request_id", F.lit("STATUS").alias("request_kind"),
                       F.lit("NO_RESERVATION").alias("error_code")))
    malformed = log.filter(F.col("malformed")).select(
        "request_id", "request_kind", F.lit("MALFORMED").alias("error_code"))
    return outcome.unionByName(unknown).unionByName(malformed)
