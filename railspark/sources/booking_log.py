"""The booking request log: retried deliveries collapse to one row per request,
and requests missing a field their kind needs go to a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields each request kind needs.
REQUIRED_FIELDS = {
    "HOLD": ["seat_id", "profile_id", "start_stop_number", "end_stop_number"],
    "BUY": ["reservation_id", "user_id"],
    "STATUS": ["reservation_id", "new_status"],
}


def malformed(kind: F.Column | None = None) -> F.Column:
    """True when the kind is unknown or a field it needs is NULL."""
    kind = F.col("request_kind") if kind is None else kind
    expr = ~kind.isin(*REQUIRED_FIELDS) | kind.isNull()
    for name, fields in REQUIRED_FIELDS.items():
        missing = None
        for field in fields:
            test = F.col(field).isNull()
            missing = test if missing is None else (missing | test)
        expr = expr | ((kind == name) & missing)
    return F.coalesce(expr, F.lit(True))


def deduplicated(log: DataFrame) -> DataFrame:
    """One row per request id: the earliest delivered copy (copies are equal)."""
    columns = [c for c in log.columns if c != "request_id"]
    earliest = F.min_by(F.struct(*columns), "received_at")
    return (log.groupBy("request_id").agg(earliest.alias("_r"))
            .select("request_id", *[F.col(f"_r.{c}").alias(c) for c in columns]))


def ingest(log: DataFrame) -> DataFrame:
    """Deduplicated requests with a ``malformed`` flag."""
    return deduplicated(log).withColumn("malformed", malformed())
