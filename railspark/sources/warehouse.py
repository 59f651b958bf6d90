"""Writing tables, and publishing several tables together as one version.

Parquet has no multi-table transactions, so a version is written into a folder of its own
and named by a small commit record that is written last.  Readers see the newest committed
version only.  A run that stops halfway leaves a folder that no record names; a later run
writes a new one.  No file is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.sources.schemas import TABLES
from railspark.sources.tables import table_path

COMMITS = "_commits"
COMMIT_SCHEMA = "version long, folder string, tables array<string>"


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists",
                partition_cols: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` below ``root`` and return its path; by
    default the table must not exist yet."""
    path = table_path(root, name)
    writer = df.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def published_version(spark: SparkSession, root: str, name: str | None = None) -> tuple[int, str] | None:
    """Number and folder of the newest version below ``root`` (that has table ``name``).

    None if there is none.
    """
    commits = f"{root.rstrip('/')}/{COMMITS}"
    try:
        records = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").json(commits)
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    if name is not None:
        records = records.filter(F.array_contains("tables", name))
    newest = records.agg(F.max(F.struct("version", "folder")).alias("newest")).first().newest
    return newest and (newest.version, f"{root.rstrip('/')}/{newest.folder}")


def publish_version(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> str:
    """Write all ``frames`` as the next version of the tables below ``root``; returns its folder."""
    root = root.rstrip("/")
    last = published_version(spark, root)
    folder = f"version-{uuid.uuid4().hex}"
    for name, df in frames.items():
        write_table(df, f"{root}/{folder}", name)
    record = spark.createDataFrame([(last[0] + 1 if last else 1, folder, sorted(frames))], COMMIT_SCHEMA)
    record.coalesce(1).write.json(f"{root}/{COMMITS}/{folder}")
    return f"{root}/{folder}"


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], root: str) -> bool:
    """Publish ``frames`` below ``root`` once.

    Returns False without writing when a version is there already, so a rerun of the same
    batch into the same folder changes nothing.
    """
    if published_version(spark, root):
        return False
    publish_version(spark, frames, root)
    return True


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as the newest version below ``root`` has it."""
    found = published_version(spark, root, name)
    if found is None:
        raise FileNotFoundError(f"no published table {name!r} below {root}")
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(found[1], name))
