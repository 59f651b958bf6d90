"""Running a per-row Python function over Arrow batches of a DataFrame."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The functions of this package travel with each job, so executors need not have it.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Output rows gathered before they are handed back to Spark, and input rows that are
# Python objects at a time.
OUTPUT_ROWS = 20_000
INPUT_ROWS = 1000


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, INPUT_ROWS):
            yield batch.slice(start, INPUT_ROWS)


def _values(column: pa.Array) -> list:
    """The column as Python objects; lists of numbers are converted all at once."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type) \
            or column.null_count or column.values.null_count:
        return column.to_pylist()
    ends, numbers = column.offsets.to_pylist(), column.values.to_numpy()
    return [numbers[a:b].tolist() for a, b in zip(ends, ends[1:])]


def sent(spark: SparkSession, model: object) -> Callable[[], object]:
    """Send a model to all executors once; the result gives it inside a task."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(packed.value)


def _give_back() -> None:
    """Return what earlier tasks of this worker have freed to the system, which Arrow does late."""
    pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterable[tuple]]],
             schema: str) -> DataFrame:
    """Apply a generator function to each row of ``df``, in Arrow batches.

    ``make`` is called once per task and returns the function, so that it can set
    up tables or caches first.  The function gets the row's columns in order and
    yields result rows as tuples that fit ``schema``.
    """
    out_type = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _give_back()
        target = to_arrow_schema(out_type)
        function = make()

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, target)], schema=target)

        rows: list[tuple] = []
        for batch in _parts(batches):
            for values in zip(*map(_values, batch.columns)):
                rows.extend(function(*values))
                if len(rows) >= OUTPUT_ROWS:
                    yield packed(rows)
                    rows = []
        if rows:
            yield packed(rows)

    return df.mapInArrow(run, out_type)


def add_columns(df: DataFrame, inputs: list[Column | str], make: Callable[[], Callable[..., tuple]],
                schema: str, whole_batches: bool = False) -> DataFrame:
    """``df`` with the columns of ``schema``, computed from each row's ``inputs``.

    ``make`` is called once per task and returns the function, which gets a row's
    inputs and gives one value per new column.  With ``whole_batches`` it gets a list
    of values (of some rows) per input and gives a list per new column.  New columns
    replace those of the same name; all others pass through as they are.  An input that is
    the name of such a column is sent to Python once, not beside its row as well.
    """
    added = StructType.fromDDL(schema)
    others = [c for c in df.columns if c not in added.names]
    row = F.struct(F.lit(True).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_row")
    # The place of each input in the row, or None if it is sent on its own.
    places = [others.index(c) + 1 if isinstance(c, str) and c in others else None for c in inputs]
    own = [F.col(f"`{c}`") if isinstance(c, str) else c for c, at in zip(inputs, places) if at is None]
    packed = df.select(row, *[c.alias(f"_in{i}") for i, c in enumerate(own)])
    out_type = StructType([packed.schema["_row"], *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _give_back()
        target = to_arrow_schema(added)
        function = make()
        for batch in _parts(batches):
            rows, *sent_alone = batch.columns
            alone = iter(sent_alone)
            values = [_values(next(alone) if at is None else rows.field(at)) for at in places]
            made = function(*values) if whole_batches else zip(*map(function, *values))
            arrays = [pa.array(v, type=f.type) for v, f in zip(made, target)]
            yield pa.RecordBatch.from_arrays([rows, *arrays], names=["_row", *target.names])

    return packed.mapInArrow(run, out_type).select(
        *[F.col(f"_row.`{c}`").alias(c) for c in others], *[F.col(f"`{c}`") for c in added.names])
