"""Station-name handling.  Spark's ``trim`` removes spaces only (tabs stay) and
``lower`` is full Unicode lower-casing, which is what name matching needs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing space characters, keeping tabs."""
    return F.trim(col)


def is_blank(col: Column) -> Column:
    """NULL, empty, or made only of spaces."""
    return col.isNull() | (strip_spaces(col) == F.lit(""))


def name_key(col: Column) -> Column:
    """Case- and outer-space-insensitive key of a station name."""
    return F.lower(strip_spaces(col))
