"""Stop segments are half-open ranges [start, end) of stop numbers."""

from pyspark.sql import Column


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """True when two segments share a leg; touching segments do not overlap."""
    return (a_start < b_end) & (b_start < a_end)
