"""Column expressions shared by the jobs: time arithmetic, rule chains,
name normalisation and segment tests.  All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from railspark.functions.rules import first_failure
from railspark.functions.segments import overlaps
from railspark.functions.text import is_blank, name_key, strip_spaces
from railspark.functions.time import (
    DEFAULT_AS_OF, hour_start, month_start, ntz, plus_minutes, to_ntz_literal,
)

__all__ = [
    "DEFAULT_AS_OF", "first_failure", "hour_start", "is_blank", "month_start", "name_key",
    "ntz", "overlaps", "plus_minutes", "strip_spaces", "to_ntz_literal",
]
