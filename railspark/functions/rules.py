"""Rule chains: the first failing rule names the error of a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(*rules: tuple[Column, str]) -> Column:
    """Error code of the first rule whose violation test is true, else NULL.

    Each rule is ``(violated, code)``.  A violation test that evaluates to NULL
    does not fire, which is how a database ``IF`` on a NULL condition behaves;
    rules are therefore written as tests for a violation, never as filters
    that keep valid rows.
    """
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for violated, code in rules:
        expr = F.when(violated, F.lit(code)) if expr is None else expr.when(violated, F.lit(code))
    return expr
