"""Compute a set of expressions once per row, before the columns that use them.

Spark's optimizer may inline a projected expression into every later
expression that reads it. For costly expressions read many times (a CSV split
read once per field, a cleaned text read by several checks) that repeats the
work per row and can push generated code past the JVM method size limit.
Emitting the values through a one-element ``inline`` generator keeps them as
real columns: they are evaluated exactly once per row and later projections
only reference them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_staged(df: DataFrame, exprs: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """Return ``keep`` columns (default: all of ``df``) plus ``exprs``, each evaluated once per row."""
    keep_cols = list(df.columns) if keep is None else list(keep)
    packed = F.array(F.struct(*[e.alias(name) for name, e in exprs.items()]))
    return df.select(*keep_cols, F.inline(packed))
