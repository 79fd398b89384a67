"""Counts of rows, each of which may stand for several equal ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_rows(weight: str | None = None) -> Column:
    """The number of rows; column ``weight``, if named, holds how many each row stands for."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def n_rows_where(condition: Column, weight: str | None = None) -> Column:
    """The number of rows for which ``condition`` is true; zero if there are none."""
    return F.count_if(condition) if weight is None else F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))
