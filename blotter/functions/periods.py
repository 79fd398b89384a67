"""Part-of-day labels for an hour column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter import presets


def day_period(hour: Column, bins: Sequence[tuple[int, int, str]] = presets.DAY_PERIOD_BINS,
               fallback: str = presets.FALLBACK_PERIOD) -> Column:
    """Label of the first bin with ``low < hour <= high``, else ``fallback``.

    With the default bins the midnight hour and a null hour fall to the
    fallback (evening) label, as in the original analysis.
    """
    expr = None
    for low, high, label in bins:
        cond = (hour > low) & (hour <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(fallback) if expr is None else expr.otherwise(fallback)


def day_period_sql(hour: str) -> str:
    """The same binning as a SQL CASE over the hour expression ``hour``."""
    arms = " ".join(f"WHEN {hour} > {lo} AND {hour} <= {hi} THEN '{label}'"
                    for lo, hi, label in presets.DAY_PERIOD_BINS)
    return f"CASE {arms} ELSE '{presets.FALLBACK_PERIOD}' END"
