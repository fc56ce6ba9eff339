"""Numeric helpers shared by the analytics and profiling jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that every aggregate treats it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def present(c: Column | str) -> Column:
    """True when the value is neither null nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def log_scale(count: Column | str) -> Column:
    """ln(1 + count), the colour scale of the involvement map."""
    return F.log1p(_col(count).cast("double"))
