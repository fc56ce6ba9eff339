"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(
    rows: DataFrame, size: int, by: str | None = None, seed: int = 7, text: str | None = None, most_bytes: int = 1 << 27
) -> DataFrame:
    """About ``size`` random rows, or of each value of ``by``; all rows where there are fewer.

    With ``text``, fewer are taken where their texts would exceed about ``most_bytes`` together.
    """
    if by is None:
        length = F.sum(F.octet_length(text)) if text else F.lit(0)
        total = rows.agg(F.count("*").alias("rows"), length.alias("bytes")).first()
        share = F.lit(min(size / max(1, total["rows"]), most_bytes / max(1, total["bytes"] or 0)))
    else:
        shares = {r[by]: size / r["count"] for r in rows.groupBy(by).count().collect()}
        share = F.lit(0.0)
        for value, part in shares.items():
            share = F.when(F.col(by) == value, part).otherwise(share)
    return rows.where(F.rand(seed) < share)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
