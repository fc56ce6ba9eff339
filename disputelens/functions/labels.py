"""Decode outcome and role codes, and format a period, as JVM-side expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from disputelens.schemas import OUTCOME_LABELS, ROLE_LABELS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_label(code: Column | str, labels: dict[int, str], strict: bool = False) -> Column:
    """Label of ``code`` from ``labels``; an unknown code gives null, or fails with ``strict``."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(labels.items()))])
    label = F.try_element_at(mapping, _col(code))
    if strict:
        label = F.when(
            _col(code).isNull() | label.isNotNull(), label
        ).otherwise(F.raise_error(F.concat(F.lit("unknown code "), _col(code).cast("string"))))
    return label


def outcome_label(code: Column | str, strict: bool = False) -> Column:
    """Readable outcome of a dispute code, null for a code without a label."""
    return code_label(code, OUTCOME_LABELS, strict)


def role_label(code: Column | str, strict: bool = False) -> Column:
    """Readable role of a state code, null for a code without a label."""
    return code_label(code, ROLE_LABELS, strict)


def period_label(start: Column | str, end: Column | str) -> Column:
    """Two years as text, such as ``1950 - 1951``."""
    return F.concat_ws(" - ", _col(start).cast("string"), _col(end).cast("string"))
