"""Global positions and running totals without gathering a group in one task.

A window ordered over a whole table, or over one very large group, runs in a
single task. Instead the rows are range-partitioned and sorted by Spark's
distributed sort, written once as a table in the shared checkpoint folder (so the
numbering is read back exactly as computed, even after an executor loss),
and each range partition adds the total of the partitions before it. Only
one row per partition ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def _sorted_with_slots(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # An explicit partition count keeps the sorted ranges spread over the
    # cluster: adaptive execution would otherwise merge them when they are small.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered, "sorted_ranges")
    return ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_slot", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )


def running_total(
    df: DataFrame,
    order: Sequence[Column | str],
    weight: Column | str | None = None,
    group: Sequence[str] = (),
    out: str = "before",
    few_groups: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 by default) over rows earlier in ``order``.

    With ``group``, the sum restarts in each group. Rows equal in ``order``
    are taken in an arbitrary but fixed order. Each row's total is the sum
    of earlier rows in its own range partition and group (a window bounded
    by the partition), plus the group's totals in earlier partitions, taken
    from a table of one row per (group, partition). That table has at most
    (groups + partitions) rows and is broadcast; pass ``few_groups=False``
    when the groups are not bounded (then Spark chooses the join).
    """
    group = list(group)
    weight_col = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    base = df.withColumn("_w", weight_col)
    ordered = _sorted_with_slots(base, [*group, *order])
    keys = [*group, "_part"]
    within = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    numbered = ordered.withColumn("_inpart", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    totals = ordered.groupBy(*keys).agg(F.sum("_w").alias("_ptotal"))
    earlier = (Window.partitionBy(*group) if group else Window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(*keys, F.coalesce(F.sum("_ptotal").over(earlier), F.lit(0)).alias("_offset"))
    if few_groups or not group:
        offsets = F.broadcast(offsets)
    numbered = numbered.join(offsets, keys).withColumn(out, F.col("_offset") + F.col("_inpart"))
    return numbered.drop("_mid", "_part", "_slot", "_w", "_inpart", "_offset")


def number_rows(
    df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (), out: str = "position"
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (within each group), distributed."""
    numbered = running_total(df, order, None, group, out="_before")
    return numbered.withColumn(out, (F.col("_before") + 1).cast("int")).drop("_before")
