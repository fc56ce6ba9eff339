"""Statistical profile of a table, computed as Spark aggregates.

Most statistics derive from one long table of value counts: one row per
(column, value) with the number of rows holding it, built in a single scan
(each row explodes into one entry per profiled column) and reduced with a
map-side partial aggregate. Exact quantiles, ranks and modes then work on
distinct values, not rows, and positions come from the distributed running
totals of :mod:`disputelens.operators.ordering`, so no column is ever
sorted or gathered in one task.

Conventions: NaN counts as missing; missing values are left out of every
statistic except the missing counts; fractions divide by the table's row
count; correlations use the rows where both columns are present.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.functions.numeric import nan_to_null
from disputelens.operators.ordering import running_total
from disputelens.session import cut_lineage

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
QUANTILE_PROBS = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer, long or floating type."""
    return [n for n, t in df.dtypes if t in NUMERIC_TYPES]


def categorical_columns(df: DataFrame) -> list[str]:
    """Columns that are not numeric."""
    return [n for n, t in df.dtypes if t not in NUMERIC_TYPES]


def _num(c: str) -> Column:
    return nan_to_null(F.col(f"`{c}`").cast("double"))


def _txt(df: DataFrame, c: str) -> Column:
    """A value as text: strings as stored, integers in plain digits, doubles in shortest form."""
    t = dict(df.dtypes)[c]
    col = F.col(f"`{c}`")
    if t in ("float", "double"):
        return F.when(~F.isnan(col), col.cast("string"))
    return col.cast("string")


def long_values(df: DataFrame, numeric: Sequence[str] = (), text: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, column): ``column_name``, ``num`` (double) and ``txt`` (string).

    Numeric columns fill ``num`` (NaN becomes null) and leave ``txt`` null;
    text columns the reverse. A single scan with ``explode``, no union.
    """
    entries = [
        F.struct(F.lit(c).alias("column_name"), _num(c).alias("num"), F.lit(None).cast("string").alias("txt"))
        for c in numeric
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"), _txt(df, c).alias("txt"))
        for c in text
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def value_counts_long(df: DataFrame, numeric: Sequence[str] = (), text: Sequence[str] = ()) -> DataFrame:
    """Rows per (column, value), missing values included as a null value."""
    return long_values(df, numeric, text).groupBy("column_name", "num", "txt").agg(F.count("*").alias("count"))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (global figures) to every row, by a broadcast equi-join."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def _row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n_rows"))


def _columns_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A small frame listing the profiled columns in order (table metadata, not data)."""
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")


# ---------------------------------------------------------------- shape and catalogue


def profile_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def profile_catalogue(df: DataFrame) -> DataFrame:
    """Position, name, stored type, kind and (for numeric columns) value range of every column."""
    spark = df.sparkSession
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        t = f.dataType.simpleString()
        rows.append((i, f.name, t, "numeric" if t in ("int", "bigint", "double", "smallint", "tinyint", "float") else "categorical"))
    meta = spark.createDataFrame(rows, "position int, column_name string, data_type string, kind string")
    nums = numeric_columns(df)
    if nums:
        ranges = long_values(df, nums).groupBy("column_name").agg(
            F.min("num").alias("min_value"), F.max("num").alias("max_value")
        )
        out = meta.join(F.broadcast(ranges), "column_name", "left")
    else:
        out = meta.withColumn("min_value", F.lit(None).cast("double")).withColumn("max_value", F.lit(None).cast("double"))
    return out.select("position", "column_name", "data_type", "kind", "min_value", "max_value")


# ---------------------------------------------------------------- counts


def profile_counts(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Distinct, missing, zero and negative counts and fractions per column.

    ``categorical`` columns of a numeric type (codes) are counted as numbers,
    so their zero and negative counts are filled; text columns leave them null.
    """
    types = dict(df.dtypes)
    as_number = list(numeric) + [c for c in categorical if types[c] in NUMERIC_TYPES]
    as_text = [c for c in categorical if types[c] not in NUMERIC_TYPES]
    vc = value_counts_long(df, as_number, as_text)
    is_num = F.col("column_name").isin(as_number) if as_number else F.lit(False)
    present = F.col("num").isNotNull() | F.col("txt").isNotNull()
    stats = vc.groupBy("column_name").agg(
        F.count_if(present).alias("n_distinct"),
        F.sum(F.when(~present, F.col("count")).otherwise(0)).alias("n_missing"),
        F.sum(F.when(F.col("num") == 0, F.col("count")).otherwise(0)).alias("n_zero"),
        F.sum(F.when(F.col("num") < 0, F.col("count")).otherwise(0)).alias("n_negative"),
        F.sum("count").alias("n_rows"),
    )
    cols = [c for c in list(numeric) + list(categorical)]
    out = _columns_frame(df, cols).join(stats, "column_name", "left")

    def frac(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("n_rows").cast("double"))

    return out.select(
        "column_name",
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        frac("n_distinct").alias("p_distinct"),
        F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
        frac("n_missing").alias("p_missing"),
        F.when(is_num, F.coalesce("n_zero", F.lit(0))).cast("bigint").alias("n_zero"),
        F.when(is_num, frac("n_zero")).alias("p_zero"),
        F.when(is_num, F.coalesce("n_negative", F.lit(0))).cast("bigint").alias("n_negative"),
        F.when(is_num, frac("n_negative")).alias("p_negative"),
    )


def profile_frequencies(df: DataFrame, cols: Sequence[str], k: int | None = None) -> DataFrame:
    """Count and share of every present value of ``cols`` (the k most frequent with ``k``)."""
    texts = long_values(df, (), cols)
    vc = texts.groupBy("column_name", F.col("txt").alias("value")).agg(F.count("*").alias("count"))
    n = _row_count(df)
    out = attach(vc.where(F.col("value").isNotNull()), n)
    out = out.select("column_name", "value", "count", (F.col("count") / F.col("n_rows")).alias("share"))
    if k is None:
        return out
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int").alias("rank"), "value", "count", "share")


def profile_top_values(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """The k most frequent present values of each column, ties to the smaller value text."""
    return profile_frequencies(df, cols, k)


def profile_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of distinct present values, compared as stored, and missing fraction per column."""
    vc = value_counts_long(df, (), cols)
    stats = vc.groupBy("column_name").agg(
        F.count_if(F.col("txt").isNotNull()).alias("n_classes"),
        F.sum(F.when(F.col("txt").isNull(), F.col("count")).otherwise(0)).alias("_missing"),
        F.sum("count").alias("_rows"),
    )
    return _columns_frame(df, cols).join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("n_classes", F.lit(0)).cast("bigint").alias("n_classes"),
        F.try_divide(F.col("_missing").cast("double"), F.col("_rows").cast("double")).alias("p_missing"),
    )


def profile_distinct_approx(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct present values per column from HyperLogLog++ sketches."""
    types = dict(df.dtypes)
    as_number = list(numeric) + [c for c in categorical if types[c] in NUMERIC_TYPES]
    as_text = [c for c in categorical if types[c] not in NUMERIC_TYPES]
    lv = long_values(df, as_number, as_text)
    key = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    est = lv.groupBy("column_name").agg(F.approx_count_distinct(key, rsd).alias("approx_distinct"))
    return _columns_frame(df, list(numeric) + list(categorical)).join(est, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


# ---------------------------------------------------------------- moments and extremes


def profile_extremes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Minimum, maximum and range of present values per column; null when none is present."""
    stats = long_values(df, cols).groupBy("column_name").agg(
        F.min("num").alias("minimum"), F.max("num").alias("maximum")
    )
    out = _columns_frame(df, cols).join(stats, "column_name", "left")
    return out.select("column_name", "minimum", "maximum", (F.col("maximum") - F.col("minimum")).alias("range"))


def profile_dispersion(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample variance and standard deviation of present values; null below two values, 0 if all are equal."""
    stats = long_values(df, cols).groupBy("column_name").agg(
        *[
            F.when((F.min("num") == F.max("num")) & (F.count("num") > 1), 0.0).otherwise(f("num")).alias(name)
            for f, name in ((F.var_samp, "variance"), (F.stddev_samp, "stddev"))
        ]
    )
    return _columns_frame(df, cols).join(stats, "column_name", "left").select("column_name", "variance", "stddev")


def profile_skewness_kurtosis(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample skewness and excess kurtosis of present values, both without bias for a normal distribution.

    Null for a constant column, and below three (skewness) or four (kurtosis) values.
    """
    wide = df.agg(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(_num(c)).alias("n"),
                (F.min(_num(c)) < F.max(_num(c))).alias("varies"),
                F.skewness(_num(c)).alias("g1"),
                F.kurtosis(_num(c)).alias("g2"),
            ).alias(f"s{i}")
            for i, c in enumerate(cols)
        ]
    )
    stats = wide.select(F.explode(F.array(*wide.columns)).alias("s")).select("s.*")
    skewness = F.expr("if(varies and n > 2, sqrt(n * (n - 1D)) / (n - 2) * g1, null)")
    kurtosis = F.expr("if(varies and n > 3, (n - 1D) / (n - 2) / (n - 3) * ((n + 1) * g2 + 6), null)")
    return stats.select("column_name", "n", skewness.alias("skewness"), kurtosis.alias("kurtosis"))


def profile_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, each once, with ``n_copies``; null equals null and NaN equals NaN."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("n_copies")).where("n_copies > 1")


# ---------------------------------------------------------------- exact quantiles


#: Values of a group that one task may sort.
SORTED = 1_000_000
#: The sketch misses a rank by at most one part in so many of the rows.
ACCURACY = 10_000


def _near_quantiles(values: DataFrame, group: Sequence[str], probs: Sequence[float], few_groups: bool) -> DataFrame:
    """Value counts of each group in which values far from all wanted quantiles are merged.

    A sketch brackets every quantile between two values. Inside a bracket
    values stay as they are; those between brackets become one value, the
    bracket's end before them, marked ``rest``. Ranks inside brackets don't change.
    """
    off = 2 / ACCURACY
    ends = [F.percentile_approx("num", [min(1.0, max(0.0, p + d)) for p in probs], ACCURACY) for d in (-off, off)]
    brackets = values.groupBy(*group).agg(ends[0].alias("_from"), ends[1].alias("_to"))
    # stored first, so that Spark knows its size when it plans the join
    brackets = cut_lineage(brackets, "brackets")
    found = values.join(F.broadcast(brackets) if few_groups else brackets, list(group))
    inside = F.exists(F.arrays_zip("_from", "_to"), lambda b: F.col("num").between(b["_from"], b["_to"]))
    before = F.coalesce(F.array_max(F.filter("_to", lambda end: end < F.col("num"))), F.lit(float("-inf")))
    kept = found.select(*group, F.when(inside, F.col("num")).otherwise(before).alias("num"), (~inside).alias("rest"))
    return kept.groupBy(*group, "num", "rest").agg(F.count("*").alias("count"))


def _positions(values: DataFrame, group: Sequence[str], probs: Sequence[float], few_groups: bool) -> DataFrame:
    """Value counts with ``before``: rows of the group with a smaller value; enough of them to tell the quantiles."""
    most = values.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    if most > SORTED:
        counts = _near_quantiles(values, group, probs, few_groups)
        most *= 4 * len(probs) / ACCURACY
    else:
        counts = values.groupBy(*group, "num").agg(F.count("*").alias("count")).withColumn("rest", F.lit(False))
    if most > SORTED:
        return running_total(counts, ["num", "rest"], "count", group=group, out="before", few_groups=few_groups)
    earlier = Window.partitionBy(*group).orderBy("num", "rest").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))


def exact_quantiles(
    df_long: DataFrame, group: Sequence[str], probs: dict[str, float] = QUANTILE_PROBS, few_groups: bool = True
) -> DataFrame:
    """Linearly interpolated quantiles of ``num`` per group, from a long table of values.

    With present values sorted x(1) <= ... <= x(n), the p-quantile is
    x(j) + f (x(j+1) - x(j)), h = (n - 1) p + 1, j = floor(h), f = h - j.
    The values at positions j and j + 1 are the ones whose position ranges
    contain them. In a large group a sketch narrows down where they can be, so
    only a small part of the values is sorted.
    Pass ``few_groups=False`` when the groups come from the data.
    """
    group = list(group)
    present = df_long.where(F.col("num").isNotNull()).select(*group, "num")
    pos = _positions(present, group, list(probs.values()), few_groups)
    n = pos.groupBy(*group).agg(F.sum("count").alias("n"))
    targets = n.select(
        *group,
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("q"), F.lit(p).alias("p")) for name, p in probs.items()])
        ).alias("t"),
    ).select(*group, "n", "t.q", "t.p")
    h = (F.col("n") - 1) * F.col("p") + 1
    targets = targets.select(*group, "q", F.floor(h).cast("long").alias("j"), (h - F.floor(h)).alias("f"), "n")
    ranks = targets.select(
        *group,
        "q",
        "f",
        F.explode(F.array(F.col("j"), F.least(F.col("j") + 1, F.col("n")))).alias("r"),
        F.col("j"),
    )
    if few_groups:
        # ranks holds (groups x quantiles x 2) rows; broadcasting it keeps the
        # value table from being shuffled on its few group keys.
        ranks = F.broadcast(ranks)
    cond = [ranks[g] == pos[g] for g in group] + [
        pos["before"] < ranks["r"],
        ranks["r"] <= pos["before"] + pos["count"],
    ]
    hits = ranks.join(pos, cond).select(*[ranks[g] for g in group], "q", "f", "r", "j", "num")
    per_q = hits.groupBy(*group, "q", "f").agg(
        F.max(F.when(F.col("r") == F.col("j"), F.col("num"))).alias("lo"),
        F.max(F.when(F.col("r") != F.col("j"), F.col("num"))).alias("hi"),
    )
    value = F.col("lo") + F.col("f") * (F.coalesce("hi", "lo") - F.col("lo"))
    wide = per_q.groupBy(*group).pivot("q", list(probs)).agg(F.first(value))
    return wide


def profile_quantiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """p05, q1, median, q3, p95 and the interquartile range of each column, exact."""
    qs = exact_quantiles(long_values(df, cols).where(F.col("num").isNotNull()), ["column_name"])
    out = _columns_frame(df, cols).join(qs, "column_name", "left")
    return out.select("column_name", *list(QUANTILE_PROBS), (F.col("q3") - F.col("q1")).alias("iqr"))


def profile_quantiles_approx(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (present values, rank error about 1/accuracy), per column with values."""
    lv = long_values(df, cols).where(F.col("num").isNotNull())
    probs = list(QUANTILE_PROBS.values())
    agg = lv.groupBy("column_name").agg(F.percentile_approx("num", probs, accuracy).alias("_q"))
    return agg.select(
        "column_name", *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_PROBS)]
    )


def profile_central_tendency(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, interpolated median and mode (smallest on a tie) of present values."""
    lv = long_values(df, cols)
    means = lv.groupBy("column_name").agg(F.avg("num").alias("mean"))
    med = exact_quantiles(lv.where(F.col("num").isNotNull()), ["column_name"], {"median": 0.5})
    vc = lv.where(F.col("num").isNotNull()).groupBy("column_name", "num").agg(F.count("*").alias("count"))
    modes = vc.groupBy("column_name").agg(F.max(F.struct(F.col("count"), -F.col("num"))).alias("_m"))
    modes = modes.select("column_name", (-F.col("_m").getField("col2")).alias("mode"))
    out = _columns_frame(df, cols).join(means, "column_name", "left").join(med, "column_name", "left")
    out = out.join(modes, "column_name", "left")
    return out.select("column_name", "mean", "median", "mode")


# ---------------------------------------------------------------- box plots and histograms


def box_stats(df_long: DataFrame, group: Sequence[str], few_groups: bool = True) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``num`` per group (present values only)."""
    group = list(group)
    present = df_long.where(F.col("num").isNotNull())
    qs = exact_quantiles(present, group, {"q1": 0.25, "median": 0.5, "q3": 0.75}, few_groups)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*group, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi"))
    joined = present.join(F.broadcast(fences) if few_groups else fences, group)
    stats = joined.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("num") >= F.col("_lo"), F.col("num"))).alias("lower_whisker"),
        F.max(F.when(F.col("num") <= F.col("_hi"), F.col("num"))).alias("upper_whisker"),
        F.count_if((F.col("num") < F.col("_lo")) | (F.col("num") > F.col("_hi"))).alias("n_outliers"),
    )
    return stats


def profile_box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Box-plot figures of every column with present values."""
    stats = box_stats(long_values(df, cols), ["column_name"])
    return stats.select("column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def profile_grouped_box(df: DataFrame, by: str, col: str) -> DataFrame:
    """Box-plot figures of ``col`` within each present value of ``by``."""
    key = F.col(f"`{by}`")
    lv = df.where(key.isNotNull()).select(key.alias("_by"), _num(col).alias("num"))
    stats = box_stats(lv, ["_by"], few_groups=False)
    out = stats.select("_by", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")
    return out.withColumnRenamed("_by", by)


def _bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of x; the maximum falls in the last bin, a constant range in bin 1."""
    raw = F.floor(F.try_divide(x - lo, width)).cast("int") + 1
    return F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def profile_histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of every column with present values, empty bins kept."""
    lv = long_values(df, cols).where(F.col("num").isNotNull())
    bounds = lv.groupBy("column_name").agg(F.min("num").alias("lo"), F.max("num").alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = lv.join(F.broadcast(bounds), "column_name").select(
        "column_name", _bin(F.col("num"), F.col("lo"), F.col("w"), bins).alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count("*").alias("count"))
    grid = bounds.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def profile_pair_density(df: DataFrame, x: str, y: str, bins: int = 20) -> DataFrame:
    """Non-empty cells of a bins x bins equal-width grid over rows where both are present."""
    kept = df.select(_num(x).alias("x"), _num(y).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    b = kept.agg(
        F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi")
    ).select("xlo", "ylo", ((F.col("xhi") - F.col("xlo")) / bins).alias("xw"), ((F.col("yhi") - F.col("ylo")) / bins).alias("yw"))
    cells = attach(kept, b).select(
        _bin(F.col("x"), F.col("xlo"), F.col("xw"), bins).alias("bx"),
        _bin(F.col("y"), F.col("ylo"), F.col("yw"), bins).alias("by"),
    )
    return cells.groupBy("bx", "by").agg(F.count("*").alias("count"))


# ---------------------------------------------------------------- correlations


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(list(cols), 2))


def _mirror(df: DataFrame) -> DataFrame:
    """Unordered pair results (x <= y in column order) to every ordered pair."""
    flipped = df.where(F.col("x") != F.col("y")).select(
        F.col("y").alias("x"), F.col("x").alias("y"), *[c for c in df.columns if c not in ("x", "y")]
    )
    return df.unionByName(flipped)


def pair_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per (input row, unordered pair of different columns) where both values are present."""
    entries = [
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), _num(a).alias("xv"), _num(b).alias("yv"))
        for a, b in combinations(cols, 2)
    ]
    table = F.array(*entries) if entries else F.expr("cast(array() as array<struct<x:string,y:string,xv:double,yv:double>>)")
    out = df.select(F.explode(table).alias("e")).select("e.*")
    return out.where(F.col("xv").isNotNull() & F.col("yv").isNotNull())


def pair_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (unordered column pair, x value, y value), materialised once.

    Rank correlations read these cells several times; materialising them in
    the shared checkpoint folder keeps that to one scan of the table.
    """
    cells = pair_values(df, cols).groupBy("x", "y", "xv", "yv").agg(F.count("*").alias("c"))
    return cut_lineage(cells, "pair_cells")


def profile_pearson(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form.

    One scan with one aggregate holding covariance and deviations of every
    pair; null when fewer than two rows or a column is constant.
    """
    aggs = []
    for i, (a, b) in enumerate(_pairs(cols)):
        xa, xb = _num(a), _num(b)
        both = xa.isNotNull() & xb.isNotNull()
        xs, ys = F.when(both, xa), F.when(both, xb)
        aggs += [
            F.count(xs).alias(f"n{i}"),
            F.covar_samp(xs, ys).alias(f"c{i}"),
            F.stddev_samp(xs).alias(f"sx{i}"),
            F.stddev_samp(ys).alias(f"sy{i}"),
            # rounding gives a constant column a tiny deviation, so its range decides
            ((F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))).alias(f"v{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(_pairs(cols)):
        corr = F.when(F.col(f"v{i}"), F.try_divide(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}")))
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(f"n{i}").alias("n_pairs"), corr.alias("correlation")))
    out = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return _mirror(out)


def profile_cramers_v(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Cramer's V of every ordered pair of categorical columns, over the rows where both are present.

    Rows are first reduced to counts per combination of all columns, then per
    pair of values; the totals per value are windows over these counts. Null
    when no row has both values or one column is constant over them.
    """
    text = {c: _txt(df, c) for c in cols}
    combined = df.groupBy(*[text[c].alias(f"v{i}") for i, c in enumerate(cols)]).agg(F.count("*").alias("rows"))
    place = {c: F.col(f"v{i}") for i, c in enumerate(cols)}
    entries = [
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), place[a].alias("xv"), place[b].alias("yv"))
        for a, b in _pairs(cols)
    ]
    cells = (
        combined.select(F.explode(F.array(*entries)).alias("e"), "rows")
        .where("e.xv is not null and e.yv is not null")
        .groupBy("e.x", "e.y", "e.xv", "e.yv")
        .agg(F.sum("rows").alias("n"))
    )
    in_x, in_y = Window.partitionBy("x", "y", "xv"), Window.partitionBy("x", "y", "yv")
    totals = cells.select(
        "x",
        "y",
        "n",
        F.sum("n").over(in_x).alias("nx"),
        F.sum("n").over(in_y).alias("ny"),
        # one cell stands for each distinct value
        (F.min("yv").over(in_x) == F.col("yv")).alias("new_x"),
        (F.min("xv").over(in_y) == F.col("xv")).alias("new_y"),
    )
    stats = totals.groupBy("x", "y").agg(
        F.sum("n").alias("n_pairs"),
        F.sum(F.col("n") / F.col("nx") * (F.col("n") / F.col("ny"))).alias("phi"),
        F.least(F.count_if("new_x"), F.count_if("new_y")).alias("k"),
    )
    pairs = df.sparkSession.createDataFrame(_pairs(cols), "x string, y string")
    # rounding may take the ratio a little outside its range
    ratio = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("phi") - 1) / F.nullif(F.col("k") - 1, F.lit(0))))
    out = pairs.join(stats, ["x", "y"], "left").select(
        "x",
        "y",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.when(F.col("k") > 1, F.sqrt(ratio)).alias("cramers_v"),
    )
    return _mirror(out)


#: A value on over one part in so many of a pair's cells is frequent.
FREQUENT = 1000


def _with_ranks(cells: DataFrame, side: str, sizes: DataFrame, most: int) -> DataFrame:
    """Add ``r`` and the side: the average 1-based rank of each value on one side of its pair.

    ``sizes`` counts the cells of each pair, ``most`` those of the largest. In large
    tables the ranks of frequent values, a bounded number, are broadcast, so that
    no task gets all cells of one value; the others are shuffled.
    """
    if most <= SORTED:
        by_value, here = Window.partitionBy("x", "y").orderBy(side), Window.currentRow
        up_to = F.sum("c").over(by_value.rangeBetween(Window.unboundedPreceding, here))
        return cells.withColumn(f"r{side}", up_to - (F.sum("c").over(by_value.rangeBetween(here, here)) - 1) / 2.0)
    counts = cells.groupBy("x", "y", side).agg(F.sum("c").alias("rows"), F.count("*").alias("cells"))
    placed = running_total(counts, [side], "rows", group=["x", "y"], out="before")
    rank = (F.col("before") + (F.col("rows") + 1) / 2.0).alias(f"r{side}")
    placed = placed.join(F.broadcast(sizes), ["x", "y"])
    ranks = cut_lineage(placed.select("x", "y", side, rank, (F.col("cells") * FREQUENT > F.col("size")).alias("frequent")), "ranks")
    frequent = F.broadcast(ranks.where("frequent").drop("frequent"))
    rare = ranks.where("not frequent").drop("frequent")
    apart = cells.join(frequent.select("x", "y", side), ["x", "y", side], "left_anti")
    return cells.join(frequent, ["x", "y", side]).unionByName(apart.join(rare, ["x", "y", side]))


def profile_spearman(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman correlation (Pearson of average ranks) of every ordered pair of columns.

    Ranks are taken within the rows where both columns are present. Rows are
    reduced to (pair, x value, y value) cells first; ranks come from running
    totals over distinct values; the correlation is a weighted sum over
    cells, centred on the known mean rank (n + 1) / 2.
    """
    cells = pair_cells(df, cols)
    sizes = cells.groupBy("x", "y").agg(F.count("*").alias("size"))
    most = sizes.agg(F.max("size")).first()[0] or 0
    ranked = _with_ranks(_with_ranks(cells, "xv", sizes, most), "yv", sizes, most)
    ranked = ranked.withColumnsRenamed({"rxv": "rx", "ryv": "ry"})
    n = ranked.groupBy("x", "y").agg(F.sum("c").alias("n"))
    centred = ranked.join(F.broadcast(n), ["x", "y"]).select(
        "x", "y", "n", "c",
        (F.col("rx") - (F.col("n") + 1) / 2.0).alias("dx"),
        (F.col("ry") - (F.col("n") + 1) / 2.0).alias("dy"),
    )
    sums = centred.groupBy("x", "y").agg(
        F.first("n").alias("n_pairs"),
        F.sum(F.col("c") * F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("c") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("c") * F.col("dy") * F.col("dy")).alias("syy"),
    )
    corr = F.when(
        (F.col("n_pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    out = sums.select("x", "y", F.col("n_pairs").cast("bigint").alias("n_pairs"), corr.alias("correlation"))
    return _complete_pairs(df, cols, _mirror(out))


def _complete_pairs(df: DataFrame, cols: Sequence[str], result: DataFrame) -> DataFrame:
    """Every ordered pair, with n_pairs 0 and a null correlation where no row has both values.

    ``result`` has the pairs of different columns. A column correlates fully
    with itself, unless it is constant.
    """
    spark = df.sparkSession
    itself = df.agg(
        *[
            F.struct(
                F.lit(c).alias("x"),
                F.lit(c).alias("y"),
                F.count(_num(c)).alias("n_pairs"),
                F.when(F.min(_num(c)) < F.max(_num(c)), 1.0).alias("correlation"),
            ).alias(f"s{i}")
            for i, c in enumerate(cols)
        ]
    )
    result = result.unionByName(itself.select(F.explode(F.array(*itself.columns)).alias("s")).select("s.*"))
    grid = spark.createDataFrame([(a, b) for a in cols for b in cols], "x string, y string")
    out = grid.join(result, ["x", "y"], "left")
    return out.select("x", "y", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "correlation")


#: Cells that one task compares with each other, and the most parts that an axis is cut into.
COMPARED, PARTS = 250_000, 1000


def sign_sum(u: np.ndarray, v: np.ndarray, weight: np.ndarray) -> float:
    """Sum of weight[i] weight[j] sign(u[i] - u[j]) sign(v[i] - v[j]) over all pairs i < j.

    The distinct values of v are halved again and again. Two points are told
    apart in v by one half that splits them; there, running totals in order of u
    give the weight in the lower half before and after each point of the upper.
    """
    if len(np.unique(u)) < len(np.unique(v)):
        u, v = v, u
    order = np.argsort(u, kind="stable")
    u, v, weight = u[order], np.unique(v, return_inverse=True)[1][order], weight[order].astype(float)
    total = 0.0
    for level in range(int(v.max(initial=0)).bit_length()):
        node = v >> (level + 1)
        by_node = np.argsort(node, kind="stable")
        node, upper, w, x = node[by_node], v[by_node] >> level & 1 > 0, weight[by_node], u[by_node]
        below = np.append(0.0, np.cumsum(np.where(upper, 0, w)))
        new_node = np.append(True, node[1:] != node[:-1])
        new = new_node | np.append(True, x[1:] != x[:-1])
        # the totals at the first and behind the last point of each node, and of those equal in u
        starts, equal = np.flatnonzero(new_node), np.flatnonzero(new)
        of_node, of_equal = np.cumsum(new_node) - 1, np.cumsum(new) - 1
        before = below[equal][of_equal] - below[starts][of_node]
        after = below[np.append(starts[1:], len(w))][of_node] - below[np.append(equal[1:], len(w))][of_equal]
        total += float((w * (before - after))[upper].sum())
    return total


def _place(cuts: dict[tuple[str, str], list[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the part of each axis that a cell lies in: 2 i between two cuts, 2 i + 1 on a cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.zeros((2, batch.num_rows), np.int64)
            keys = np.array([f"{x}\0{y}" for x, y in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)])
            for key in np.unique(keys):
                rows = np.flatnonzero(keys == key)
                for axis, cut in enumerate(cuts[tuple(key.split("\0"))]):
                    values = batch.column(2 + axis).to_numpy()[rows]
                    parts[axis, rows] = np.searchsorted(cut, values, "left") + np.searchsorted(cut, values, "right")
            yield pa.record_batch([*batch.columns, *map(pa.array, parts)], names=[*batch.schema.names, "px", "py"])

    return run


def _concordance(cells: DataFrame, compared: int) -> DataFrame:
    """Per pair of columns, ``S``: concordant less discordant pairs of rows.

    Both axes are cut into parts with about equally many cells; a value that
    many cells share is a part of its own. Rows in different parts of both axes
    are compared by part, from the counts per pair of parts. The others share a
    part of x or of y, and each such part is compared by itself. So every
    cell is copied twice, however many values there are.
    """
    most = cells.groupBy("x", "y").count().agg(F.max("count")).first()[0] or 0
    parts = min(PARTS, -(-most // compared))

    def compare(table: pa.Table) -> pa.Table:
        total = sign_sum(*(table.column(c).to_numpy() for c in ("u", "v", "c")))
        return pa.table({"x": table.column("x")[:1], "y": table.column("y")[:1], "S": pa.array([total])})

    if parts <= 1:
        points = cells.selectExpr("x", "y", "'all' as axis", "0L as part", "xv as u", "yv as v", "c")
    else:
        probs = [i / parts for i in range(1, parts)]
        cuts = cells.groupBy("x", "y").agg(*[F.percentile_approx(v, probs).alias(v) for v in ("xv", "yv")])
        # at most PARTS numbers for each axis of a pair of columns
        found = {(r.x, r.y): [np.unique(r.xv), np.unique(r.yv)] for r in cuts.collect()}
        placed = cells.select("x", "y", "xv", "yv", "c").mapInArrow(
            _place(found), "x string, y string, xv double, yv double, c long, px long, py long"
        )
        # a part on a cut has one value, so there is nothing to tell apart on its axis
        copies = F.expr(
            """filter(array(
                named_struct('axis', 'x', 'part', px, 'u', xv, 'v', yv, 'c', c),
                named_struct('axis', 'y', 'part', py, 'u', cast(px as double), 'v', yv, 'c', c)
            ), p -> p.part % 2 = 0)"""
        )
        blocks = placed.groupBy("x", "y", "px", "py").agg(F.sum("c").alias("c"))
        points = placed.select("x", "y", F.explode(copies).alias("p")).select("x", "y", "p.*").unionByName(
            blocks.selectExpr("x", "y", "'all' as axis", "0L as part", "cast(px as double) u", "cast(py as double) v", "c")
        )
    signs = points.groupBy("x", "y", "axis", "part").applyInArrow(compare, "x string, y string, S double")
    return signs.groupBy("x", "y").agg(F.sum("S").alias("S"))


def kendall_from_cells(cells: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Kendall tau-b per pair from (x, y, xv, yv, c) cells: counts of rows per value pair.

    Exact. ``compared`` is about the number of cells that one task holds.
    """
    sides = F.expr("array(named_struct('side', 'x', 'value', xv), named_struct('side', 'y', 'value', yv))")
    values = cells.select("x", "y", "c", F.explode(sides).alias("s")).groupBy("x", "y", "s.side", "s.value")
    tied = F.col("k").cast("double") * (F.col("k") - 1) / 2
    ties = values.agg(F.sum("c").alias("k")).groupBy("x", "y").agg(
        F.sum(F.when(F.col("side") == "x", F.col("k"))).alias("n"),
        F.sum(F.when(F.col("side") == "x", tied)).alias("tx"),
        F.sum(F.when(F.col("side") == "y", tied)).alias("ty"),
    )
    out = ties.join(_concordance(cells, compared), ["x", "y"])
    n0 = F.col("n").cast("double") * (F.col("n") - 1) / 2
    loose_x, loose_y = n0 - F.col("tx"), n0 - F.col("ty")
    tau = F.when((F.col("n") >= 2) & (loose_x > 0) & (loose_y > 0), F.col("S") / F.sqrt(loose_x * loose_y))
    return out.select("x", "y", F.col("n").cast("bigint").alias("n_pairs"), tau.alias("correlation"))


def profile_kendall(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact Kendall tau-b of every ordered pair of columns, corrected for ties."""
    return _complete_pairs(df, cols, _mirror(kendall_from_cells(pair_cells(df, cols))))


def quantile_bins(df: DataFrame, cols: Sequence[str], bins: int = 16, accuracy: int = 10000) -> DataFrame:
    """Each numeric column replaced by its approximate quantile bin 0..bins-1 (null stays null).

    Cut points come from ``percentile_approx``, one small array per column,
    broadcast back; equal values always share a bin.
    """
    probs = [i / bins for i in range(1, bins)]
    cuts = df.agg(
        *[F.percentile_approx(_num(c), probs, accuracy).alias(f"_cut_{i}") for i, c in enumerate(cols)]
    )
    joined = attach(df, cuts)
    binned = []
    for i, c in enumerate(cols):
        v = _num(c)
        below = F.size(F.filter(F.col(f"_cut_{i}"), lambda cut: cut < v))
        binned.append(F.when(v.isNotNull(), below).cast("double").alias(c))
    return joined.select(*binned)


def profile_kendall_binned(df: DataFrame, cols: Sequence[str], bins: int = 16) -> DataFrame:
    """Kendall tau-b after approximate quantile binning of each column.

    For continuous columns with very many distinct values: the grid of
    cells is at most bins x bins per pair, so the exact count over cells is
    cheap; the result approximates the exact tau-b of the raw values.
    """
    return profile_kendall(quantile_bins(df, cols, bins), cols)


# ---------------------------------------------------------------- one-call report


def _long_stats(frame: DataFrame) -> DataFrame:
    stats = [c for c in frame.columns if c != "column_name"]
    entries = []
    for s in stats:
        t = dict(frame.dtypes)[s]
        number = F.col(s).cast("double") if t in NUMERIC_TYPES else F.lit(None).cast("double")
        text = F.col(s).cast("string") if t not in NUMERIC_TYPES else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(s).alias("statistic"), number.alias("number"), text.alias("text")))
    return frame.select("column_name", F.explode(F.array(*entries)).alias("e")).select(
        "column_name", "e.statistic", "e.number", "e.text"
    )


def profile_report(
    df: DataFrame,
    numeric: Sequence[str] | None = None,
    categorical: Sequence[str] | None = None,
    classes: Sequence[str] | None = None,
) -> DataFrame:
    """Every statistic of every column as a long table (column, statistic, number, text).

    Unions the counts, extremes, central tendency, quantiles, dispersion and
    categorical profiles; a statistic reported by two of them (median,
    p_missing) appears once. ``classes`` are the columns whose classes are
    counted (the categorical columns by default). The columns are stored once,
    so the source, which may be text, is parsed once for all statistics.
    """
    numeric = list(numeric) if numeric is not None else numeric_columns(df)
    categorical = list(categorical) if categorical is not None else categorical_columns(df)
    classes = list(classes) if classes is not None else categorical
    df = cut_lineage(df.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*numeric, *categorical, *classes])]), "profiled")
    parts = [
        profile_counts(df, numeric, categorical),
        profile_extremes(df, numeric),
        profile_central_tendency(df, numeric),
        profile_quantiles(df, numeric),
        profile_dispersion(df, numeric),
        profile_categorical(df, classes),
    ]
    long = None
    for p in parts:
        lp = _long_stats(p)
        long = lp if long is None else long.unionByName(lp)
    return long.groupBy("column_name", "statistic").agg(F.first("number", ignorenulls=True).alias("number"), F.first("text", ignorenulls=True).alias("text"))


__all__ = [name for name in dir() if name.startswith("profile_")] + [
    "exact_quantiles",
    "box_stats",
    "kendall_from_cells",
    "quantile_bins",
    "value_counts_long",
    "long_values",
]
