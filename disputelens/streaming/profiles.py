"""The profile of a growing table, kept current delivery by delivery.

Each delivery is reduced to one small state per column: counts, extremes, a sum,
and sketches of its distinct values and of its distribution. States merge, so
the profile of the whole table comes from them alone and no earlier row is read
again. They are filed under the delivery's name: handing a delivery in again, or
running it again after a stop, replaces its state instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.functions.numeric import nan_to_null

#: Distinct counts have a standard error of 0.6 %, quantiles of about 0.1 % of the rows.
DISTINCT_BITS, QUANTILE_SIZE = 15, 2000
STATE = """
    delivery string, column_name string, n_rows long, n_present long, min_value double, max_value double,
    total double, distinct_values binary, distribution binary
"""


def profile_states(rows: DataFrame, columns: Sequence[str], delivery: Column) -> DataFrame:
    """One mergeable state per delivery and numeric column; NaN counts as missing."""
    entries = [F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(f"`{c}`").cast("double")).alias("num")) for c in columns]
    long = rows.select(delivery.cast("string").alias("delivery"), F.explode(F.array(*entries)).alias("e"))
    num = F.col("num")
    return long.select("delivery", "e.*").groupBy("delivery", "column_name").agg(
        F.count("*").alias("n_rows"),
        F.count(num).alias("n_present"),
        F.min(num).alias("min_value"),
        F.max(num).alias("max_value"),
        F.sum(num).alias("total"),
        # adding zero makes both zeros one value
        F.hll_sketch_agg(F.when(num.isNotNull(), F.xxhash64(num + 0.0)), DISTINCT_BITS).alias("distinct_values"),
        F.kll_sketch_agg_double(num, QUANTILE_SIZE).alias("distribution"),
    )


def add_deliveries(rows: DataFrame, columns: Sequence[str], delivery: Column, store: str) -> None:
    """File the states of the deliveries in ``rows`` in ``store``; each replaces an earlier one of its name.

    All rows of a delivery must come in one call.
    """
    states = profile_states(rows, columns, delivery).hint("rebalance", "delivery")  # few files each
    writer = states.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("delivery").parquet(store)


def merged_profile(states: DataFrame) -> DataFrame:
    """The profile of everything the states cover; without present values all but the counts are null."""
    merged = states.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_present").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("approx_distinct"),
        F.kll_merge_agg_double("distribution", QUANTILE_SIZE).alias("_all"),
    )
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return merged.select(
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n")).alias("n_missing"),
        "min_value",
        "max_value",
        F.try_divide("total", "n").alias("mean"),
        "approx_distinct",
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("_all", F.lit(p))).alias(q) for q, p in quantiles.items()],
    )


def current_profile(spark: SparkSession, store: str) -> DataFrame:
    """The profile of all deliveries in ``store``."""
    return merged_profile(spark.read.schema(STATE).parquet(store))
