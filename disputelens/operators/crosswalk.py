"""Translate numeric state codes into three-letter country codes.

The state list, the base dictionary and the manual overrides are small
dimension tables. Spark's planner checks their size (from the Parquet
footers, and again at run time under adaptive execution) and broadcasts
them, so the fact table is not shuffled for a lookup; a lookup that grew
past the broadcast threshold would fall back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the one smallest in ``order``, then in the other columns.

    Expressed as a min over a struct, so a key holding many rows is reduced
    on the map side before the shuffle; the result is deterministic.
    """
    keys = list(keys)
    order = list(order or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    if not order and not rest:
        return df.select(*keys).distinct()
    packed = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_row")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def unique_lookup(mapping: DataFrame, key: str, value: str) -> DataFrame:
    """One ``value`` per non-null ``key``; a repeated key keeps its smallest value."""
    clean = mapping.select(key, value).where(F.col(key).isNotNull())
    return clean.groupBy(key).agg(F.min(value).alias(value))


def code_crosswalk(
    df: DataFrame,
    col: str,
    mapping: DataFrame,
    origin: str = "CCode",
    destination: str = "iso3",
) -> DataFrame:
    """Add ``destination`` for the code in ``col``; no match gives null and row count is kept."""
    lookup = unique_lookup(mapping, origin, destination).withColumnRenamed(origin, "_code")
    joined = df.join(lookup, df[col] == lookup["_code"], "left")
    return joined.drop("_code")


def crosswalk_overrides(
    df: DataFrame,
    col: str,
    overrides: DataFrame,
    origin: str = "CCode",
    destination: str = "iso3",
) -> DataFrame:
    """Apply manual pairs: an override fills a gap and also beats an existing value."""
    lookup = unique_lookup(overrides, origin, destination)
    lookup = lookup.select(F.col(origin).alias("_code"), F.col(destination).alias("_override"))
    joined = df.join(lookup, df[col] == lookup["_code"], "left")
    return joined.withColumn(destination, F.coalesce("_override", destination)).drop("_code", "_override")


def build_countries(state_codes: DataFrame, mapping: DataFrame, overrides: DataFrame) -> DataFrame:
    """The state list with ``iso3`` added: override, else dictionary, else null.

    Every state-list row is kept, repeats included; codes found only in the
    lookups add no row, and the abbreviation is never used as a key.
    """
    base = code_crosswalk(state_codes, "CCode", mapping)
    out = crosswalk_overrides(base, "CCode", overrides)
    return out.select("StateAbb", "CCode", "StateNme", "iso3")


def resolve_codes(state_codes: DataFrame, mapping: DataFrame, overrides: DataFrame) -> DataFrame:
    """One row per listed state code with its ``iso3`` (null when it has none).

    Equal to the code-to-country pairs of :func:`build_countries`, but found
    with a single aggregate over the union of the three tables, so a fact
    table can be recoded after one small shuffle instead of a chain of them.
    """
    tagged = (
        state_codes.select("CCode", F.lit(0).alias("_src"), F.lit(None).cast("string").alias("iso3"))
        .unionByName(mapping.select("CCode", F.lit(1).alias("_src"), "iso3"))
        .unionByName(overrides.select("CCode", F.lit(2).alias("_src"), "iso3"))
        .where(F.col("CCode").isNotNull())
    )
    per_code = tagged.groupBy("CCode").agg(
        F.max((F.col("_src") == 0).cast("int")).alias("_listed"),
        F.min(F.when(F.col("_src") == 1, F.col("iso3"))).alias("_base"),
        F.min(F.when(F.col("_src") == 2, F.col("iso3"))).alias("_override"),
    )
    return per_code.where(F.col("_listed") == 1).select(
        "CCode", F.coalesce("_override", "_base").alias("iso3")
    )


def country_lookup(countries: DataFrame) -> DataFrame:
    """One ``iso3`` per state code, from a countries table whose repeated codes are copies."""
    return unique_lookup(countries, "CCode", "iso3")


def recode_states(
    df: DataFrame, cols: Sequence[str], countries: DataFrame, unique: bool = False
) -> DataFrame:
    """Replace each code column in ``cols`` with its ``iso3``; an unknown code becomes null.

    ``countries`` is a countries table, or with ``unique=True`` a lookup
    that already holds one row per code (such as :func:`resolve_codes`).
    One join per column (broadcast while the lookup is small); the row count
    of ``df`` is unchanged.
    """
    lookup = countries.select("CCode", "iso3") if unique else country_lookup(countries)
    lookup = lookup.select(F.col("CCode").alias("_k"), F.col("iso3").alias("_v"))
    out = df
    for col in cols:
        out = out.join(lookup, out[col] == lookup["_k"], "left")
        out = out.withColumn(col, F.col("_v")).drop("_k", "_v")
    return out.select(*df.columns)


def merged_codes_report(countries: DataFrame) -> DataFrame:
    """Country codes that several state codes map to: the merges that make counts combine."""
    pairs = countries.where(F.col("iso3").isNotNull()).select("iso3", "CCode").distinct()
    out = pairs.groupBy("iso3").agg(
        F.count("*").alias("n_codes"), F.sort_array(F.collect_list("CCode")).alias("codes")
    )
    return out.where(F.col("n_codes") > 1)
