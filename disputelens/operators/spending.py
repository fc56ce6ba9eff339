"""Clean the military spending table: one row per country code and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalise_iso3(c: str = "iso3") -> F.Column:
    """A country code trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def clean_military_spending(spending: DataFrame) -> DataFrame:
    """Normalised codes, one row per (iso3, year).

    Rows equal after cleaning count once; among differing rows the greatest
    spending wins (null and NaN lowest), then the greatest share of GDP, then
    the remaining columns, so the choice never depends on row order.
    """
    normal = spending.withColumn("iso3", normalise_iso3())
    key = F.struct(
        F.when(~F.isnan("spending"), F.col("spending")).alias("k1"),
        F.when(~F.isnan("share_gdp"), F.col("share_gdp")).alias("k2"),
        F.col("spending"),
        F.col("share_gdp"),
        F.col("country"),
        F.col("estimate"),
    )
    best = normal.groupBy("iso3", "year").agg(F.max(key).alias("_w"))
    return best.select(
        "iso3",
        "year",
        F.col("_w.country").alias("country"),
        F.col("_w.spending").alias("spending"),
        F.col("_w.share_gdp").alias("share_gdp"),
        F.col("_w.estimate").alias("estimate"),
    )


def present_spending(clean: DataFrame) -> DataFrame:
    """Clean spending rows whose spending figure is present."""
    return clean.where(F.col("spending").isNotNull() & ~F.isnan("spending"))


def military_buildups(clean: DataFrame) -> DataFrame:
    """Every country's longest runs of consecutive years with rising spending, ranked by growth.

    A year without a figure ends a run. ``start_year`` is the year before the
    first rise. The windows hold one row per year of a country.
    """
    by_year = Window.partitionBy("iso3").orderBy("year")
    before = F.lag(F.struct("year", "spending")).over(by_year)
    rises = (before["year"] == F.col("year") - 1) & (before["spending"] < F.col("spending"))
    years = present_spending(clean).select(
        "iso3",
        "year",
        "spending",
        F.coalesce(rises, F.lit(False)).alias("rises"),
        F.max("year").over(Window.partitionBy("iso3")).alias("latest"),
    )
    runs = years.withColumn("run", F.count_if(~F.col("rises")).over(by_year)).groupBy("iso3", "run").agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.min("spending").alias("spending_start"),
        F.max("spending").alias("spending_end"),
        F.first("latest").alias("latest"),
    )
    growth = F.when(F.col("spending_start") > 0, F.col("spending_end") / F.col("spending_start"))
    found = runs.where("end_year > start_year").withColumn("growth", growth)
    best_first = Window.partitionBy("iso3").orderBy(F.desc_nulls_last("growth"), "start_year")
    return found.select(
        "iso3",
        "start_year",
        "end_year",
        "spending_start",
        "spending_end",
        "growth",
        F.row_number().over(best_first).alias("growth_rank"),
        (F.col("end_year") == F.col("latest")).alias("ongoing"),
    )
