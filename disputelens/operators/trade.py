"""Reconcile trade reports and total them per state and year.

Reports of one pair and year arrive repeated, revised and mirrored (codes
and flows swapped). Each report is put in a canonical orientation (smaller
code first) and the winner per pair and year is a max over a struct, which
Spark computes with map-side partial aggregation: a state that is on a large
share of the rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRADE_KEY = ["state_lo", "state_hi", "year"]


def clean_flow(c: Column | str, missing: float = -9.0) -> Column:
    """A reported flow with the missing marker, NaN and null all turned into null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col) & (col != F.lit(missing)), col)


def oriented_reports(trade_flows: DataFrame) -> DataFrame:
    """Every report between two different states, smaller code first, flows cleaned."""
    first_is_lo = F.col("ccode1") < F.col("ccode2")
    return trade_flows.where(F.col("ccode1") != F.col("ccode2")).select(
        F.least("ccode1", "ccode2").alias("state_lo"),
        F.greatest("ccode1", "ccode2").alias("state_hi"),
        "year",
        clean_flow(F.when(first_is_lo, F.col("flow1")).otherwise(F.col("flow2"))).alias("imports_lo"),
        clean_flow(F.when(first_is_lo, F.col("flow2")).otherwise(F.col("flow1"))).alias("imports_hi"),
        "reported_at",
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """One report per pair and year: the latest, then the greater flows (nulls lowest).

    ``reports`` are oriented reports, or an earlier reconciled table unioned
    with new ones, which makes this the merge step of an upsert too.
    """
    winner = F.max(F.struct("reported_at", "imports_lo", "imports_hi")).alias("_w")
    best = reports.groupBy(*TRADE_KEY).agg(winner)
    return best.select(
        *TRADE_KEY,
        F.col("_w.imports_lo").alias("imports_lo"),
        F.col("_w.imports_hi").alias("imports_hi"),
        F.col("_w.reported_at").alias("reported_at"),
    )


def trade_latest_reports(trade_flows: DataFrame) -> DataFrame:
    """One reconciled figure per unordered pair of states and year."""
    return latest_reports(oriented_reports(trade_flows))


def trade_state_year_totals(reconciled: DataFrame) -> DataFrame:
    """Imports, exports and number of partners of every state per year.

    Each reconciled pair gives its smaller state the imports_lo as imports and
    imports_hi as exports, and the reverse to its larger state. Sums skip
    missing figures and are null when none is present.
    """
    sides = reconciled.select(
        "year",
        F.explode(
            F.array(
                F.struct(F.col("state_lo").alias("ccode"), F.col("imports_lo").alias("imp"), F.col("imports_hi").alias("exp")),
                F.struct(F.col("state_hi").alias("ccode"), F.col("imports_hi").alias("imp"), F.col("imports_lo").alias("exp")),
            )
        ).alias("s"),
    )
    return sides.groupBy(F.col("s.ccode").alias("ccode"), "year").agg(
        F.sum("s.imp").alias("imports"),
        F.sum("s.exp").alias("exports"),
        F.count("*").alias("n_partners"),
    )


def iso_pair_trade(reconciled: DataFrame, codes: DataFrame) -> DataFrame:
    """Mutual trade between two countries per year, over all their state codes.

    ``codes`` maps ``CCode`` to a non-null ``iso3``. Pairs within one country
    are left out. ``trade`` sums the present imports both ways and is null
    when none is present; ``has_figure`` tells whether any import is present.
    """
    a = codes.select(F.col("CCode").alias("_ka"), F.col("iso3").alias("_ia"))
    b = codes.select(F.col("CCode").alias("_kb"), F.col("iso3").alias("_ib"))
    mapped = reconciled.join(a, reconciled["state_lo"] == a["_ka"]).join(b, F.col("state_hi") == b["_kb"])
    mapped = mapped.where(F.col("_ia") != F.col("_ib"))
    pairs = mapped.select(
        F.least("_ia", "_ib").alias("iso_lo"),
        F.greatest("_ia", "_ib").alias("iso_hi"),
        "year",
        (F.coalesce("imports_lo", F.lit(0.0)) + F.coalesce("imports_hi", F.lit(0.0))).alias("_sum"),
        (F.col("imports_lo").isNotNull() | F.col("imports_hi").isNotNull()).alias("_has"),
    )
    out = pairs.groupBy("iso_lo", "iso_hi", "year").agg(
        F.sum(F.when(F.col("_has"), F.col("_sum"))).alias("trade"),
        F.max("_has").alias("has_figure"),
    )
    return out


def country_trade_presence(reconciled: DataFrame, codes: DataFrame) -> DataFrame:
    """(iso3, year) pairs where a reconciled pair with one of its codes has a present import."""
    present = reconciled.where(F.col("imports_lo").isNotNull() | F.col("imports_hi").isNotNull())
    sides = present.select("year", F.explode(F.array("state_lo", "state_hi")).alias("CCode"))
    return sides.join(codes, "CCode").select("iso3", "year").distinct()


def fill_trade_gaps(reconciled: DataFrame) -> DataFrame:
    """Imports of every state from every other, year by year without holes.

    Each reconciled pair gives two series, ``importer`` from ``exporter``. A
    series runs from its first figure to its last. Years without one lie
    on the straight line between the figures around them, and ``gap_years``
    is the length of their gap; it is 0 for reported figures. A negative figure
    is missing. Every figure is joined only to the next one, by a window over the
    years of one series, so all series spread over the cluster.
    """
    series = F.array(
        F.struct(F.col("state_lo").alias("importer"), F.col("state_hi").alias("exporter"), F.col("imports_lo").alias("value")),
        F.struct(F.col("state_hi").alias("importer"), F.col("state_lo").alias("exporter"), F.col("imports_hi").alias("value")),
    )
    figures = reconciled.select("year", F.explode(series).alias("s")).select("s.*", "year")
    figures = figures.where((F.col("value") >= 0) & ~F.isnan("value") & F.col("year").isNotNull())
    by_year = Window.partitionBy("importer", "exporter").orderBy("year")
    spans = figures.select(
        "importer",
        "exporter",
        "value",
        F.col("year").alias("start"),
        F.lead("year").over(by_year).alias("next"),
        F.lead("value").over(by_year).alias("next_value"),
    )
    years = F.sequence("start", F.coalesce(F.col("next") - 1, F.col("start")))
    step = (F.col("year") - F.col("start")) / (F.col("next") - F.col("start"))
    reported = F.col("year") == F.col("start")
    return spans.withColumn("year", F.explode(years)).select(
        "importer",
        "exporter",
        "year",
        F.when(reported, F.col("value")).otherwise(F.col("value") + (F.col("next_value") - F.col("value")) * step).alias("imports"),
        F.when(reported, 0).otherwise(F.col("next") - F.col("start") - 1).alias("gap_years"),
    )
