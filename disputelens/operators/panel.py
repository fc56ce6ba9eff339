"""The research table of country pairs by year, with every gap visible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.operators.combined import allied_pairs, conflict_pairs
from disputelens.operators.spending import present_spending
from disputelens.operators.trade import iso_pair_trade

PAIR = ["state_lo", "state_hi"]


def dyad_year_panel(
    conflicts: DataFrame, reconciled: DataFrame, alliances: DataFrame, spending: DataFrame, codes: DataFrame
) -> DataFrame:
    """Trade, spending, alliance, conflicts and years of peace of every two countries, year by year.

    A pair's rows run from its first to its last year with a trade figure, an
    alliance or a conflict. Negative imports count as missing. ``peace_years``
    counts from the latest conflict so far and is null before the first.

    The three sources are reduced to one row per pair and year and meet in one
    aggregate. Each row then fills the years up to the pair's next one, so the
    widest window holds the years of a single pair.
    """
    valid = reconciled.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in ("imports_lo", "imports_hi")})
    trade = iso_pair_trade(valid, codes).where("has_figure").select(
        F.col("iso_lo").alias("state_lo"), F.col("iso_hi").alias("state_hi"), "year", "trade"
    )
    wars = conflict_pairs(conflicts).groupBy(*PAIR, F.col("Year").alias("year")).agg(
        F.count_distinct("Conflict_ID").alias("n_conflicts")
    )
    allies = allied_pairs(alliances, codes).distinct().withColumn("allied", F.lit(True))
    facts = trade.unionByName(wars, allowMissingColumns=True).unionByName(allies, allowMissingColumns=True)
    known = facts.groupBy(*PAIR, F.col("year").alias("start")).agg(
        *[F.max(c).alias(c) for c in ("trade", "n_conflicts", "allied")]
    )

    by_year = Window.partitionBy(*PAIR).orderBy("start")
    spans = known.withColumns(
        {
            "next": F.lead("start").over(by_year),
            "last_conflict": F.max(F.when(F.col("n_conflicts") > 0, F.col("start"))).over(by_year),
        }
    )
    years = F.sequence("start", F.coalesce(F.col("next") - 1, F.col("start")))
    panel = spans.withColumn("year", F.explode(years))
    for side in ("lo", "hi"):
        budget = present_spending(spending).select(
            F.col("iso3").alias(f"state_{side}"), "year", F.col("spending").alias(f"spending_{side}")
        )
        panel = panel.join(budget, [f"state_{side}", "year"], "left")
    known_year = F.col("year") == F.col("start")
    return panel.select(
        *PAIR,
        "year",
        F.when(known_year, F.col("trade")).alias("trade"),
        "spending_lo",
        "spending_hi",
        (known_year & F.coalesce("allied", F.lit(False))).alias("allied"),
        F.when(known_year, F.coalesce("n_conflicts", F.lit(0))).otherwise(0).cast("bigint").alias("n_conflicts"),
        (F.col("year") - F.col("last_conflict")).alias("peace_years"),
    )
