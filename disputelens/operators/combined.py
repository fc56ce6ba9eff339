"""Analyses that join conflicts, trade, military spending and alliances.

Country-level facts are keyed by (iso3, year) or by an unordered pair of
countries and a year. The state-code to country lookup and the spending
table are bounded by the number of countries and years, so the planner
broadcasts them; conflict and trade facts meet in shuffle joins on their
full keys after each side has been aggregated to one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.functions.numeric import log_scale
from disputelens.operators.conflicts import SIDES, distinct_participants, state_year_conflicts
from disputelens.operators.spending import present_spending
from disputelens.operators.trade import country_trade_presence, iso_pair_trade, trade_state_year_totals


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation over rows where both are present; null if undefined.

    Null (never NaN or an error) when fewer than two rows, or when either
    side is constant.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    # rounding gives a constant column a tiny deviation, so its range decides
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies, F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys)))


def conflict_pairs(conflicts: DataFrame) -> DataFrame:
    """Conflict rows between two different countries, as unordered pairs (lo < hi)."""
    return conflicts.where(F.col("Statecode_A") != F.col("Statecode_B")).select(
        "Conflict_ID",
        F.least(*SIDES).alias("state_lo"),
        F.greatest(*SIDES).alias("state_hi"),
        "Year",
        "Start_Year",
        "End_Year",
    )


def conflicts_and_spending_per_year(conflicts: DataFrame, spending: DataFrame) -> DataFrame:
    """Active conflicts and world military spending for every year of the combined span.

    The year list is generated from the span of both inputs (gaps
    included) with ``sequence``, not gathered on the driver.
    """
    active = conflicts.select("Year", "Conflict_ID").distinct().groupBy(F.col("Year").alias("year")).agg(
        F.count("*").alias("active_conflicts")
    )
    present = present_spending(spending)
    world = present.groupBy("year").agg(
        F.sum("spending").alias("world_spending"), F.countDistinct("iso3").alias("n_reporting")
    )
    span = (
        conflicts.select(F.col("Year").alias("y"))
        .unionByName(spending.select(F.col("year").alias("y")))
        .agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
        .where(F.col("lo").isNotNull())
    )
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    out = years.join(active, "year", "left").join(world, "year", "left")
    return out.select(
        "year",
        F.coalesce("active_conflicts", F.lit(0)).cast("bigint").alias("active_conflicts"),
        "world_spending",
        F.coalesce("n_reporting", F.lit(0)).cast("bigint").alias("n_reporting"),
    )


def conflict_participant_spending(conflicts: DataFrame, spending: DataFrame) -> DataFrame:
    """Each participant's spending and share of GDP in every year of its conflict rows."""
    parts = conflicts.select(
        "Conflict_ID", "Year", F.explode(F.array(*[F.col(s) for s in SIDES])).alias("Statecode")
    ).distinct()
    spend = spending.select(
        F.col("iso3").alias("Statecode"), F.col("year").alias("Year"), "spending", "share_gdp"
    )
    out = parts.join(spend, ["Statecode", "Year"], "left")
    return out.select("Conflict_ID", "Statecode", "Year", "spending", "share_gdp")


def state_trade_and_conflicts(
    reconciled: DataFrame, conflicts: DataFrame, codes: DataFrame
) -> DataFrame:
    """Each country's yearly imports, exports, partner count and conflict count.

    Trade totals of all state codes of one country are summed; codes
    without a country code are left out. Rows come from either source.
    """
    totals = trade_state_year_totals(reconciled)
    by_country = totals.join(codes, totals["ccode"] == codes["CCode"]).groupBy("iso3", "year").agg(
        F.sum("imports").alias("imports"),
        F.sum("exports").alias("exports"),
        F.sum("n_partners").alias("n_partners"),
    )
    wars = state_year_conflicts(conflicts).select(
        F.col("Statecode").alias("iso3"), F.col("Year").alias("year"), "n_conflicts"
    )
    out = by_country.join(wars, ["iso3", "year"], "full")
    return out.select(
        "iso3",
        "year",
        "imports",
        "exports",
        F.coalesce("n_partners", F.lit(0)).cast("bigint").alias("n_partners"),
        F.coalesce("n_conflicts", F.lit(0)).cast("bigint").alias("n_conflicts"),
    )


def total_trade() -> Column:
    """Imports plus exports; a missing side counts as 0 when the other is present."""
    return F.coalesce(F.col("imports") + F.col("exports"), "imports", "exports")


def spending_trade_war_correlation(state_view: DataFrame, spending: DataFrame) -> DataFrame:
    """Pearson correlation of spending and total trade, for country-years with and without conflict."""
    trade = state_view.select("iso3", "year", total_trade().alias("trade"), "n_conflicts").where(
        F.col("trade").isNotNull()
    )
    spend = present_spending(spending).select("iso3", "year", "spending")
    points = spend.join(trade, ["iso3", "year"]).withColumn(
        "in_conflict", F.coalesce(F.col("n_conflicts") > 0, F.lit(False))
    )
    return points.groupBy("in_conflict").agg(
        F.count("*").alias("n_points"), pearson("spending", "trade").alias("correlation")
    )


def dyad_trade_spending_in_conflict(
    conflicts: DataFrame, reconciled: DataFrame, spending: DataFrame, codes: DataFrame
) -> DataFrame:
    """For every pair of countries in a conflict and year: mutual trade and both budgets."""
    pairs = conflict_pairs(conflicts).select("Conflict_ID", "state_lo", "state_hi", "Year").distinct()
    trade = iso_pair_trade(reconciled, codes).select(
        F.col("iso_lo").alias("state_lo"), F.col("iso_hi").alias("state_hi"), F.col("year").alias("Year"), "trade"
    )
    spend = spending.select("iso3", F.col("year").alias("Year"), "spending")
    lo = spend.select(F.col("iso3").alias("state_lo"), "Year", F.col("spending").alias("spending_lo"))
    hi = spend.select(F.col("iso3").alias("state_hi"), "Year", F.col("spending").alias("spending_hi"))
    out = pairs.join(trade, ["state_lo", "state_hi", "Year"], "left")
    out = out.join(lo, ["state_lo", "Year"], "left").join(hi, ["state_hi", "Year"], "left")
    return out.select("Conflict_ID", "state_lo", "state_hi", "Year", "trade", "spending_lo", "spending_hi")


def source_year_coverage(
    reconciled: DataFrame,
    spending: DataFrame,
    codes: DataFrame,
    trade_span: tuple[int, int] = (1870, 2014),
    spending_span: tuple[int, int] = (1949, 2023),
) -> DataFrame:
    """Years within each source's span in which a country that has data there has none."""
    trade_has = country_trade_presence(reconciled, codes).withColumn("source", F.lit("trade"))
    spend_has = present_spending(spending).select("iso3", "year").withColumn("source", F.lit("spending"))
    has = trade_has.unionByName(spend_has)
    spans = {"trade": trade_span, "spending": spending_span}
    span_lo = F.lit(None).cast("int")
    span_hi = F.lit(None).cast("int")
    for name, (lo, hi) in spans.items():
        span_lo = F.when(F.col("source") == name, F.lit(lo)).otherwise(span_lo)
        span_hi = F.when(F.col("source") == name, F.lit(hi)).otherwise(span_hi)
    countries = has.select("source", "iso3").distinct()
    every_year = countries.select(
        "source", "iso3", F.explode(F.sequence(span_lo, span_hi)).alias("year")
    )
    return every_year.join(has, ["source", "iso3", "year"], "left_anti")


def common_years_all_sources(conflicts: DataFrame, reconciled: DataFrame, spending: DataFrame) -> DataFrame:
    """Years with a conflict row, a reconciled pair with a present import, and a present spending."""
    war_years = conflicts.select(F.col("Year").alias("year")).distinct()
    trade_years = reconciled.where(
        F.col("imports_lo").isNotNull() | F.col("imports_hi").isNotNull()
    ).select("year").distinct()
    spend_years = present_spending(spending).select("year").distinct()
    return war_years.join(trade_years, "year", "left_semi").join(spend_years, "year", "left_semi")


def common_state_codes_across_sources(
    conflicts: DataFrame, reconciled: DataFrame, spending: DataFrame, codes: DataFrame
) -> DataFrame:
    """Countries on a side of a conflict row, in a reconciled pair with a present import, and with a present spending."""
    at_war = conflicts.select(F.explode(F.array(*[F.col(s) for s in SIDES])).alias("iso3")).distinct()
    trading = country_trade_presence(reconciled, codes).select("iso3").distinct()
    spending_iso = present_spending(spending).select("iso3").distinct()
    return at_war.join(trading, "iso3", "left_semi").join(spending_iso, "iso3", "left_semi")


def prior_trade_points(conflicts: DataFrame, reconciled: DataFrame, codes: DataFrame) -> DataFrame:
    """One point per conflict and pair of countries: duration and log trade the year before.

    duration = the pair's last End_Year - first Start_Year + 1 within the
    conflict; x = ln(1 + mutual trade in the year before its first
    Start_Year). Points without a trade figure that year are left out, as
    are those whose figure is -1 or less and has no logarithm.
    """
    pairs = conflict_pairs(conflicts).groupBy("Conflict_ID", "state_lo", "state_hi").agg(
        F.min("Start_Year").alias("start"), F.max("End_Year").alias("end")
    )
    trade = iso_pair_trade(reconciled, codes).where(F.col("trade").isNotNull()).select(
        F.col("iso_lo").alias("state_lo"), F.col("iso_hi").alias("state_hi"), (F.col("year") + 1).alias("start"), "trade"
    )
    points = pairs.join(trade.where("trade > -1"), ["state_lo", "state_hi", "start"])
    return points.select(
        "Conflict_ID",
        "state_lo",
        "state_hi",
        (F.col("end") - F.col("start") + 1).cast("double").alias("duration"),
        log_scale("trade").alias("x"),
    )


def trade_dependence_vs_duration(conflicts: DataFrame, reconciled: DataFrame, codes: DataFrame) -> DataFrame:
    """Correlation between prior mutual trade (log) and how long the pair's conflict lasted."""
    points = prior_trade_points(conflicts, reconciled, codes)
    return points.agg(F.count("*").alias("n_points"), pearson("x", "duration").alias("correlation"))


def duration_trade_fit(conflicts: DataFrame, reconciled: DataFrame, codes: DataFrame) -> DataFrame:
    """Least-squares line of conflict duration in log prior trade, with its r squared; null if all trade is equal."""
    points = prior_trade_points(conflicts, reconciled, codes)
    varies = F.min("x") < F.max("x")
    return points.agg(
        F.count("*").alias("n_points"),
        F.when(varies, F.regr_intercept("duration", "x")).alias("intercept"),
        F.when(varies, F.regr_slope("duration", "x")).alias("slope"),
        F.when(varies, F.regr_r2("duration", "x")).alias("r2"),
    )


def conflict_phase_trade(
    conflicts: DataFrame, reconciled: DataFrame, spending: DataFrame, codes: DataFrame, window: int = 5
) -> DataFrame:
    """Mutual trade and both budgets of each conflict pair before, during and after the conflict.

    For each conflict and pair of countries with first start year s and last
    end year e: ``before`` covers s - window .. s - 1, ``during`` s .. e and
    ``after`` e + 1 .. e + window. Per phase: the number of years with a
    trade figure, mean mutual trade over them, and mean spending of each side
    over the years each has a figure. A range join expressed as an equi-join
    on the pair with the years generated per conflict pair.
    """
    pairs = conflict_pairs(conflicts).groupBy("Conflict_ID", "state_lo", "state_hi").agg(
        F.min("Start_Year").alias("start"), F.max("End_Year").alias("end")
    )
    years = pairs.select(
        "Conflict_ID",
        "state_lo",
        "state_hi",
        F.explode(F.sequence(F.col("start") - window, F.col("end") + window)).alias("year"),
        "start",
        "end",
    ).withColumn(
        "phase",
        F.when(F.col("year") < F.col("start"), "before").when(F.col("year") > F.col("end"), "after").otherwise("during"),
    )
    trade = iso_pair_trade(reconciled, codes).select(
        F.col("iso_lo").alias("state_lo"), F.col("iso_hi").alias("state_hi"), "year", "trade"
    )
    spend = spending.select("iso3", "year", "spending")
    lo = spend.select(F.col("iso3").alias("state_lo"), "year", F.col("spending").alias("spending_lo"))
    hi = spend.select(F.col("iso3").alias("state_hi"), "year", F.col("spending").alias("spending_hi"))
    joined = years.join(trade, ["state_lo", "state_hi", "year"], "left")
    joined = joined.join(lo, ["state_lo", "year"], "left").join(hi, ["state_hi", "year"], "left")
    return joined.groupBy("Conflict_ID", "state_lo", "state_hi", "phase").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("trade").alias("n_trade_years"),
        F.avg("trade").alias("mean_trade"),
        F.avg("spending_lo").alias("mean_spending_lo"),
        F.avg("spending_hi").alias("mean_spending_hi"),
    )


def partners_and_enemies_by_decade(
    conflicts: DataFrame, reconciled: DataFrame, codes: DataFrame, k: int = 5
) -> DataFrame:
    """Each country's k largest trading partners and k most frequent opponents per decade.

    Top k per (country, decade, relation) uses a ranking window with a
    ``rank <= k`` filter, which Spark applies per partition before the
    shuffle (window group limit), so only k rows per group travel.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    partners = (
        iso_pair_trade(reconciled, codes)
        .where(F.col("trade").isNotNull())
        .groupBy("iso_lo", "iso_hi", decade.alias("decade"))
        .agg(F.sum("trade").alias("weight"))
        .withColumn("relation", F.lit("partner"))
    )
    enemies = (
        conflict_pairs(conflicts)
        .select("Conflict_ID", F.col("state_lo").alias("iso_lo"), F.col("state_hi").alias("iso_hi"), F.col("Year").alias("year"))
        .select("Conflict_ID", "iso_lo", "iso_hi", decade.alias("decade"))
        .distinct()
        .groupBy("iso_lo", "iso_hi", "decade")
        .agg(F.count("*").cast("double").alias("weight"))
        .withColumn("relation", F.lit("enemy"))
    )
    edges = partners.unionByName(enemies).where(F.col("weight") > 0)
    both = edges.select(
        "relation",
        "decade",
        F.explode(
            F.array(
                F.struct(F.col("iso_lo").alias("iso3"), F.col("iso_hi").alias("other")),
                F.struct(F.col("iso_hi").alias("iso3"), F.col("iso_lo").alias("other")),
            )
        ).alias("e"),
        "weight",
    ).select("relation", "decade", "e.iso3", "e.other", "weight")
    w = Window.partitionBy("iso3", "decade", "relation").orderBy(F.desc("weight"), F.asc("other"))
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("iso3", "decade", "relation", F.col("rank").cast("int").alias("rank"), "other", "weight")


def allied_pairs(alliances: DataFrame, codes: DataFrame) -> DataFrame:
    """Two different countries (lo < hi) and the year of every alliance row between them."""
    a = codes.select(F.col("CCode").alias("_ka"), F.col("iso3").alias("_ia"))
    b = codes.select(F.col("CCode").alias("_kb"), F.col("iso3").alias("_ib"))
    members = alliances.select("ccode1", "ccode2", "year")
    mapped = members.join(a, F.col("ccode1") == a["_ka"]).join(b, F.col("ccode2") == b["_kb"])
    return mapped.where(F.col("_ia") != F.col("_ib")).select(
        F.least("_ia", "_ib").alias("state_lo"), F.greatest("_ia", "_ib").alias("state_hi"), "year"
    )


def relation_edges(
    conflicts: DataFrame, reconciled: DataFrame, alliances: DataFrame, codes: DataFrame
) -> DataFrame:
    """Typed links between countries per year: trade partners, opponents and allies."""
    trade = iso_pair_trade(reconciled, codes).where(F.col("has_figure")).select(
        F.lit("trade").alias("relation"), F.col("iso_lo").alias("state_lo"), F.col("iso_hi").alias("state_hi"), "year"
    )
    war = conflict_pairs(conflicts).select(
        F.lit("conflict").alias("relation"), "state_lo", "state_hi", F.col("Year").alias("year")
    )
    ally = allied_pairs(alliances, codes).withColumn("relation", F.lit("alliance"))
    return trade.unionByName(war).unionByName(ally).distinct()


def country_year_view(
    conflicts: DataFrame, reconciled: DataFrame, spending: DataFrame, alliances: DataFrame, codes: DataFrame
) -> DataFrame:
    """Everything known about a country in a year, for the country view.

    One row per (iso3, year) found in any source: conflict count, imports,
    exports and partner count (as in :func:`state_trade_and_conflicts`),
    spending and share of GDP from the clean spending table, and the
    distinct pacts (and defense pacts) of any of the country's state codes.
    Counts are 0 where a source has no row; figures stay null.
    """
    trade_war = state_trade_and_conflicts(reconciled, conflicts, codes)
    spend = spending.select("iso3", "year", "spending", "share_gdp")
    member = alliances.join(codes, alliances["ccode1"] == codes["CCode"]).groupBy("iso3", "year", "pact_id").agg(
        F.max(F.coalesce(F.col("defense") == 1, F.lit(False)).cast("int")).alias("_defense")
    )
    pacts = member.groupBy("iso3", "year").agg(
        F.count("*").alias("n_pacts"), F.sum("_defense").cast("bigint").alias("n_defense_pacts")
    )
    out = trade_war.join(spend, ["iso3", "year"], "full").join(pacts, ["iso3", "year"], "full")
    return out.select(
        "iso3",
        "year",
        F.coalesce("n_conflicts", F.lit(0)).cast("bigint").alias("n_conflicts"),
        "imports",
        "exports",
        F.coalesce("n_partners", F.lit(0)).cast("bigint").alias("n_partners"),
        "spending",
        "share_gdp",
        F.coalesce("n_pacts", F.lit(0)).cast("bigint").alias("n_pacts"),
        F.coalesce("n_defense_pacts", F.lit(0)).cast("bigint").alias("n_defense_pacts"),
    )


def country_spending_trade_correlation(state_view: DataFrame, spending: DataFrame) -> DataFrame:
    """How each country's spending moved with its trade and its number of partners over the years."""
    trade = state_view.select("iso3", "year", total_trade().alias("trade"), "n_partners").where("trade is not null")
    points = present_spending(spending).select("iso3", "year", "spending").join(trade, ["iso3", "year"])
    return points.groupBy("iso3").agg(
        F.count("*").alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        pearson("spending", "trade").alias("trade_correlation"),
        pearson("spending", F.col("n_partners").cast("double")).alias("partner_correlation"),
    )


def conflict_party_phases(
    conflicts: DataFrame, state_view: DataFrame, spending: DataFrame, window: int = 5
) -> DataFrame:
    """Each party's own trade and spending in the years before, during and after its conflict.

    One row per conflict, state and phase, with the years that have a figure
    and the mean over them. The years of each phase are generated, so figures
    join on country and year instead of on a range.
    """
    span = conflicts.groupBy("Conflict_ID").agg(F.min("Start_Year").alias("start"), F.max("End_Year").alias("end"))

    def phase(name: str, first: str, last: str) -> Column:
        return F.struct(F.lit(name).alias("phase"), F.expr(first).alias("first"), F.expr(last).alias("last"))

    phases = F.array(
        phase("before", f"start - {window}", "start - 1"),
        phase("during", "start", "end"),
        phase("after", "end + 1", f"end + {window}"),
    )
    spans = span.select("Conflict_ID", F.explode(phases).alias("p")).select("Conflict_ID", "p.*")
    years = distinct_participants(conflicts).join(spans, "Conflict_ID").select(
        "Conflict_ID",
        F.col("Statecode").alias("iso3"),
        "phase",
        F.explode_outer(F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))).alias("year"),
    )
    figures = state_view.select("iso3", "year", total_trade().alias("trade")).join(
        present_spending(spending).select("iso3", "year", "spending"), ["iso3", "year"], "full"
    )
    return (
        years.join(figures, ["iso3", "year"], "left")
        .groupBy("Conflict_ID", F.col("iso3").alias("Statecode"), "phase")
        .agg(
            F.count("trade").alias("n_trade_years"),
            F.avg("trade").alias("mean_trade"),
            F.count("spending").alias("n_spending_years"),
            F.avg("spending").alias("mean_spending"),
        )
    )


def trade_partner_shares(reconciled: DataFrame, codes: DataFrame) -> DataFrame:
    """Each partner's share in a country's trade of a year; null when the country's trade is 0.

    A negative import counts as missing. The sum per country and year runs
    over at most one row per partner country.
    """
    valid = reconciled.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in ("imports_lo", "imports_hi")})
    pairs = iso_pair_trade(valid, codes).where("has_figure")
    ends = F.array(
        F.struct(F.col("iso_lo").alias("iso3"), F.col("iso_hi").alias("partner")),
        F.struct(F.col("iso_hi").alias("iso3"), F.col("iso_lo").alias("partner")),
    )
    both = pairs.select(F.explode(ends).alias("pair"), "year", "trade").select("pair.*", "year", "trade")
    total = F.sum("trade").over(Window.partitionBy("iso3", "year"))
    return both.withColumn("share", F.try_divide("trade", total))
