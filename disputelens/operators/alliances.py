"""Alliance membership per state and year, and disputes between allies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.operators.conflicts import stack_roles, unordered_pair
from disputelens.schemas import DISPUTE_ROW_KEY

OBLIGATIONS = ["defense", "neutrality", "nonaggression", "entente"]


def alliance_membership_per_year(alliances: DataFrame) -> DataFrame:
    """Distinct pacts and partners of every state per year, and pacts by obligation.

    Rows are first reduced to one per (state, year, pact), so repeated rows
    change nothing and the second aggregate sees one row per pact.
    """
    pacts = alliances.groupBy(F.col("ccode1").alias("ccode"), "year", "pact_id").agg(
        *[F.max(F.coalesce(F.col(o) == 1, F.lit(False)).cast("int")).alias(o) for o in OBLIGATIONS]
    )
    per_year = pacts.groupBy("ccode", "year").agg(
        F.count("*").alias("n_pacts"),
        *[F.sum(o).cast("bigint").alias(f"n_{o}") for o in OBLIGATIONS],
    )
    partners = (
        alliances.select(F.col("ccode1").alias("ccode"), "year", "ccode2")
        .distinct()
        .groupBy("ccode", "year")
        .agg(F.count("*").alias("n_partners"))
    )
    out = per_year.join(partners, ["ccode", "year"])
    return out.select("ccode", "year", "n_pacts", "n_partners", *[f"n_{o}" for o in OBLIGATIONS])


def alliance_dispute_overlap(disputes: DataFrame, alliances: DataFrame) -> DataFrame:
    """Dispute rows whose two states are allied with each other in the same year.

    Alliances are reduced to one row per (ccode1, ccode2, year) before the
    join, and dispute rows to their distinct keys, so the join shuffles
    one row per key on each side.
    """
    keys = disputes.select(*DISPUTE_ROW_KEY).where(
        F.col("disno").isNotNull() & F.col("statea").isNotNull() & F.col("stateb").isNotNull() & F.col("year").isNotNull()
    ).distinct()
    pact_rows = alliances.groupBy("ccode1", "ccode2", "year", "pact_id").agg(
        F.max(F.coalesce(F.col("defense") == 1, F.lit(False)).cast("int")).alias("defense")
    )
    pairs = pact_rows.groupBy(
        F.col("ccode1").alias("statea"), F.col("ccode2").alias("stateb"), "year"
    ).agg(F.count("*").alias("n_pacts"), F.max("defense").alias("defense"))
    out = keys.join(pairs, ["statea", "stateb", "year"])
    return out.select(*DISPUTE_ROW_KEY, "n_pacts", F.col("defense").cast("int").alias("defense"))


def defense_edges(alliances: DataFrame) -> DataFrame:
    """Edges of the per-year defense graph: one row per (year, ccode1, ccode2) with a defense pact."""
    return alliances.where(F.col("defense") == 1).select("year", "ccode1", "ccode2").distinct()


def ally_support_in_conflicts(conflicts: DataFrame, alliances: DataFrame, codes: DataFrame) -> DataFrame:
    """What the defense allies of each attacked state did: defended it, opposed it or stayed absent.

    A target is a state with the role of primary target in any row of the
    conflict; its allies are those of the year in which the conflict began.
    An ally that fought on both sides counts as a defender. ``codes`` maps
    ``CCode`` to a non-null ``iso3``.

    Each conflict keeps the states of either side, at most all countries, so an
    ally's response is known where the pacts are joined and the result, far
    longer than the inputs, is never shuffled.
    """
    state, role = F.col("Statecode"), F.col("Role")
    sides = stack_roles(conflicts).groupBy("Conflict_ID").agg(
        F.min("Start_Year").alias("year"),
        F.collect_set(F.when(role == 3, state)).alias("targets"),
        F.collect_set(F.when(role.isin(3, 4), state)).alias("defenders"),
        F.collect_set(F.when(role.isin(1, 2), state)).alias("attackers"),
    )
    targets = sides.where("Conflict_ID is not null").withColumn("target", F.explode("targets")).drop("targets")

    one = codes.select(F.col("CCode").alias("ccode1"), F.col("iso3").alias("iso1"))
    two = codes.select(F.col("CCode").alias("ccode2"), F.col("iso3").alias("iso2"))
    pacts = alliances.where("defense = 1").select("ccode1", "ccode2", "year", "pact_id")
    pacts = pacts.join(one, "ccode1").join(two, "ccode2").where("iso1 <> iso2")
    lo, hi = unordered_pair("iso1", "iso2")
    pairs = (
        pacts.select(lo.alias("lo"), hi.alias("hi"), "year", "pact_id")
        .distinct()
        .groupBy("lo", "hi", "year")
        .agg(F.count("pact_id").alias("n_pacts"))
    )
    directions = F.array(
        F.struct(F.col("lo").alias("target"), F.col("hi").alias("ally")),
        F.struct(F.col("hi").alias("target"), F.col("lo").alias("ally")),
    )
    allies = pairs.select("year", "n_pacts", F.explode(directions).alias("pair")).select("pair.*", "year", "n_pacts")

    response = (
        F.when(F.array_contains("defenders", F.col("ally")), "defended")
        .when(F.array_contains("attackers", F.col("ally")), "opposed")
        .otherwise("absent")
    )
    found = targets.join(allies, ["target", "year"])
    return found.select("Conflict_ID", "target", "ally", "n_pacts", response.alias("response"))
