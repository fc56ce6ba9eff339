"""Raw dispute rows to the clean conflicts table, and the reports on what cleaning drops.

All steps are narrow (select, rename, broadcast lookups, row filters), so the
fact table streams through one stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.functions.numeric import nan_to_null, present
from disputelens.operators.crosswalk import country_lookup, recode_states
from disputelens.schemas import (
    CONFLICT_COLUMNS,
    CONFLICT_RENAMES,
    DISPUTE_DYADS,
    DISPUTE_ROW_KEY,
    OUTCOME_LABELS,
    RAW_CONFLICT_COLUMNS,
    ROLE_LABELS,
)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the order given; an absent column is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by a mapping of old to new names, or by position from a list of names."""
    if isinstance(mapping, Mapping):
        return df.withColumnsRenamed(dict(mapping))
    return df.toDF(*mapping)


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row when any column of ``subset`` (all by default) is null, or NaN for doubles."""
    cols = list(subset or df.columns)
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = present(c) if types[c] in ("double", "float") else F.col(c).isNotNull()
        cond = cond & ok
    return df.where(cond)


def clean_conflicts(raw: DataFrame, countries: DataFrame, unique: bool = False) -> DataFrame:
    """The 14-column conflicts table: renamed, both sides as ``iso3``, incomplete rows dropped.

    ``countries`` is the countries table, or with ``unique=True`` a lookup
    with one row per code. Repeated rows and revisions pass as they are;
    coded values such as -9, outcome 10 or role 0 pass unchanged; pairs that
    recode to one country stay as self-pairs.
    """
    shaped = rename_columns(select_columns(raw, RAW_CONFLICT_COLUMNS), CONFLICT_RENAMES)
    recoded = recode_states(shaped, ["Statecode_A", "Statecode_B"], countries, unique)
    return drop_incomplete_rows(recoded, CONFLICT_COLUMNS)


def _with_iso(raw: DataFrame, countries: DataFrame, unique: bool) -> DataFrame:
    """Raw rows with the ``iso3`` of each side as ``_iso_a`` and ``_iso_b``."""
    lookup = countries.select("CCode", "iso3") if unique else country_lookup(countries)
    lookup = lookup.select(F.col("CCode").alias("_k"), F.col("iso3").alias("_v"))
    out = raw.join(lookup, raw["statea"] == lookup["_k"], "left")
    out = out.withColumnRenamed("_v", "_iso_a").drop("_k")
    out = out.join(lookup, out["stateb"] == lookup["_k"], "left")
    return out.withColumnRenamed("_v", "_iso_b").drop("_k")


def dropped_rows_report(raw: DataFrame, countries: DataFrame, unique: bool = False) -> DataFrame:
    """Raw rows kept by cleaning, and those dropped, by the first reason that applies.

    Reasons in order: ``statea_unmapped``, ``stateb_unmapped``,
    ``missing_value`` and ``kept``; each reason has a row, zero allowed.
    """
    tagged = _with_iso(raw.select(*RAW_CONFLICT_COLUMNS), countries, unique)
    others = [c for c in RAW_CONFLICT_COLUMNS if c not in ("statea", "stateb")]
    types = dict(raw.dtypes)
    complete = F.lit(True)
    for c in others:
        complete = complete & (present(c) if types[c] == "double" else F.col(c).isNotNull())
    reason = (
        F.when(F.col("_iso_a").isNull(), "statea_unmapped")
        .when(F.col("_iso_b").isNull(), "stateb_unmapped")
        .when(~complete, "missing_value")
        .otherwise("kept")
    )
    counts = tagged.groupBy(reason.alias("reason")).agg(F.count("*").alias("n_rows"))
    spark = raw.sparkSession
    reasons = spark.createDataFrame(
        [("statea_unmapped", 1), ("stateb_unmapped", 2), ("missing_value", 3), ("kept", 4)],
        "reason string, _ord int",
    )
    out = F.broadcast(reasons).join(counts, "reason", "left")
    return out.select("reason", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def unmapped_state_codes(raw: DataFrame, countries: DataFrame, unique: bool = False) -> DataFrame:
    """State codes in raw disputes with no country code, so their rows vanish in cleaning.

    ``n_rows`` counts rows holding the code on either side (once for a row
    with it on both), ``n_disputes`` the distinct disputes among them, and
    ``in_state_list`` whether the state list knows the code.
    """
    sides = raw.select(
        "disno",
        F.explode(F.array_distinct(F.array("statea", "stateb"))).alias("code"),
    ).where(F.col("code").isNotNull())
    lookup = countries.select("CCode", "iso3") if unique else country_lookup(countries)
    mapped = lookup.where(F.col("iso3").isNotNull()).select(F.col("CCode").alias("code"))
    unmapped = sides.join(mapped, "code", "left_anti")
    per_dispute = unmapped.groupBy("code", "disno").agg(F.count("*").alias("_n"))
    out = per_dispute.groupBy("code").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count("*").alias("n_disputes")
    )
    listed = countries.select(F.col("CCode").alias("code")).distinct().withColumn("_listed", F.lit(True))
    out = out.join(listed, "code", "left")
    return out.select(
        "code", "n_rows", "n_disputes", F.coalesce("_listed", F.lit(False)).alias("in_state_list")
    )


def quarantine_reason() -> F.Column:
    """Why a raw row cannot be labelled: an unknown outcome, else an unknown role; null if fine."""
    outcome_ok = F.col("outcome").isNull() | F.col("outcome").isin(list(OUTCOME_LABELS))
    role_ok = (F.col("rolea").isNull() | F.col("rolea").isin(list(ROLE_LABELS))) & (
        F.col("roleb").isNull() | F.col("roleb").isin(list(ROLE_LABELS))
    )
    return F.when(~outcome_ok, "unknown_outcome").when(~role_ok, "unknown_role")


def quarantine_invalid_disputes(raw: DataFrame) -> DataFrame:
    """Raw rows whose outcome or role code has no label, with the reason; repeats kept."""
    tagged = raw.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNotNull())


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (rows that go on to cleaning, quarantined rows with a reason)."""
    tagged = raw.withColumn("reason", quarantine_reason())
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    return passed, tagged.where(F.col("reason").isNotNull())


def revision_order() -> list[F.Column]:
    """Order of precedence between revisions of one raw row, greatest first.

    Highest release, then latest ``recorded_at``, then the greatest value of
    every remaining column in table order, with null and NaN lowest.
    """
    rest = [c for c in DISPUTE_DYADS.fieldNames() if c not in DISPUTE_ROW_KEY + ["release", "recorded_at"]]
    types = {f.name: f.dataType.simpleString() for f in DISPUTE_DYADS.fields}
    keys = [F.col("release"), F.col("recorded_at")]
    for c in rest:
        if types[c] == "double":
            keys.append(F.when(~F.isnan(c), F.col(c)))
        else:
            keys.append(F.col(c))
    return keys


def latest_dispute_revisions(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The latest revision of every raw dispute row; exact repeats collapse.

    A max over a struct of precedence keys followed by the row, so the
    winner is found with a map-side partial aggregate: a dispute with very
    many rows never gathers in one task. With ``per``, one for each value of
    these columns.
    """
    cols, key = DISPUTE_DYADS.fieldNames(), [*DISPUTE_ROW_KEY, *per]
    keyed = raw.select(*cols).where(
        F.col("disno").isNotNull()
        & F.col("statea").isNotNull()
        & F.col("stateb").isNotNull()
        & F.col("year").isNotNull()
    )
    order = [k.alias(f"_o{i}") for i, k in enumerate(revision_order())]
    payload = [F.col(c) for c in cols if c not in key]
    best = keyed.groupBy(*key).agg(F.max(F.struct(*order, *payload)).alias("_w"))
    return best.select(
        *[F.col(c) if c in key else F.col(f"_w.{c}").alias(c) for c in cols]
    )


#: Columns whose changes between releases are reported.
TRACKED = ["strtyr", "endyear", "outcome", "fatlev", "hihost", "rolea", "roleb", "severity", "severitya", "severityb"]


def dispute_release_changes(raw: DataFrame) -> DataFrame:
    """Every value that a release changed against the release before it that has the row.

    A row is known by its dispute, sides and year; within a release its latest
    revision counts. NaN is a missing value, and a value that appears or
    vanishes is a change. One row per changed column, with both values as double.
    """
    versions = latest_dispute_revisions(raw, per=["release"])
    values = [nan_to_null(F.col(c).cast("double")).alias(c) for c in TRACKED]
    versions = versions.select(*DISPUTE_ROW_KEY, "release", F.struct(*values).alias("new"))
    by_release = Window.partitionBy(*DISPUTE_ROW_KEY).orderBy("release")
    pairs = versions.withColumns(
        {"old": F.lag("new").over(by_release), "previous_release": F.lag("release").over(by_release)}
    ).where(F.col("previous_release").isNotNull())
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in TRACKED
    ]
    changed = F.filter(F.array(*columns), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.select(*DISPUTE_ROW_KEY, "release", "previous_release", F.explode(changed).alias("v")).select(
        *DISPUTE_ROW_KEY, "release", "previous_release", "v.*"
    )
