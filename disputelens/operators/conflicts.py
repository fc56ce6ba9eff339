"""Analytics over the clean conflicts table: the dashboard's map, metrics, search and detail.

Distinct counts are taken as a distinct of (key, id) pairs followed by a
count, two hash aggregates with map-side partial aggregation, so a state or
conflict holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.functions.labels import outcome_label, period_label, role_label
from disputelens.functions.numeric import log_scale
from disputelens.operators.ordering import number_rows
from disputelens.schemas import CONFLICT_COLUMNS

SIDES = ("Statecode_A", "Statecode_B")

# Order that picks the latest row of a conflict: greatest Year first, then the
# other columns in table order.
LATEST_ROW_ORDER = ["Year"] + [c for c in CONFLICT_COLUMNS if c not in ("Conflict_ID", "Year")]


def stack_sides(df: DataFrame, id_col: str = "Conflict_ID", sides: Sequence[str] = SIDES) -> DataFrame:
    """One row per side of every row: (id, Statecode), duplicates kept, in one scan."""
    return df.select(id_col, F.explode(F.array(*[F.col(s) for s in sides])).alias("Statecode"))


def distinct_participants(df: DataFrame) -> DataFrame:
    """One row per conflict and state on either side, whatever the years or directions."""
    return stack_sides(df).where(F.col("Statecode").isNotNull()).distinct()


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``, missing values skipped."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("count"))


def grouped_sum(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum of ``value`` per non-null ``key``, for counts that merged states must combine."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias(value))


def recorded_conflicts(conflicts: DataFrame) -> DataFrame:
    """One row: the number of distinct conflict ids."""
    return conflicts.agg(F.count_distinct("Conflict_ID").alias("Recorded_Conflicts"))


def year_span(conflicts: DataFrame) -> DataFrame:
    """One row: the earliest start year and the latest end year."""
    return conflicts.agg(F.min("Start_Year").alias("Year_Min"), F.max("End_Year").alias("Year_Max"))


def involved_states(conflicts: DataFrame, sides: str = "a") -> DataFrame:
    """One row: distinct states on side A (``sides="a"``) or on either side (``"both"``)."""
    if sides == "a":
        return conflicts.agg(F.count_distinct("Statecode_A").alias("Involved_States"))
    both = stack_sides(conflicts)
    return both.agg(F.count_distinct("Statecode").alias("Involved_States"))


def distinct_values(df: DataFrame, col: str, order: str | None = None) -> DataFrame:
    """The distinct values of ``col``; with ``order``, each with its smallest ``order`` value.

    The smallest order value stands in for order of first appearance, which
    a distributed table does not carry.
    """
    present = df.where(F.col(col).isNotNull())
    if order is None:
        return present.select(col).distinct()
    return present.groupBy(col).agg(F.min(order).alias(f"First_{order}"))


def conflict_involvement(conflicts: DataFrame) -> DataFrame:
    """Distinct conflicts per state on either side, with ln(1 + count) for the map colour.

    States without conflicts are absent; repeats, directions and self-pairs
    count once per conflict.
    """
    counts = distinct_participants(conflicts).groupBy("Statecode").agg(
        F.count("*").alias("Total_Conflicts")
    )
    return counts.withColumn("Log_Conflicts", log_scale("Total_Conflicts"))


def approx_conflict_involvement(conflicts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct conflicts per state on either side (HyperLogLog++ sketches).

    Cheaper than the exact count on very large tables: each task keeps one
    fixed-size sketch per state instead of the distinct pairs.
    """
    sides = stack_sides(conflicts).where(F.col("Statecode").isNotNull())
    counts = sides.groupBy("Statecode").agg(
        F.approx_count_distinct("Conflict_ID", rsd).alias("Total_Conflicts")
    )
    return counts.withColumn("Log_Conflicts", log_scale("Total_Conflicts"))


def overview_metrics(conflicts: DataFrame, sides: str = "a") -> DataFrame:
    """Headline figures: distinct conflicts, first start to last end year, distinct states.

    ``sides="a"`` counts side-A states as the dashboard does; ``"both"``
    counts states on either side.
    """
    if sides not in ("a", "both"):
        raise ValueError("sides must be 'a' or 'both'")
    df = conflicts
    if sides == "both":
        # One row per side; distinct counts, minimum and maximum are unchanged by the repeat.
        df = conflicts.select(
            "Conflict_ID", "Start_Year", "End_Year",
            F.explode(F.array(*[F.col(s) for s in SIDES])).alias("Statecode_A"),
        )
    states = F.count_distinct("Statecode_A")
    out = df.agg(
        F.count_distinct("Conflict_ID").alias("Recorded_Conflicts"),
        F.min("Start_Year").alias("Year_Min"),
        F.max("End_Year").alias("Year_Max"),
        states.alias("Involved_States"),
    )
    return out.select(
        "Recorded_Conflicts",
        "Year_Min",
        "Year_Max",
        F.when(F.col("Year_Min").isNotNull(), period_label("Year_Min", "Year_Max")).alias("Year_Range"),
        "Involved_States",
    )


def year_bounds(conflicts: DataFrame) -> DataFrame:
    """Smallest and largest row ``Year``, the limits of the search slider."""
    return conflicts.agg(
        F.min("Year").cast("int").alias("Year_Min"), F.max("Year").cast("int").alias("Year_Max")
    )


def state_options(conflicts: DataFrame) -> DataFrame:
    """The side-A states a user can pick in the search."""
    return conflicts.select("Statecode_A").where(F.col("Statecode_A").isNotNull()).distinct()


def conflict_options(conflicts: DataFrame) -> DataFrame:
    """Every conflict a user can open, with the first year it appears."""
    return conflicts.groupBy("Conflict_ID").agg(F.min("Year").alias("First_Year"))


def busiest_state_a(conflicts: DataFrame) -> DataFrame:
    """One row: the side-A state with the most rows, the smaller code on a tie."""
    counts = value_counts(conflicts, "Statecode_A")
    return counts.agg(F.min(F.struct(-F.col("count"), "Statecode_A")).alias("first")).select("first.Statecode_A")


def filter_states(df: DataFrame, states: Sequence[str], sides: Sequence[str] = ("Statecode_A",)) -> DataFrame:
    """Rows with a state of ``states`` on any of ``sides``; an empty list keeps nothing."""
    states = list(states)
    if not states:
        return df.where(F.lit(False))
    cond = F.lit(False)
    for s in sides:
        cond = cond | F.col(s).isin(states)
    return df.where(cond)


def filter_years(df: DataFrame, lo: int, hi: int, col: str = "Year") -> DataFrame:
    """Rows whose ``col`` lies in [lo, hi], both ends included; lo > hi keeps nothing."""
    return df.where(F.col(col).between(lo, hi))


def filter_conflict(df: DataFrame, conflict_id: int) -> DataFrame:
    """Every row of one conflict."""
    return df.where(F.col("Conflict_ID") == conflict_id)


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a predicate in SQL syntax is true; naming an absent column is an error."""
    return df.where(F.expr(predicate))


def conflict_search(
    conflicts: DataFrame,
    states: Sequence[str] | None = None,
    lo: int = 1900,
    hi: int = 1950,
    sides: str = "a",
) -> DataFrame:
    """Conflict rows with a chosen state on side A (or either side) and ``Year`` in [lo, hi].

    Without ``states`` the side-A state with the most rows is used, joined in
    as a one-row table so nothing passes through the driver. Filters reach
    the Parquet scan as pushed predicates.
    """
    side_cols = ["Statecode_A"] if sides == "a" else list(SIDES)
    years = filter_years(conflicts, lo, hi)
    if states is not None:
        return filter_states(years, states, side_cols)
    chosen = F.broadcast(busiest_state_a(conflicts).withColumnRenamed("Statecode_A", "_pick"))
    cond = None
    for s in side_cols:
        c = years[s] == chosen["_pick"]
        cond = c if cond is None else (cond | c)
    return years.join(chosen, cond, "left_semi")


def label_conflicts(conflicts: DataFrame) -> DataFrame:
    """Every row with its period, outcome and role labels; unknown codes give null labels."""
    return conflicts.select(
        *CONFLICT_COLUMNS,
        period_label("Start_Year", "End_Year").alias("Period"),
        outcome_label("Outcome").alias("Outcome_Label"),
        role_label("Role_A").alias("Role_A_Label"),
        role_label("Role_B").alias("Role_B_Label"),
    )


def conflict_detail(conflicts: DataFrame, conflict_id: int | None = None) -> DataFrame:
    """One summary row per conflict: peak fatality over all rows, the rest from its latest row.

    The latest row has the greatest ``Year``, ties broken by the greatest
    remaining columns in table order, so the result does not depend on
    partitioning. Peak fatality and the latest row come from one aggregate.
    """
    df = conflicts if conflict_id is None else filter_conflict(conflicts, conflict_id)
    packed = F.max(F.struct(*[F.col(c) for c in LATEST_ROW_ORDER])).alias("_last")
    agg = df.groupBy("Conflict_ID").agg(F.max("Fatality_Level").alias("Max_Fatality"), packed)

    def last(c: str) -> F.Column:
        return F.col(f"_last.{c}")

    return agg.select(
        "Conflict_ID",
        "Max_Fatality",
        period_label(last("Start_Year"), last("End_Year")).alias("Period"),
        last("Outcome").alias("Outcome"),
        outcome_label(last("Outcome")).alias("Outcome_Label"),
        last("Statecode_A").alias("State_A"),
        last("Role_A").alias("Role_A"),
        role_label(last("Role_A")).alias("Role_A_Label"),
        last("Severity_A").alias("Severity_A"),
        last("Statecode_B").alias("State_B"),
        last("Role_B").alias("Role_B"),
        role_label(last("Role_B")).alias("Role_B_Label"),
        last("Severity_B").alias("Severity_B"),
    )


def stack_roles(conflicts: DataFrame) -> DataFrame:
    """Both sides of every row: conflict, state, its role and severity, its opponent, and the row's years."""

    def side(own: str, other: str) -> F.Column:
        return F.struct(
            F.col(f"Statecode_{own}").alias("Statecode"),
            F.col(f"Role_{own}").alias("Role"),
            F.col(f"Severity_{own}").alias("own_severity"),
            F.col(f"Statecode_{other}").alias("opponent"),
        )

    both = F.explode(F.array(side("A", "B"), side("B", "A"))).alias("side")
    return conflicts.select("Conflict_ID", "Year", "Start_Year", both).select(
        "Conflict_ID", "Year", "Start_Year", "side.*"
    )


def conflict_belligerents(conflicts: DataFrame) -> DataFrame:
    """Who fought in each conflict: one row per conflict, state and role.

    Rows are reduced to one per opponent first, so the opponents of a state
    are counted without a distinct aggregate over all rows.
    """
    key = ["Conflict_ID", "Statecode", "Role"]
    per_opponent = stack_roles(conflicts).groupBy(*key, "opponent").agg(
        F.min("Year").alias("first"), F.max("Year").alias("last"), F.max("own_severity").alias("severity")
    )
    return per_opponent.groupBy(*key).agg(
        role_label(F.first("Role")).alias("Role_Label"),
        F.min("first").alias("First_Year"),
        F.max("last").alias("Last_Year"),
        F.count_if(F.col("opponent") != F.col("Statecode")).alias("n_opponents"),
        F.max("severity").alias("Max_Severity"),
    )


def busiest_conflict(conflicts: DataFrame) -> DataFrame:
    """One row: the conflict with the most rows, the smaller id on a tie."""
    counts = conflicts.groupBy("Conflict_ID").agg(F.count("*").alias("n"))
    return counts.agg(F.min(F.struct(-F.col("n"), "Conflict_ID")).alias("first")).select("first.Conflict_ID")


def conflict_timeline(conflicts: DataFrame, conflict_id: int | None = None) -> DataFrame:
    """The rows of one conflict in year order, numbered from 1, repeats included.

    Identical rows take consecutive positions. Numbering uses the distributed
    sort of :mod:`disputelens.operators.ordering`, so even a conflict holding
    a large share of the table is not numbered in one task.
    """
    if conflict_id is None:
        rows = conflicts.join(F.broadcast(busiest_conflict(conflicts)), "Conflict_ID", "left_semi")
    else:
        rows = filter_conflict(conflicts, conflict_id)
    order = ["Year"] + [c for c in CONFLICT_COLUMNS if c not in ("Conflict_ID", "Year")]
    numbered = number_rows(rows.select(*CONFLICT_COLUMNS), order, out="Position")
    return numbered.select(*CONFLICT_COLUMNS, "Position")


def state_year_conflicts(conflicts: DataFrame) -> DataFrame:
    """Distinct conflicts per state and year, the state on either side of a row of that year."""
    sides = conflicts.select(
        "Conflict_ID", "Year", F.explode(F.array(*[F.col(s) for s in SIDES])).alias("Statecode")
    ).where(F.col("Statecode").isNotNull())
    pairs = sides.distinct()
    return pairs.groupBy("Statecode", "Year").agg(F.count("*").alias("n_conflicts"))


def unordered_pair(a: str, b: str) -> tuple[F.Column, F.Column]:
    """The smaller and larger of two columns (plain string order)."""
    return F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))


def dyad_conflict_counts(conflicts: DataFrame) -> DataFrame:
    """Unordered pairs of states by distinct conflicts between them, with first and last year."""
    lo, hi = unordered_pair("Statecode_A", "Statecode_B")
    pairs = conflicts.where(F.col("Statecode_A") != F.col("Statecode_B")).select(
        lo.alias("state_lo"), hi.alias("state_hi"), "Conflict_ID", "Year"
    )
    per_conflict = pairs.groupBy("state_lo", "state_hi", "Conflict_ID").agg(
        F.min("Year").alias("_first"), F.max("Year").alias("_last")
    )
    return per_conflict.groupBy("state_lo", "state_hi").agg(
        F.count("*").alias("n_conflicts"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
    )
