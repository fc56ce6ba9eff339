"""Earlier courses of military spending that resemble a country's current one."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.operators.conflicts import SIDES
from disputelens.operators.spending import present_spending


def spending_courses(clean: DataFrame, changes: int = 5) -> DataFrame:
    """Every run of ``changes + 1`` consecutive years of a country with spending above 0.

    Columns iso3, end_year, ``growth``, a struct of each year's spending divided
    by the year before's, and ``current``, true if the country has no later
    spending figure.
    """
    by_year = Window.partitionBy("iso3").orderBy("year")
    latest = F.max("year").over(Window.partitionBy("iso3"))
    years = present_spending(clean).select("iso3", "year", "spending", latest.alias("latest")).where("spending > 0")
    years = years.withColumn("factor", F.col("spending") / F.lag("spending").over(by_year))
    factors = [F.lag("factor", changes - 1 - i).over(by_year).alias(f"g{i}") for i in range(changes)]
    return years.select(
        "iso3",
        F.col("year").alias("end_year"),
        F.struct(*factors).alias("growth"),
        (F.col("year") == F.col("latest")).alias("current"),
        (F.col("year") - F.lag("year", changes).over(by_year)).alias("span"),
    ).where(F.col("span") == changes).drop("span")


def spending_precedents(
    clean: DataFrame, conflicts: DataFrame, k: int = 5, changes: int = 5, years_after: int = 5
) -> DataFrame:
    """The ``k`` earlier courses most like each country's current one, and the conflicts that followed.

    Courses are compared by the root mean square difference of their growth
    factors. A precedent, of any country, ends before the current course
    begins. ``n_conflicts`` counts the precedent country's conflicts in the
    ``years_after`` years that follow.

    There is one current course per country, so these few rows are broadcast
    to all courses, and every task passes on only its ``k`` best.
    """
    courses = spending_courses(clean, changes)
    now = courses.where("current").select("iso3", "end_year", F.col("growth").alias("now"))
    earlier = courses.select(
        F.col("iso3").alias("precedent"), F.col("end_year").alias("precedent_end"), F.col("growth").alias("then")
    )
    gaps = [F.col(f"now.g{i}") - F.col(f"then.g{i}") for i in range(changes)]
    pairs = earlier.join(F.broadcast(now), F.col("precedent_end") < F.col("end_year") - changes).select(
        "iso3", "end_year", "precedent", "precedent_end", F.sqrt(reduce(add, [g * g for g in gaps]) / changes).alias("distance")
    )
    nearest = Window.partitionBy("iso3").orderBy("distance", "precedent", "precedent_end")
    best = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    sides = F.explode(F.array(*SIDES))
    fought = conflicts.select("Conflict_ID", F.col("Year").alias("_year"), sides.alias("precedent")).distinct()
    after = F.explode(F.sequence(F.col("precedent_end") + 1, F.col("precedent_end") + years_after))
    followed = best.withColumn("_year", after).join(fought, ["precedent", "_year"], "left")
    return followed.groupBy("iso3", "end_year", "rank", "precedent", "precedent_end", "distance").agg(
        F.count_distinct("Conflict_ID").alias("n_conflicts")
    )
