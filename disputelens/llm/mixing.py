"""Mix the sources of a corpus in given proportions by repeating documents.

Every source has a weight and gets that share of all words, but at most
``max_repeats`` times its own size; what it can't fill goes to the others by
weight. Target divided by size is the source's repetition rate: each of its
documents is taken as often as the whole part says, and once more with the
fraction as probability, drawn from a hash of the document.

Independent draws come near the target only where no document weighs much.
The few that are over a thousandth of their source therefore share one draw: in
order of size, every so-manieth is taken. Each still has the same chance,
but long documents can't all be in or all be out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.operators.ordering import number_rows
from disputelens.session import cut_lineage

#: Documents over one part in so many of their source are drawn together.
HEAVY = 1000


def word_count(text: str) -> Column:
    """Words of a text column; null has none."""
    marks = F.regexp_replace(text, "[^\\x20\\x09-\\x0D]++", "w")
    return F.coalesce(F.length(F.regexp_replace(marks, "[\\x20\\x09-\\x0D]++", "")), F.lit(0)).cast("long")


def _chance(*values: Column, seed: int) -> Column:
    """A number from 0 to 1 that depends on the values and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The words to take from every source of ``sizes``, which has ``source`` and ``source_size``.

    Sources in code point order, null last, have the weights in turn.
    """
    numbered = number_rows(sizes, [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") - 1) % len(weights) + 1)
    most = (F.col("source_size") * max_repeats).cast("double")
    sources = cut_lineage(numbered.select("source", "source_size", weight.alias("weight"), most.alias("most")), "sources")
    # words per unit of weight: it rises as sources reach their limit and leave their excess to the others
    full, level = F.lit(False), 0.0
    while True:
        left = sources.agg(
            F.sum(F.col("source_size").cast("double")).alias("all"),
            F.sum(F.when(full, F.col("most")).otherwise(0.0)).alias("full"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        new = (left["all"] - left["full"]) / left["weight"] if left["weight"] else level
        if new <= level:
            break
        level = new
        full = F.col("most") <= F.col("weight") * level
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def plan_mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` (words of the source in the mix) and ``copies``.

    Null texts have no words. Rows without a source are a source of their own.
    Rows that repeat key and text are drawn alike. Input columns of the added
    names are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.select(
        *[c for c in docs.columns if c not in added],
        word_count(text).alias("size"),
        F.col(source).alias("_source"),
        F.xxhash64(key, text).alias("_draw"),
    )
    sizes = sized.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    # a row for every source: Spark broadcasts it while it is small
    targets = cut_lineage(source_targets(sizes, weights, max_repeats), "targets").withColumnRenamed("source", "_of")
    rated = sized.join(targets, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of")
    rated = rated.withColumn("_rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rated = rated.withColumn("_part", F.col("_rate") - F.floor("_rate"))

    # fewer than HEAVY documents of a source, so each group is small
    heavy = rated.where(F.col("size") * HEAVY > F.col("source_size"))
    heavy = heavy.groupBy("_source", "_draw").agg(*[F.max(c).alias(c) for c in ("size", "_part")])
    by_size = Window.partitionBy("_source").orderBy(F.desc("size"), "_draw")
    turn = F.row_number().over(by_size) * F.col("_part") + _chance(F.col("_source"), seed=seed)
    together = heavy.select("_draw", (F.floor(turn) > F.floor(turn - F.col("_part"))).alias("_together"))
    together = cut_lineage(together.groupBy("_draw").agg(F.max("_together").alias("_together")), "heavy")

    alone = _chance(F.col("_draw"), seed=seed) < F.col("_part")
    drawn = rated.join(together, "_draw", "left")
    copies = (F.floor("_rate") + F.coalesce("_together", alone).cast("long")).alias("copies")
    return drawn.select(*[c for c in sized.columns if c not in ("_source", "_draw")], "source_size", "target", copies)


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options
) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mix`` says, numbered by ``copy`` from 1."""
    whole = docs.select(key, text, source, F.struct("*").alias("_document"))
    planned = plan_mix(whole, key, text, source, **options).where("copies > 0")
    return planned.select("_document.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
