"""Prepare the documents of a data folder for training, stage by stage.

Every stage reads what the one before wrote. The first four keep the columns
of ``documents``; the last returns the piece ids of the documents that are left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.llm import decontaminate, host_rules, near_copies, passages, pieces, queries
from disputelens.session import cut_lineage


def _keep_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator and return the columns of ``docs`` alone.

    The operator sees columns that it has no use for under other names, so it
    can't replace one that is named like a column it adds.
    """
    names = {c: f"_column_{n}" for n, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    done = operator(docs.withColumnsRenamed(names))
    return done.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a failing host; null and empty texts fail."""
    return _keep_columns(docs, lambda d: host_rules.apply_quality_rules(d).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; null and empty texts are copies of each other."""
    return _keep_columns(docs, near_copies.keep_one_per_group)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that several of the documents share out of their texts; null texts stay null."""
    shorter = _keep_columns(docs, passages.remove_repeated_passages)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items; null and empty texts stay."""
    benchmark = queries.read(spark, data_dir, "benchmark")
    return _keep_columns(docs, lambda d: decontaminate.find_contamination(d, benchmark).where("not contaminated"))


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts; columns doc_id, source, lang and ids, which are null for a null text."""
    return docs.select("doc_id", "source", "lang", pieces.encode(spark, queries.piece_model()).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = queries.read(spark, data_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
