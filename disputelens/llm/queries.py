"""The corpus operators over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.llm import (
    centroids,
    decontaminate,
    host_rules,
    language_model,
    mixing,
    near_copies,
    packing,
    passages,
    pieces,
)
from disputelens.llm.language import LanguageModel
from disputelens.llm.quality import QualityModel
from disputelens.llm.samples import held_out, sample_rows
from disputelens.llm.toxicity import ToxicityModel

SPACES = "[\\x20\\x09-\\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document for standing in a repeated passage, and a digest of the rest."""
    kept = passages.remove_repeated_passages(read(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = near_copies.near_copy_groups(read(spark, data_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of document and host rules for every document."""
    judged = host_rules.apply_quality_rules(read(spark, data_dir))
    return judged.select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "host_failed")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = decontaminate.find_contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and whether decoding them gives the text back."""
    # decoding has workers of its own beside those that encode, which therefore hold fewer words at once
    ids = pieces.encode(spark, piece_model(), batch_words=200_000)
    docs = read(spark, data_dir).select("doc_id", "text", ids.alias("ids"))
    same = F.col("text").eqNullSafe(pieces.decode(spark, piece_model()))
    return docs.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("round_trip"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, data_dir).withColumn("held_out", held_out("doc_id", 4, 2))
    model = LanguageModel.fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", model.predict(docs).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected"
    )


def _labelled(spark: SparkSession, data_dir: str, label: str, size: int = 12_000) -> DataFrame:
    """Texts of about ``size`` random labelled documents, less the fold held out.

    The labels are sampled before the join, so their size is bounded and no text is shuffled.
    """
    labels = read(spark, data_dir, "labels").where(F.col(label).isNotNull() & ~held_out("doc_id", 4, 2))
    labels = sample_rows(labels.select("doc_id", label), size)
    return read(spark, data_dir).select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with its offending sentences."""
    docs = read(spark, data_dir)
    model = ToxicityModel.fit(_labelled(spark, data_dir, "toxic"))
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), model.score(docs).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        "found.score",
        (F.col("found.score") >= 0.3).cast("int").alias("predicted"),
        "found.sentences",
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read(spark, data_dir)
    model = QualityModel.fit(_labelled(spark, data_dir, "quality"))
    found = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), model.score(docs).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a recurrent network and by word frequency alone."""
    docs = read(spark, data_dir).select("doc_id", "text", held_out("doc_id", 10, 0).alias("held_out"))
    model, counts = language_model.fit(docs.where("not held_out"))
    return language_model.score_texts(docs, model, counts)


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents packed into matrices."""
    return packing.pack_tokens(read(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance and a digest of the centroid."""
    return centroids.cluster_vectors(read(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    planned = mixing.plan_mix(read(spark, data_dir))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, "copies")
