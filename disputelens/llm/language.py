"""Language identification by the nearest centroid.

A text is a vector of hashed trigrams of its letters and word ends, weighted by term frequency and
inverse document frequency and scaled to length one. Each language has several
centroids, found by clustering, since prose, lists and headlines of one
language differ. A text gets the language of the centroid with the highest
cosine. One that is further from it than nearly all training texts are from
theirs is marked as rejected: probably a language that was not learned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.samples import sample_rows
from disputelens.llm.text import LOWER_CASE, NOT_ALPHANUMERIC, Chunk, byte_table, chunks

UNDETERMINED = "und"
#: ASCII letters in lower case and all parts of non-ASCII characters; anything else is a space.
LETTERS = np.where(NOT_ALPHANUMERIC[LOWER_CASE] | byte_table([(0x30, 0x39)]), 32, LOWER_CASE).astype(np.uint8)


def _padded(texts: pa.Array) -> Iterator[Chunk]:
    """Texts with a space before and after, a thousand at most at a time, so that many short ones take little memory."""
    texts = pc.binary_join_element_wise("", pc.fill_null(texts, ""), "", " ")
    for first in range(0, len(texts), 1000):
        yield from chunks(texts.slice(first, 1000), 1 << 19)


def _frequencies(texts: pa.Array, bins: int) -> Iterator[np.ndarray]:
    """Trigram counts of some texts at a time, one row a text."""
    for chunk in _padded(texts):
        data = LETTERS[chunk.data].astype(np.uint32)
        text = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
        kept = np.append(True, (data[1:] != 32) | (data[:-1] != 32))[: len(data)]
        kept[chunk.offsets[:-1]] = True  # the space before a text stays, whatever text comes before
        data, text = data[kept], text[kept]
        grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
        inside = text[:-2] == text[2:]
        cells = text[:-2][inside] * bins + (grams[inside] >> np.uint32(32 - bins.bit_length() + 1))
        yield np.bincount(cells, minlength=len(chunk) * bins).reshape(len(chunk), bins)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts, dtype=np.float32) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _document_frequencies(bins: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(bins, np.int64), 0
        for batch in batches:
            for counts in _frequencies(batch.column(0), bins):
                found += (counts > 0).sum(axis=0)
                n += len(counts)
        yield pa.record_batch({"bin": np.arange(-1, bins), "texts": np.append(n, found)})

    return run


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Centroids of unit vectors by cosine, and a cosine that 99.5 % of them exceed to theirs."""
    centroids = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        sums = np.stack([x[nearest == i].sum(axis=0) for i in range(len(centroids))])
        centroids = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids, float(np.quantile((x @ centroids.T).max(axis=1), 0.005))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        text: str = "text",
        language: str = "lang",
        bins: int = 4096,
        per_language: int = 1500,
        clusters: int = 4,
    ) -> LanguageModel:
        """Learn from rows with text and language; others are left out.

        Document frequencies count all of them. Centroids come from about
        ``per_language`` random texts of each language, clustered in one task
        per language. ``bins`` is a power of two. Without any such row nothing
        is learned, and every text is ``und``.
        """
        train = train.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
            F.col(text).alias("text"), F.col(language).cast("string").alias("language")
        )
        totals = train.select("text").mapInArrow(_document_frequencies(bins), "bin long, texts long")
        found = {r.bin: r.n for r in totals.groupBy("bin").agg(F.sum("texts").alias("n")).collect()}  # one row a bin
        weights = np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(bins)])))
        weights = weights.astype(np.float32) + np.float32(0.05)

        def centroids(table: pa.Table) -> pa.Table:
            x = np.concatenate([_vectors(c, weights) for c in _frequencies(table.column("text"), bins)])
            found, limit = _cluster(x, clusters)
            return pa.table(
                {
                    "language": pa.array([table.column("language")[0].as_py()] * len(found)),
                    "centroid": pa.array([c.astype("<f4").tobytes() for c in found], pa.binary()),
                    "least": pa.array([limit] * len(found)),
                }
            )

        learned = sample_rows(train, per_language, "language").groupBy("language")
        rows = learned.applyInArrow(centroids, "language string, centroid binary, least double").collect()
        rows = sorted(rows)
        return cls(
            [r.language for r in rows],
            weights,
            np.array([np.frombuffer(r.centroid, "<f4") for r in rows]).reshape(-1, bins),
            np.array([r.least for r in rows]),
        )

    def predict(self, docs: DataFrame, text: str = "text") -> Column:
        """A struct of ``language``, ``score`` (cosine, 0 to 1) and ``rejected`` for a text column.

        Null texts and texts without a letter are ``und``, with score 0, and rejected.
        """
        nothing = F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
        )
        if not self.languages:
            return nothing
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("language string, score double, rejected boolean")
        def run(texts: pa.Array) -> pa.Array:
            model = shared.value
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for counts in _frequencies(texts, len(model.weights)):
                cosines = _vectors(counts, model.weights) @ model.centroids.T
                best.append(cosines.argmax(axis=1))
                score.append(cosines.max(axis=1).clip(0, 1))
            best, score = np.concatenate(best), np.concatenate(score).astype(float)
            languages = pa.array(model.languages, pa.string()).take(pa.array(best))
            return pa.StructArray.from_arrays(
                [languages, pa.array(score), pa.array(score < model.limits[best])],
                names=["language", "score", "rejected"],
            )

        return F.when(F.col(text).rlike(r"\p{L}"), run(F.col(text))).otherwise(nothing)
