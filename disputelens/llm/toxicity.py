"""Toxic documents and the sentences that make them so.

Labels are known for documents, not sentences. Each sentence gets a score from
its words by logistic regression, and the document's score is that at least
one sentence is toxic: one minus the product of the sentences' chances not to
be (noisy-or). Training pushes this score towards the document's label, which
lets the few sentences that explain a toxic label take the blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.samples import sample_rows
from disputelens.llm.text import NOT_ALPHANUMERIC, Chunk, Words, chunks

SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


def _sentences(chunk: Chunk, bits: int) -> tuple[Words, np.ndarray, np.ndarray]:
    """Sentences, and the features of all their words with the sentence of each.

    A word counts by itself and by its first four bytes, which its other forms share.
    """
    words, sentences = chunk.words(NOT_ALPHANUMERIC, lower=True), chunk.words(SENTENCE_END)
    features = np.stack([words.hashes(), words.hashes(1, prefix=4)], axis=1).ravel() >> np.uint64(64 - bits)
    return sentences, features.astype(np.int64), np.repeat(np.searchsorted(sentences.start, words.start, "right") - 1, 2)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    bits: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        text: str = "text",
        label: str = "toxic",
        sample: int = 12_000,
        bits: int = 18,
        epochs: int = 8,
        batch: int = 200,
        rate: float = 0.5,
    ) -> ToxicityModel:
        """Learn from about ``sample`` random rows with a label 0 or 1; words are hashed to ``bits`` bits."""

        def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for chunk in chunks(rows.column(0)):
                    sentences, features, of = _sentences(chunk, bits)
                    # words of a text in order, with the sentence counted from the text's first
                    text_of = sentences.text[of]
                    cuts = np.searchsorted(text_of, np.arange(1, len(chunk)))
                    local = of - sentences.first[text_of]
                    yield pa.record_batch(
                        {
                            "label": rows.column(1)[chunk.rows],
                            "words": pa.array([x.astype("<u4").tobytes() for x in np.split(features, cuts)]),
                            "sentence": pa.array([x.astype("<u4").tobytes() for x in np.split(local, cuts)]),
                        }
                    )

        labelled = train.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
        rows = sample_rows(labelled.select(text, F.col(label).cast("int")), sample, text=text)
        rows = rows.mapInArrow(featurise, "label int, words binary, sentence binary").toArrow()
        labels = rows.column("label").to_numpy().astype(float)
        words, places = ([np.frombuffer(x.as_py(), "<u4") for x in rows.column(c)] for c in ("words", "sentence"))

        weights, bias = np.zeros(1 << bits), -6.0
        squares, bias_squares = np.full(1 << bits, 4.0), 4.0  # a rare word moves little
        random = np.random.default_rng(1)
        for _ in range(epochs):
            for some in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
                if not len(some):
                    continue
                counts = np.array([places[i][-1] + 1 if len(places[i]) else 1 for i in some], np.int64)
                first = np.cumsum(counts) - counts
                feature = np.concatenate([words[i] for i in some])
                sentence = np.concatenate([places[i] + f for i, f in zip(some, first, strict=True)])
                p = _logistic(bias + np.bincount(sentence, weights[feature], counts.sum()))
                clean = np.exp(np.add.reduceat(np.log1p(-p), first))
                # slope of the log-likelihood in each sentence's logit
                blame = np.where(labels[some] > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)
                slope = p * np.repeat(blame, counts)
                used, at = np.unique(feature, return_inverse=True)
                g = np.bincount(at, slope[sentence])
                squares[used] += g * g
                weights[used] += rate * g / np.sqrt(squares[used])
                bias_squares += slope.sum() ** 2
                bias += 0.1 * rate * slope.sum() / np.sqrt(bias_squares)
        return cls(weights.astype(np.float32), float(bias), bits)

    def score(self, docs: DataFrame, text: str = "text", offending: float = 0.5) -> Column:
        """A struct of ``score`` (0 to 1) and ``sentences``, those that score ``offending`` or more.

        Null and empty texts have no sentence and score 0.
        """
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("score double, sentences array<string>")
        def run(texts: pa.Array) -> pa.Array:
            model = shared.value
            scores, found, counts = [np.zeros(0)], [], [np.zeros(1, np.int64)]
            for chunk in chunks(texts):
                sentences, features, of = _sentences(chunk, model.bits)
                filled = np.bincount(of, minlength=len(sentences)) > 0
                p = _logistic(model.bias + np.bincount(of, model.weights[features], len(sentences))) * filled
                clean = np.append(0, np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12))))[sentences.first]
                scores.append(1 - np.exp(np.diff(clean)))
                bad = p >= offending
                counts.append(np.bincount(sentences.text[bad], minlength=len(chunk)))
                for a, b in zip(sentences.start[bad], sentences.end[bad], strict=True):
                    found.append(chunk.data[a:b].tobytes().decode(errors="replace").strip())
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(found, pa.string())
            )
            return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), lists], names=["score", "sentences"])

        return run(F.col(text))
