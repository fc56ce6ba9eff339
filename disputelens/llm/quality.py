"""Document quality by logistic regression over hashed word n-grams.

Features are words, pairs of neighbouring words and runs of punctuation,
hashed to a fixed number of weights. A word followed by itself counts as one
common pair, whatever the word, and having no words and punctuation is a feature too. Weights are learned by follow-the-regularised-
leader updates, which keep those of rare features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.samples import sample_rows
from disputelens.llm.text import Chunk, byte_table, chunks, mix

NOT_WORD = byte_table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
NOT_PUNCTUATION = ~byte_table([(0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)])
SAME_AGAIN = np.uint64(0x5851F42D4C957F2D)
NOTHING = np.uint64(0x14057B7EF767814F)


def _features(chunk: Chunk, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of the texts: text, feature and value, in order; values of a text have length one."""
    words, marks = chunk.words(NOT_WORD), chunk.words(NOT_PUNCTUATION)
    hashes, starts = words.hashes(), words.within(2)
    pairs = np.where(hashes[starts] == hashes[starts + 1], SAME_AGAIN, mix(hashes[starts] * np.uint64(3) + hashes[starts + 1]))
    blank = np.flatnonzero(words.counts + marks.counts == 0)
    grams = np.concatenate([hashes, pairs, marks.hashes(2), np.full(len(blank), NOTHING)]) >> np.uint64(64 - bits)
    text = np.concatenate([words.text, words.text[starts], marks.text, blank])
    cells, counts = np.unique(text << bits | grams.astype(np.int64), return_counts=True)
    text, value = cells >> bits, np.sqrt(counts)
    norm = np.sqrt(np.bincount(text, counts, len(chunk)))
    return text, cells & ((1 << bits) - 1), value / norm[text]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    bits: int

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        text: str = "text",
        label: str = "quality",
        sample: int = 12_000,
        bits: int = 18,
        epochs: int = 3,
        alpha: float = 0.5,
        beta: float = 1.0,
        l1: float = 0.02,
        l2: float = 0.01,
    ) -> QualityModel:
        """Learn from about ``sample`` random rows with a label 0 or 1; n-grams are hashed to ``bits`` bits.

        Null texts count as empty.
        """

        def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for chunk in chunks(rows.column(0)):
                    of, features, values = _features(chunk, bits)
                    cuts = np.searchsorted(of, np.arange(1, len(chunk)))
                    yield pa.record_batch(
                        {
                            "label": rows.column(1)[chunk.rows],
                            "features": pa.array([x.astype("<u4").tobytes() for x in np.split(features, cuts)]),
                            "values": pa.array([x.astype("<f2").tobytes() for x in np.split(values, cuts)]),
                        }
                    )

        labelled = train.where(F.col(label).isin(0, 1))
        rows = sample_rows(labelled.select(text, F.col(label).cast("int")), sample, text=text)
        rows = rows.mapInArrow(featurise, "label int, features binary, values binary").toArrow()
        labels = rows.column("label").to_numpy()
        features, values = rows.column("features"), rows.column("values")

        # one more weight for the bias, which is not regularised
        z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)
        penalty = np.append(np.full(1 << bits, l1), 0.0)

        def current(i: np.ndarray | slice) -> np.ndarray:
            kept = np.maximum(np.abs(z[i]) - penalty[i], 0)
            return -np.sign(z[i]) * kept / ((beta + np.sqrt(n[i])) / alpha + l2)

        random = np.random.default_rng(1)
        for _ in range(epochs):
            for row in random.permutation(len(labels)):
                i = np.append(np.frombuffer(features[row].as_py(), "<u4"), 1 << bits).astype(np.int64)
                x = np.append(np.frombuffer(values[row].as_py(), "<f2").astype(float), 1.0)
                w = current(i)
                g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[row]) * x
                squares = n[i] + g * g
                z[i] += g - (np.sqrt(squares) - np.sqrt(n[i])) / alpha * w
                n[i] = squares
        weights = current(slice(None))
        return cls(weights[:-1].astype(np.float32), float(weights[-1]), bits)

    def score(self, docs: DataFrame, text: str = "text") -> Column:
        """The chance of label 1 for a text column; null and empty texts score like those learned from."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def run(texts: pa.Array) -> pa.Array:
            model, found = shared.value, [np.zeros(0)]
            for chunk in chunks(texts):
                of, features, values = _features(chunk, model.bits)
                sums = np.bincount(of, model.weights[features] * values, len(chunk))
                found.append(1 / (1 + np.exp(-np.clip(model.bias + sums, -30, 30))))
            return pa.array(np.concatenate(found))

        return run(F.col(text))
