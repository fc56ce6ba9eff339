"""Encode text with the pieces of a SentencePiece model, and decode it again.

The best segmentation of a word has the highest sum of piece scores. Its
forward scores depend only on the characters so far, so words are taken in
sorted order, a depth-first walk over their trie: each word keeps the forward
scores of the prefix it shares with the one before and computes the rest.
Pieces never reach over the start of a word, so the best segmentation of a
text is that of its words, each computed once per batch of texts.

Decoding gives the text back exactly: characters without a piece are spelled
in byte pieces.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Spaces belong to the start of the word after them.
WORD = re.compile(" +[^ ]*|[^ ]+")
#: Ids that are spelled out at once.
DECODED = 250_000


def encode_by_word(
    texts: list[list[str]], encode: Callable[[list[str]], Iterable[list[int]]]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts given as words, each distinct word once and in sorted order.

    Returns the ids of all texts in one array, and the offset of each text.
    """
    distinct = sorted(set(chain.from_iterable(texts)))
    place = dict(zip(distinct, range(len(distinct)), strict=True))
    flat, size = array("i"), array("q")
    for ids in encode(distinct):
        flat.extend(ids)
        size.append(len(ids))
    flat, size = np.array(flat, np.int32), np.array(size, np.int64)
    words = np.fromiter(map(place.__getitem__, chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
    begins, n = (np.cumsum(size) - size)[words], size[words]
    ends = np.append(0, np.cumsum(n))
    ids = flat[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], n)]
    return ids, ends[np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)]


@dataclass
class PieceModel:
    """Pieces with their id and score, the first of the 256 byte pieces, and the bytes of every id."""

    pieces: dict[str, tuple[float, int]]
    first_byte: int
    spelled: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file, which must have byte pieces.

        A file of merge ranks instead of log-probabilities (whole numbers) gets
        scores by Zipf's law: the piece of rank r has probability ~ 1 / r.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
        ids = range(model.vocab_size())
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = [model.get_score(i) for i in normal]
        if all(s == int(s) for s in scores):
            scores = [-math.log(rank) - math.log(math.log(len(normal) + 2)) for rank in range(1, len(normal) + 1)]
        texts = [model.id_to_piece(i).replace("▁", " ") for i in normal]
        spelled = [b""] * len(ids)
        for i, t in zip(normal, texts, strict=True):
            spelled[i] = t.encode()
        first = model.piece_to_id("<0x00>")
        if not model.is_byte(first):
            raise ValueError(f"{path} has no byte pieces, so some texts could not be encoded")
        for byte in range(256):
            spelled[first + byte] = bytes([byte])
        return cls({t: (s, i) for t, s, i in zip(texts, scores, normal, strict=True)}, first, spelled)


class Encoder:
    def __init__(self, model: PieceModel):
        self.model = model
        self.unknown = min(s for s, _ in model.pieces.values()) - 10
        # a trie of the pieces read backwards; the entry "" holds score and id of the piece that ends there
        self.endings: dict = {}
        for piece, entry in model.pieces.items():
            node = self.endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = entry

    def words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of distinct words given in sorted order."""
        endings, first_byte, unknown = self.endings, self.model.first_byte, self.unknown
        score, back, ids = [0.0], [0], [-1]
        before = ""
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del score[shared + 1 :], back[shared + 1 :], ids[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best, start, piece = score[end - 1] + unknown, end - 1, -1
                node, at = endings.get(word[end - 1]), end - 1
                while node is not None:
                    if "" in node:
                        value, number = node[""]
                        value += score[at]
                        if value >= best:
                            best, start, piece = value, at, number
                    if not at:
                        break
                    at -= 1
                    node = node.get(word[at])
                score.append(best)
                back.append(start)
                ids.append(piece)
            path, end = [], len(word)
            while end:
                if ids[end] >= 0:
                    path.append(ids[end])
                else:
                    path.extend(first_byte + b for b in reversed(word[end - 1].encode()))
                end = back[end]
            path.reverse()
            yield path
            before = word

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset of each text."""
        return encode_by_word([WORD.findall(f" {t}") if t else [] for t in texts], self.words)


def encode(spark: SparkSession, model_file: str, text: str = "text", batch_words: int = 800_000) -> Column:
    """Piece ids of a text column; null stays null, an empty text has none.

    ``batch_words`` bounds the distinct words held at once, about six
    characters each; a longer text is encoded by itself.
    """
    shared = spark.sparkContext.broadcast(PieceModel.load(model_file))

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoder = Encoder(shared.value)
        values = texts.to_pylist()
        parts, row = [], 0
        while row < len(values):
            last, held = row, 0
            while last < len(values) and (held < 6 * batch_words or last == row):
                held += len(values[last] or "")
                last += 1
            ids, offsets = encoder.texts([v or "" for v in values[row:last]])
            missing = pa.array([v is None for v in values[row:last]])
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids), mask=missing))
            row = last
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # keeps Spark from encoding again for each use of the column
    return run.asNondeterministic()(F.col(text))


def decode(spark: SparkSession, model_file: str, ids: str = "ids") -> Column:
    """The text of a column of piece ids; null stays null, and ids that spell no valid text give replacement characters."""
    spelled = PieceModel.load(model_file).spelled
    size = np.array([len(x) for x in spelled], np.int64)
    shared = spark.sparkContext.broadcast((np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(size) - size, size))

    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        parts, row = [pa.array([], pa.string())], 0
        ends = np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy())
        while row < len(rows):
            # whole texts of so many ids together, or one that is longer
            before = ends[row - 1] if row else 0
            last = max(row + 1, int(np.searchsorted(ends, before + DECODED, "right")))
            parts.append(_spell(rows[row:last], *shared.value))
            row = last
        return pa.concat_arrays(parts)

    return run(F.col(ids))


def _spell(rows: pa.Array, data: np.ndarray, begins: np.ndarray, size: np.ndarray) -> pa.Array:
    ids = rows.flatten().to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(size[ids]))
    source = np.arange(ends[-1]) + np.repeat(begins[ids] - ends[:-1], size[ids])
    data = data[source]
    offsets = ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rows), 0).to_numpy()))]
    # the space that marks the first word of a text is not part of it
    first = offsets[:-1][offsets[1:] > offsets[:-1]]
    kept = np.ones(len(data), bool)
    kept[first[data[first] == 32]] = False
    offsets = np.append(0, np.cumsum(kept))[offsets].astype(np.int64)
    missing = pa.py_buffer(np.packbits(rows.is_valid().to_numpy(zero_copy_only=False), bitorder="little").tobytes())
    buffers = [missing, pa.py_buffer(offsets), pa.py_buffer(data[kept].tobytes())]
    texts = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if t is None else t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
