"""Token ids packed into full rows for training, as binary matrices.

Documents are encoded, split where they exceed a row, and packed by
best-fit decreasing: from the longest segment to the shortest, each goes to
the row with the least free space that still holds it. A segment tree over
free-space sizes finds that row in a few steps. Every task packs its own
documents in blocks of bounded size, so no step sees the whole corpus.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: How the byte-level ranks files split text before merging, given parts that ``CUT`` ends. A run of the control
#: characters 1C to 1F begins a new token, together with a space before it.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[\x1C-\x1F]*[^\s\p{L}\p{N}\x1C-\x1F]+| ?[\x1C-\x1F]+|\s+"
#: The last of several white-space characters belongs to what follows. Cutting the text before it costs much less than
#: looking ahead in the pattern, and has no limit on their number.
CUT = re.compile(r"[^\S\x1C-\x1F](?=[^\S\x1C-\x1F][\S\x1C-\x1F])")

SCHEMA = """ids binary, positions binary, n_rows int, row_length int, segment_ends array<int>,
            documents array<long>, document_offsets array<long>"""


def load_ranks(path: str) -> dict[bytes, int]:
    with open(os.fspath(path), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> Callable[[str], array]:
    """A function that gives the token ids of a text."""
    encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def run(text: str) -> array:
        ids, start = array("I"), 0
        for cut in CUT.finditer(text):
            ids.extend(encode(text[start : cut.end()]))
            start = cut.end()
        ids.extend(encode(text[start:]))
        return ids

    return run


class FreeSpace:
    """Open rows by free space; finds the least space of at least a given size."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the free space and number of the tightest row that holds ``size``."""
        node = size + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        space = node - self.leaves
        self._add(space, -1)
        return space, self.rows[space].pop()


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of segment numbers; the segments of a row have at most ``length`` tokens together."""
    rows: list[list[int]] = []
    free = FreeSpace(length)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        space, row = free.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if space > size:
            free.put(space - size, row)
    return rows


def pack_tokens(
    docs: DataFrame,
    ranks_file: str,
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    rows: int = 64,
    block_tokens: int = 4_000_000,
) -> DataFrame:
    """Encode and pack all texts; returns matrices of up to ``rows`` rows of ``length`` tokens.

    ``ids`` and ``positions`` are little-endian unsigned 32-bit matrices, row by
    row; positions count from zero in every segment. ``segment_ends`` are the
    cumulative lengths of all segments of the matrix, starting at 0, where the
    padding that fills a row is a segment too. ``documents`` and
    ``document_offsets`` name the document of every segment and the segment's
    first token in it; padding has a null document and offset -1.

    Every document ends with the id after the last rank; padding repeats it.
    Null texts are left out, empty ones are that end alone. A null key stays
    null. Documents that repeat are packed each time. ``block_tokens`` are
    held and packed at once; a longer document is a block of its own.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(ranks_file))
    end = max(ranks.value.values()) + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[int | None]]]:
        encode = encoder(ranks.value)
        tokens, keys, held = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(value.as_py())
                ids.append(end)
                tokens.append(np.array(ids, "<u4"))
                keys.append(name)
                held += len(ids)
                if held >= block_tokens:
                    yield tokens, keys
                    tokens, keys, held = [], [], 0
        if tokens:
            yield tokens, keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, keys in blocks(batches):
            parts = [(d, at) for d, t in enumerate(tokens) for at in range(0, len(t), length)]
            sizes = np.array([min(length, len(tokens[d]) - at) for d, at in parts])
            packed = best_fit(sizes, length)
            for first in range(0, len(packed), rows):
                some = packed[first : first + rows]
                ids = np.full(len(some) * length, end, "<u4")
                ends, names, offsets = [0], [], []
                for n, row in enumerate(some, 1):
                    for part in row:
                        d, at = parts[part]
                        ids[ends[-1] : ends[-1] + sizes[part]] = tokens[d][at : at + length]
                        ends.append(ends[-1] + int(sizes[part]))
                        names.append(keys[d])
                        offsets.append(at)
                    if ends[-1] < n * length:
                        ends.append(n * length)
                        names.append(None)
                        offsets.append(-1)
                starts = np.array(ends)
                positions = (np.arange(len(ids)) - np.repeat(starts[:-1], np.diff(starts))).astype("<u4")
                yield pa.record_batch(
                    {
                        "ids": pa.array([ids.tobytes()], pa.binary()),
                        "positions": pa.array([positions.tobytes()], pa.binary()),
                        "n_rows": pa.array([len(some)], pa.int32()),
                        "row_length": pa.array([length], pa.int32()),
                        "segment_ends": pa.array([ends], pa.list_(pa.int32())),
                        "documents": pa.array([names], pa.list_(pa.int64())),
                        "document_offsets": pa.array([offsets], pa.list_(pa.int64())),
                    }
                )

    rows_with_text = docs.where(docs[text].isNotNull())
    return rows_with_text.select(rows_with_text[key].cast("long"), text).mapInArrow(run, SCHEMA)
