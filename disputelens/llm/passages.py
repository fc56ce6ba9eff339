"""Remove passages that occur more than once anywhere in a corpus.

Every window of ``width`` consecutive words whose sequence also starts at
another place, in the same text or another, is a repeat, and all words that
a repeat covers are removed. Three passes over the texts find them all:

1. Tasks fill count-min sketches that are merged by cell. A window enters
   through its anchor, the short word run with the smallest hash inside it.
   Equal windows have equal anchors at different places, so an anchor's
   count is never below the window's count, and far fewer anchors than
   windows need a cell. One bit per cell remains: estimated repeated or not.
2. Windows whose anchor is estimated repeated are counted exactly by a
   128-bit key. The aggregate combines copies before the shuffle, so a
   passage on a third of all rows is one row per task. Only windows that
   prove unique go back to their text, which by then has no copy.
3. Each text drops the words under its estimated windows, less the unique ones.

The sketch has a fixed largest size. On a corpus that outgrows it more
windows are counted exactly; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.llm.text import SpanHashes, Words, chunks, covered, mix, sliding_minimum

#: Words of an anchor.
ANCHOR = 8
#: A sketch has two rows of 2**bits cells; a cell block holds 2**BLOCK_BITS of them.
BLOCK_BITS = 20
ROW_MULTIPLIERS = np.array([0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Anchors held in a task before it emits its sketch.
FLUSH = 4_000_000


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows inside one text, the hashes of their distinct anchors, which anchor each has, and word hashes."""
    hashes = words.hashes()
    size = min(ANCHOR, width)
    low, at = sliding_minimum(SpanHashes(hashes).windows(size), width - size + 1)
    starts = words.within(width)
    if not len(starts):
        return starts, low[:0], starts, hashes
    low, at = low[starts], at[starts]
    new = np.append(True, at[1:] != at[:-1])
    return starts, low[new], np.cumsum(new) - 1, hashes


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    return (anchors[None, :] * ROW_MULTIPLIERS[:, None]) >> np.uint64(64 - bits)


def _sketch(width: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def emit(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row, cells in enumerate(np.concatenate(found, axis=1)):
            cells = np.sort(cells)
            if len(cells) > 2:  # a cell need not say more than "twice"
                cells = cells[np.append([True, True], cells[2:] != cells[:-2])]
            blocks = cells >> np.uint64(BLOCK_BITS)
            cuts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))
            parts = np.split((cells & np.uint64((1 << BLOCK_BITS) - 1)).astype("<u4"), cuts[1:])
            yield pa.record_batch(
                {
                    "block": pa.array((np.int64(row) << 40) + blocks[cuts].astype(np.int64)),
                    "cells": pa.array([p.tobytes() for p in parts], pa.binary()),
                }
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                anchors = _anchors(chunk.words(), width)[1]
                if len(anchors):
                    found.append(_cells(anchors, bits))
                    held += len(anchors)
                if held > FLUSH:
                    yield from emit(found)
                    found, held = [], 0
        if found:
            yield from emit(found)

    return run


def _merge(table: pa.Table) -> pa.Table:
    """One bit per cell of a block: set if its summed count is two or more."""
    counts = np.zeros(1 << BLOCK_BITS, np.int64)
    for cells in table.column("cells"):
        counts += np.bincount(np.frombuffer(cells.as_buffer(), "<u4"), minlength=1 << BLOCK_BITS)
    bits = np.packbits(counts > 1).tobytes()
    return pa.table({"block": table.column("block")[:1], "bits": pa.array([bits], pa.binary())})


def _repeated_cells(texts: DataFrame, width: int, bits: int) -> np.ndarray:
    """The merged sketch as bits, two rows of 2**bits cells; its size is fixed by ``bits``."""
    parts = texts.mapInArrow(_sketch(width, bits), "block long, cells binary")
    merged = parts.groupBy("block").applyInArrow(_merge, "block long, bits binary")
    sketch = np.zeros((2, 1 << max(0, bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row.block >> 40, row.block & ((1 << 40) - 1)] = np.frombuffer(row.bits, np.uint8)
    return sketch.reshape(2, -1)


def _estimated(words: Words, width: int, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the windows that the sketch estimates repeated, and all word hashes."""
    starts, anchors, which, hashes = _anchors(words, width)
    bits = int(sketch.shape[1] * 8).bit_length() - 1
    hit = np.ones(len(anchors), bool)
    for row, cells in zip(sketch, _cells(anchors, bits), strict=True):
        hit &= (row[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return starts[hit[which]], hashes


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", width: int = 35, max_sketch_bits: int = 30
) -> DataFrame:
    """Drop every word covered by a ``width``-word window that also starts elsewhere.

    Returns ``docs`` with ``text`` shortened (white space after a removed word
    goes with it), ``n_words`` (words before) and ``n_removed``; columns of
    these names in the input are replaced. A null text stays null with no
    words; texts of fewer than ``width`` words stay as they are; repeated rows
    lose all shared windows, as each is a copy of the other. The sketch takes
    at most 2 * 2**max_sketch_bits bits on the driver and in each task.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # about one anchor per 14 words of six bytes, and four cells for each
    anchors = size / 6 * 2 / max(2, width - ANCHOR + 2)
    bits = min(max_sketch_bits, max(BLOCK_BITS, int(4 * anchors).bit_length()))
    shared = spark.sparkContext.broadcast(_repeated_cells(docs.select(text), width, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(k).to_numpy() for k in (1, 2)]
            for chunk in chunks(batch.column(0)):
                words = chunk.words()
                starts, hashes = _estimated(words, width, shared.value)
                if not len(starts):
                    continue
                of = words.text[starts]
                second = SpanHashes(mix(hashes), 1).of(starts, starts + width)
                yield pa.record_batch(
                    {
                        "a": SpanHashes(hashes).of(starts, starts + width).view(np.int64),
                        "b": second.view(np.int64),
                        "text_a": keys[0][chunk.rows][of],
                        "text_b": keys[1][chunk.rows][of],
                        "at": (starts - words.first[of]).astype(np.int32),
                    }
                )

    keyed = docs.select("*", F.xxhash64(text).alias("_text_a"), F.hash(text).alias("_text_b"))
    windows = keyed.select(text, "_text_a", "_text_b").mapInArrow(
        candidates, "a long, b long, text_a long, text_b int, at int"
    )
    unique = (
        windows.groupBy("a", "b")
        .agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("text_a", "text_b", "at")])
        .where("n = 1")
        .groupBy(F.col("text_a").alias("_text_a"), F.col("text_b").alias("_text_b"))
        .agg(F.collect_list("at").alias("_unique"))
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def shorten(texts: pa.Array, unique: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for chunk in chunks(texts):
            words = chunk.words()
            starts, _ = _estimated(words, width, shared.value)
            own = unique[chunk.rows]
            lengths = pc.fill_null(pc.list_value_length(own), 0).to_numpy()
            at = np.repeat(words.first[:-1], lengths) + own.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            drop = covered(np.setdiff1d(starts, at), width, len(words))
            total = np.append(0, np.cumsum(drop))[words.first]
            n_words.append(words.counts)
            n_removed.append(np.diff(total))
            # a word's bytes and the white space up to the next word or the text's end
            ends = np.minimum(np.append(words.start[1:], len(chunk.data)), words.offsets[words.text + 1])
            gone = np.cumsum(
                np.bincount(words.start[drop], minlength=len(chunk.data) + 1)
                - np.bincount(ends[drop], minlength=len(chunk.data) + 1)
            )[:-1].astype(bool)
            offsets = np.append(0, np.cumsum(~gone))[chunk.offsets]
            kept.append(
                pa.LargeStringArray.from_buffers(
                    len(chunk), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chunk.data[~gone].tobytes())
                )
            )
        if not kept:
            return pa.array([], pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))
        new = pa.concat_arrays(kept).cast(pa.string())
        return pa.StructArray.from_arrays(
            [new, pa.array(np.concatenate(n_words)), pa.array(np.concatenate(n_removed))],
            names=["text", "n_words", "n_removed"],
        )

    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = keyed.join(unique, ["_text_a", "_text_b"], "left").withColumn("_new", shorten(text, "_unique"))
    return joined.select(
        *[F.when(F.col(text).isNotNull(), F.col("_new.text")).alias(text) if c == text else F.col(c) for c in others],
        "_new.n_words",
        "_new.n_removed",
    )
