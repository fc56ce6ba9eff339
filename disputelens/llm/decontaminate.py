"""Find benchmark passages in training documents by winnowing.

A window is 13 consecutive words of a benchmark item, or the whole item if it
is shorter. The fingerprint of a window is the smallest hash of its short word
runs; sliding along a text, most neighbouring windows share theirs. Documents
and items are winnowed alike, so a window they share has the same fingerprint
in both, wherever it lies. Fingerprints that also occur in the benchmark are
extended to their full windows, and those are compared by 128-bit keys.

A fixed-size bit table of the benchmark's fingerprints spares the join nearly
all windows of clean text. It lets every true match pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.text import NOT_ALPHANUMERIC, SpanHashes, Words, chunks, mix, sliding_minimum
from disputelens.session import Scratch

#: Words of the runs whose smallest hash is a window's fingerprint.
RUN = 6
#: The bit table has 2**TABLE_BITS bits (half a megabyte).
TABLE_BITS = 22
WINDOW_SCHEMA = "width int, fp long, a long, b long"


def _windows(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and fingerprints of all windows of ``width`` words inside one text."""
    starts = words.within(width)
    run = min(RUN, width)
    low, _ = sliding_minimum(SpanHashes(hashes).windows(run), width - run + 1)
    return starts, low[starts]


def _record(hashes: np.ndarray, starts: np.ndarray, fps: np.ndarray, width: int) -> dict[str, object]:
    return {
        "width": np.full(len(starts), width, np.int32),
        "fp": fps.view(np.int64),
        "a": SpanHashes(hashes).of(starts, starts + width).view(np.int64),
        "b": SpanHashes(mix(hashes), 1).of(starts, starts + width).view(np.int64),
    }


def _cell(fps: np.ndarray) -> np.ndarray:
    return fps >> np.uint64(64 - TABLE_BITS)


def benchmark_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text", width: int = 13) -> DataFrame:
    """The distinct windows of every item: ``item`` (as string) and the window's fingerprint and keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                words = chunk.words(NOT_ALPHANUMERIC, lower=True)
                hashes, items = words.hashes(), batch.column(0)[chunk.rows]
                for size in np.unique(np.minimum(words.counts, width)):
                    if size:
                        starts, fps = _windows(words, hashes, size)
                        own = np.minimum(words.counts, width)[words.text[starts]] == size
                        starts, fps = starts[own], fps[own]
                        of = pa.array(words.text[starts])
                        yield pa.record_batch({"item": items.take(of), **_record(hashes, starts, fps, size)})

    items = benchmark.select(F.col(key).cast("string"), text)
    return items.mapInArrow(run, f"item string, {WINDOW_SCHEMA}").distinct()


def word_count(text: str) -> Column:
    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = [c.words(NOT_ALPHANUMERIC, lower=True).counts for c in chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return run(F.col(text))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Add to every document what it shares with the benchmark.

    ``n_words``; ``n_hit``, the words inside any shared window; ``items``, the
    ids of the items with such windows as sorted strings; ``contaminated``, if
    hit words are at least ``min_share`` of all. Case of A-Z is ignored and
    words are runs of letters and digits. Null and empty texts have no words
    and no hits; items without words match nothing; passages of an item with a
    null id count as hits, though ``items`` can't name it; items that occur
    twice count once. Input columns of these names are replaced.
    """
    spark = docs.sparkSession
    added = ("n_words", "n_hit", "items", "contaminated")
    keyed = docs.select(
        *[c for c in docs.columns if c not in added],
        F.xxhash64(text).alias("_text_a"),
        F.hash(text).alias("_text_b"),
        word_count(text).alias("n_words"),
    )
    with Scratch("contamination") as scratch:
        known = scratch.table(benchmark_windows(benchmark, item_key, item_text, width))
        widths = sorted(r.width for r in known.select("width").distinct().collect())  # at most ``width`` values
        # at most 2**TABLE_BITS cells
        cells = known.select(F.shiftrightunsigned("fp", 64 - TABLE_BITS).alias("cell")).distinct().toPandas()["cell"]
        table = np.zeros(1 << TABLE_BITS, bool)
        table[cells.to_numpy(np.int64)] = True
        shared = spark.sparkContext.broadcast(np.packbits(table))

        def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.unpackbits(shared.value).view(bool)
            for batch in batches:
                keys = [batch.column(k).to_numpy() for k in (1, 2)]
                for chunk in chunks(batch.column(0)):
                    words = chunk.words(NOT_ALPHANUMERIC, lower=True)
                    hashes = words.hashes()
                    for size in widths:
                        starts, fps = _windows(words, hashes, size)
                        hit = np.flatnonzero(bits[_cell(fps)])
                        starts, fps = starts[hit], fps[hit]
                        if len(starts):
                            of = words.text[starts]
                            yield pa.record_batch(
                                {
                                    "text_a": keys[0][chunk.rows][of],
                                    "text_b": keys[1][chunk.rows][of],
                                    "at": (starts - words.first[of]).astype(np.int32),
                                    **_record(hashes, starts, fps, size),
                                }
                            )

        texts = docs.select(text, F.xxhash64(text).alias("text_a"), F.hash(text).alias("text_b"))
        found = texts.mapInArrow(candidates, f"text_a long, text_b int, at int, {WINDOW_SCHEMA}")
        passages = ["width", "fp", "a", "b"]
        # copies of a document are one text from here on
        found = scratch.table(found.join(known.select(*passages).distinct(), passages, "left_semi").distinct())
        of_text = ["text_a", "text_b"]
        covered = found.select(*of_text, F.explode(F.expr("sequence(at, at + width - 1)")).alias("word")).distinct()
        covered = covered.groupBy(*of_text).agg(F.count("*").alias("n_hit"))
        items = found.join(known, passages).select(*of_text, "item").distinct()
        items = items.groupBy(*of_text).agg(F.sort_array(F.collect_list("item")).alias("items"))
        hits = covered.join(items, of_text).withColumnsRenamed({"text_a": "_text_a", "text_b": "_text_b"})
        hits = scratch.result(hits)
    judged = keyed.join(hits, ["_text_a", "_text_b"], "left").drop("_text_a", "_text_b")
    return judged.withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
            "items": F.coalesce("items", F.array().cast("array<string>")),
            "contaminated": F.coalesce((F.col("n_hit") > 0) & (F.col("n_hit") >= min_share * F.col("n_words")), F.lit(False)),
        }
    )
