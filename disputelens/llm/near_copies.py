"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the text's
word shingles have it set in their XXH64 hash. Texts whose fingerprints differ
in at most three bits are linked, and chains of links form a group.

Links are found without comparing all pairs. Three differing bits over the
two 32-bit halves leave one half with at most one, so the two fingerprints
agree on that half after deleting one bit. Each distinct fingerprint is
indexed under both halves, whole and with every single bit deleted; entries
that meet under a key are verified on all 64 bits. A crowded key is divided by
the bytes of the other half, of which three differing bits leave one equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.text import Words, chunks
from disputelens.operators.graph import connected_components
from disputelens.session import Scratch, cut_lineage

#: The five primes of XXH64.
P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many spans of a byte array at once; those of 32 bytes and more go to the xxhash library."""
    size = end - start
    h = np.uint64(seed) + P5 + size.astype(np.uint64)
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,)).copy()
    short = size < 32
    for lane in range(3):
        i = np.flatnonzero(short & (size >= 8 * lane + 8))
        k = _rotate(eights[start[i] + 8 * lane] * P2, 31) * P1
        h[i] = _rotate(h[i] ^ k, 27) * P1 + P4
    at = start + (size & ~7)
    i = np.flatnonzero(short & (size & 4 > 0))
    h[i] = _rotate(h[i] ^ ((eights[at[i]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at = start + (size & ~3)
    for byte in range(3):
        i = np.flatnonzero(short & (size & 3 > byte))
        h[i] = _rotate(h[i] ^ (data[at[i] + byte] * P5), 11) * P1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    h ^= h >> np.uint64(32)
    i, whole = np.flatnonzero(~short), memoryview(np.ascontiguousarray(data))
    h[i] = [xxhash.xxh64_intdigest(whole[a:b], seed) for a, b in zip(start[i], end[i], strict=True)]
    return h


def _joined(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words with one space after each, and where each starts and ends."""
    size = words.end - words.start
    end = np.cumsum(size + 1) - 1
    data = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    to = np.repeat(end - words.end, size)
    source = np.arange(len(to)) + np.repeat(words.start - np.append(0, np.cumsum(size)[:-1]), size)
    data[source + to] = words.data[source]
    return data, end - size, end


def _fingerprints(words: Words, shingle: int) -> np.ndarray:
    data, start, end = _joined(words)
    n = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    begins = np.cumsum(n) - n
    first = np.arange(n.sum()) + np.repeat(words.first[:-1] - begins, n)
    last = np.minimum(first + shingle, np.repeat(words.first[1:], n)) - 1
    bits = np.unpackbits(xxh64(data, start[first], end[last]).astype(">u8").view(np.uint8))
    out = np.zeros(len(n), np.uint64)
    if not len(bits):
        return out
    # add bits as bytes, eight to a word, in blocks of 255 rows at most so that no byte overflows
    full = np.flatnonzero(n)
    blocks = (n[full] + 254) // 255
    inner = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    sums = np.add.reduceat(bits.view(np.uint64).reshape(-1, 8), np.repeat(begins[full], blocks) + 255 * inner)
    totals = np.add.reduceat(sums.view(np.uint8).reshape(-1, 64).astype(np.int64), np.cumsum(blocks) - blocks)
    out[full] = np.packbits(totals * 2 > n[full, None], axis=1).view(">u8")[:, 0]
    return out


def simhash(text: str, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a long; zero for null and for texts without words."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = [_fingerprints(c.words(lower=True), shingle) for c in chunks(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return run(F.col(text))


def link_fingerprints(prints: DataFrame, max_bits: int = 3, crowd: int = 500) -> DataFrame:
    """Pairs of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` (three at most) bits.

    Keys with more than ``crowd`` entries are divided; a pair found under several keys is repeated.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one deleted bit find at most three differing bits")
    # entries 0 to 32 are of the low half, 33 to 65 of the high half; the last of each is the whole half
    entries = (
        prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("entry"))
        .withColumn("half", F.expr("shiftrightunsigned(fp, 32 * (entry div 33)) & 4294967295L"))
        .withColumn("mask", F.expr("if(entry % 33 = 32, 0L, shiftleft(1L, entry % 33))"))
        .selectExpr(
            "fp",
            "shiftleft(cast(entry as long), 32) | (half & ~mask) as key",
            "half & mask <> 0 as set",
            "mask = 0 as whole",
            "shiftrightunsigned(fp, 32 - 32 * (entry div 33)) & 4294967295L as other",
        )
    )
    crowded = entries.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowd)
    # stored first, so that Spark knows its size when it plans the join
    crowded = cut_lineage(crowded.select("key", F.lit(True).alias("crowded")), "crowded_keys")
    # a part is the number of a byte and its value
    parts = F.expr("if(crowded, transform(sequence(0, 3), i -> 256L * i + (shiftright(other, 8 * i) & 255L)), array(-1L))")
    entries = entries.join(crowded, "key", "left").withColumn("part", F.explode(parts))
    # Spark takes the 66 entries of a fingerprint for one row, so it would broadcast far more than its limit
    left = entries.where("not set").select("key", "part", F.col("fp").alias("src")).hint("merge")
    right = entries.where("set or whole").select("key", "part", F.col("fp").alias("dst"), "whole")
    close = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits
    once = ~F.col("whole") | (F.col("src") < F.col("dst"))
    return left.join(right, (left.key == right.key) & (left.part == right.part) & close & once).select("src", "dst")


def near_copy_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """The group of every document: ``key``, ``fingerprint`` (long), ``component_id`` and ``group``.

    ``component_id`` is the smallest key in the group. ``group`` is one of the
    group's fingerprints and tells groups apart even where keys repeat. One
    row per input row.
    Null texts and texts without words share fingerprint zero, which links
    like any other; a shorter text than a shingle is one shingle; null keys
    never name a group unless all its keys are null.
    """
    with Scratch("near_copies") as scratch:
        prints = scratch.table(docs.select(F.col(key).alias("id"), simhash(text, shingle).alias("fp")))
        # copies of a text are one fingerprint from here on
        distinct = scratch.table(prints.groupBy("fp").agg(F.min("id").alias("first")))
        groups = connected_components(link_fingerprints(distinct, max_bits))
        labelled = distinct.join(groups.select(F.col("id").alias("fp"), "component"), "fp", "left").withColumn(
            "component", F.coalesce("component", "fp")
        )
        smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
        names = labelled.join(smallest, "component").select("fp", "component_id", F.col("component").alias("group"))
        return scratch.result(
            prints.join(names, "fp").select(
                F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id", "group"
            )
        )


def keep_one_per_group(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest key, or one without a key if all lack it.

    Different texts under one key are judged apart. Rows that repeat both key
    and fingerprint are one document, of which one row stays.
    """
    groups = near_copy_groups(docs, key, text, shingle, max_bits)
    first = F.min(F.struct(F.col(key).isNull(), F.col(key).alias("key"), F.col("fingerprint").alias("fp")))
    kept = groups.groupBy("group").agg(first.alias("first")).select("first.key", "first.fp")
    marked = docs.withColumn("_fingerprint", simhash(text, shingle))
    same = marked[key].eqNullSafe(kept["key"]) & marked["_fingerprint"].eqNullSafe(kept["fp"])
    return marked.join(kept, same, "left_semi").dropDuplicates([key, "_fingerprint"]).drop("_fingerprint")
