"""Quality rules for documents and for the hosts they come from.

A document fails on its own when it is too short or mostly repetition. A host
fails when too many of its documents do. Few documents say little about a
host, so its failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves: a host with three bad pages is not
condemned, one with thousands is. The verdict then applies to all documents
of the host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.text import WHITE_SPACE, Chunk, byte_table, chunks, covered, mix
from disputelens.session import cut_lineage

NEWLINE = byte_table([(0x0A, 0x0A)])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CONTINUATION = byte_table([(0x80, 0xBF)])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = np.append(values[order][1:] == values[order][:-1], False)
    found = np.zeros(len(values), bool)
    found[order] = same | np.append(False, same[:-1])
    return found


def _counts(chunk: Chunk) -> np.ndarray:
    """The five counts of every text, in the order of ``COUNTS``."""

    def per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[ends])

    words, lines = chunk.words(), chunk.words(NEWLINE)
    space = WHITE_SPACE[chunk.data]
    own = mix(np.arange(1, len(chunk) + 1, dtype=np.uint64))  # tells the texts of a chunk apart

    hashes = words.hashes()
    starts = words.within(3)
    triples = (hashes[starts] * np.uint64(3) + mix(hashes[starts + 1])) * np.uint64(5) + mix(mix(hashes[starts + 2]))
    repeated = covered(starts[_repeats(triples ^ own[words.text[starts]])], 3, len(words))

    filled = np.append(0, np.cumsum(~space))
    filled = filled[lines.end] > filled[lines.start]
    keys = lines.hashes() ^ own[lines.text]
    later = np.ones(len(lines), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return np.stack(
        [
            words.counts,
            per_text(~space & ~CONTINUATION[chunk.data], chunk.offsets),
            per_text(SYMBOLS[chunk.data], chunk.offsets),
            per_text(later & filled, lines.first),
            per_text(repeated, words.first),
        ]
    )


def text_counts(text: str) -> Column:
    """Words, their characters, symbols, repeated lines and words in repeated word triples, as a struct."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def run(texts: pa.Array) -> pa.Array:
        found = [_counts(c) for c in chunks(texts)] or [np.zeros((5, 0), np.int64)]
        columns = np.concatenate(found, axis=1).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(COUNTS))

    return run(F.col(text))


def host_rates(outcomes: DataFrame, host: str = "host", failed: str = "failed") -> DataFrame:
    """Documents, failures and shrunken failure rate of every host; rows without a host are left out.

    The prior is the beta distribution with the mean and variance of the
    hosts' rates, less the variance that their sizes explain. Hosts that
    differ no more than chance would have it all get the common rate.
    """
    hosts = cut_lineage(
        outcomes.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")),
        "hosts",
    )
    rates = hosts.select("n_docs", "n_failed", (F.col("n_failed") / F.col("n_docs")).alias("rate"))
    prior = rates.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.var_samp("rate").alias("variance"),
        F.avg(1 / F.col("n_docs")).alias("noise"),
    ).first()
    mean = prior["mean"] or 0.0
    spread = mean * (1 - mean)
    between = max((prior["variance"] or 0.0) - spread * (prior["noise"] or 0.0), spread * 1e-6)
    weight = max(spread / between - 1, 0.0) if spread else 0.0
    rate = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumn("failure_rate", rate)


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.6,
) -> DataFrame:
    """Add the text counts, ``base_failed``, ``host_failed`` and ``kept`` to every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in word triples that recur in the
    text. ``host_failed``: the host's shrunken rate of such documents is over
    ``max_host_rate``. Null and empty texts have zero words and fail; a null
    host is no host and has no verdict. Input columns of these names are
    replaced.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    added = [*COUNTS, "base_failed", "host_failed", "kept"]
    counted = docs.select(*[c for c in docs.columns if c not in added], text_counts(text).alias("_counts"))
    counted = counted.select("*", "_counts.*").drop("_counts").withColumn("base_failed", failed)
    rates = host_rates(counted.select(F.col(host).alias("host"), F.col("base_failed").alias("failed")))
    bad = rates.where(F.col("failure_rate") > max_host_rate).select(F.col("host").alias("_host"))
    judged = counted.join(bad, counted[host] == bad["_host"], "left")
    judged = judged.withColumn("host_failed", F.col("_host").isNotNull()).drop("_host")
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
