"""Periodic runs against a search that tries every period at every word, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from disputelens.llm.periodic_runs import collapse_runs, describe_runs, find_runs
from disputelens.llm.text import chunks


def plain_runs(words: list[str], min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // min_periods + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_length, min_periods * q):
                found.setdefault((i, j - i + q), q)  # periods rise, so the smallest stays
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_text(pick: random.Random) -> str:
    """Made-up words with stretches that repeat, some broken by a changed word, some nested."""
    words: list[str] = []
    for _ in range(pick.randint(1, 5)):
        words += [pick.choice("abcdefgh") for _ in range(pick.randint(0, 30))]
        unit = [pick.choice("abc") for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 10, 13, 14, 20, 33, 60]))]
        if pick.random() < 0.3:
            unit = unit * 3 + ["z"]
        stretch = (unit * 9)[: int(len(unit) * pick.uniform(2, 6)) + pick.randint(0, 20)]
        if pick.random() < 0.3:
            stretch[pick.randrange(len(stretch))] = "broken"
        words += stretch
    return " ".join(words)


def test_runs_match_brute_force_on_random_texts():
    pick = random.Random(5)
    texts = [periodic_text(pick) for _ in range(400)]
    for chunk in chunks(pa.array(texts), 20_000):
        words = chunk.words()
        of, start, length, period = find_runs(words)
        got = list(zip(of.tolist(), (start - words.first[of]).tolist(), length.tolist(), period.tolist(), strict=True))
        assert got == [(i, *r) for i, t in enumerate(texts[chunk.rows]) for r in plain_runs(t.split())]


def test_self_similar_text_has_no_false_runs():
    word = "0"
    for _ in range(12):
        word += word.translate(str.maketrans("01", "10"))
    (chunk,) = chunks(pa.array([" ".join(word), " ".join("ab" * 3000)]))
    of, start, length, period = find_runs(chunk.words())
    assert (of.tolist(), length.tolist(), period.tolist()) == ([1], [6000], [2])
    assert np.array_equal(start, [4096])


def test_collapsing_odd_texts(spark):
    texts = [None, "", " \n", "one", "a " * 24, "a " * 23, "x\ty\n" * 40 + "end", "w" * 9000, "a b c " * 5000, "a " * 24]
    rows = [(i, t, -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(3)
    got = {r.doc_id: r.found for r in docs.select("doc_id", collapse_runs(docs).alias("found")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if i != 8 else [(0, 15000, 3)]
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {w for s, n, q in runs for w in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for n, w in enumerate(words) if n not in gone)


def test_description_of_the_best_run(spark):
    text = "a b " * 12 + "- " + "c d " * 12 + "- " + "e f g " * 9
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in describe_runs(docs).collect()}
    assert got[1][1:6] == (3, 0, 24, 2, 12000)
    assert got[2][1:6] == got[3][1:6] == (0, None, None, None, None)
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == got[2].runs_sha256
    assert describe_runs(docs.where("false")).count() == 0
