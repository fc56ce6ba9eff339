"""Shares of sources and copies of documents, on made-up sizes."""

from __future__ import annotations

import random
import re

import pytest

from disputelens.llm.mixing import mix_sources, plan_mix


def plain_targets(sizes: dict[str | None, int], weights=(5, 2, 1), most: int = 3) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        unit = left / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and weight[s] * unit > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * unit for s in names}
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(8)
    rows = [(i, "w " * int(pick.lognormvariate(3, 1.2)), pick.choice("aaaabbcdé")) for i in range(4000)]
    rows += [(4000, None, "d"), (4001, "", None), (4002, "one two", None), (4003, " \t\n", "empty"), (4004, "long " * 9000, "b")]
    return spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, source string, size int").repartition(5)


def test_targets_and_copies(docs):
    texts = {r.doc_id: r for r in docs.collect()}
    got = plan_mix(docs).collect()
    assert len(got) == len(texts)
    sizes: dict = {}
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    expected = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert [r.target for r in own] == pytest.approx([expected[source]] * len(own))
        rate = expected[source] / size if size else 0
        assert {r.copies for r in own} <= {int(rate), int(rate) + 1} and max(r.copies for r in own) <= 3
        taken = sum(r.size * r.copies for r in own)
        longest = max(r.size for r in own)
        assert abs(taken - expected[source]) <= 0.03 * expected[source] + longest
    assert sum(expected.values()) == pytest.approx(sum(sizes.values()))
    again = {(r.doc_id, r.copies) for r in plan_mix(docs.repartition(2)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}


def test_mixed_corpus_repeats_documents(docs):
    copies = {r.doc_id: r.copies for r in plan_mix(docs).collect()}
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.where("size <> -1").count() == 0
    assert sorted((r.doc_id, r.copy) for r in mixed.select("doc_id", "copy").collect()) == [
        (i, c) for i in sorted(copies) for c in range(1, copies[i] + 1)
    ]


def test_one_source_and_none(spark, docs):
    assert plan_mix(docs.where("false")).count() == 0
    same = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, None, "s")], "doc_id long, text string, source string")
    assert [r.copies for r in plan_mix(same).collect()] == [1, 1, 1]
    blank = spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")
    assert plan_mix(blank).first().target == 0
