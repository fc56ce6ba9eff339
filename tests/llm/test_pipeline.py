"""The corpus pipeline on small made-up documents with nulls, repeats, odd texts and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string, items long"
WORDS = [a + b for a in ("ba", "du", "fe", "gi", "ho", "ju", "ke") for b in ("n", "lar", "mo", "st", "ri", "vu", "x")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def stages():
    return dict(corpus_pipeline.STAGES)


def folder(spark, path: str, docs: list[tuple], items: list[tuple]) -> str:
    rows = [(i, t, "en", s, len(t or ""), f"own {i}", None, i) for i, t, s in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    item, shared = prose(900, 40), prose(901, 60)
    docs = [(i, prose(i, 120 + i), f"host{i % 3}") for i in range(12)]
    docs += [
        (20, docs[4][1], "host1"),  # an exact copy
        (20, docs[4][1], "host1"),  # a repeated row
        (21, prose(21, 90) + " " + shared, "host2"),
        (22, shared + " " + prose(22, 95), None),
        (23, prose(23, 80) + " " + item, "host0"),
        (24, None, "host0"),
        (25, "", None),
        (26, "too short", "host1"),
        (27, prose(27, 8_000), "host2"),
    ]
    return folder(spark, str(tmp_path_factory.mktemp("corpus")), docs, [(1, item), (1, item), (None, None), (2, "")])


def test_each_stage_does_its_work_and_keeps_the_columns(spark, data_dir, stages):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    clean = set(range(12)) | {27}
    expected = {
        "quality rules": clean | {20, 21, 22, 23},
        "near duplicates": clean | {21, 22, 23, 24, 26},
        "repeated passages": clean | {20, 21, 22, 23, 24, 25, 26},
        "benchmark passages": clean | {20, 21, 22, 24, 25, 26},
    }
    texts = {r.doc_id: r.text for r in docs.collect()}
    for name, want in expected.items():
        found = stages[name](spark, docs, data_dir)
        assert found.columns == docs.columns
        rows = found.collect()
        assert {r.doc_id for r in rows} == want, name
        for r in rows:
            assert (r.n_words, r.kept, r["items"]) == (f"own {r.doc_id}", None, r.doc_id), name
            if name == "repeated passages":
                left = {21: 90, 22: 95, 4: 0, 20: 0}.get(r.doc_id, len((texts[r.doc_id] or "").split()))
                assert len((r.text or "").split()) == left and r.n_chars == (None if r.text is None else len(r.text))
            else:
                assert r.text == texts[r.doc_id]


def test_the_whole_pipeline(spark, data_dir):
    found = corpus_pipeline.run(spark, data_dir).collect()
    assert sorted(r.doc_id for r in found) == [*range(12), 21, 22, 27]
    assert all(r.ids for r in found)


def test_empty_tables_pass_through(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, str(tmp_path), [], [])).collect() == []
