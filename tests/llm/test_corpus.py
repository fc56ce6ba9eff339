"""Corpus operators against plain Python on small made-up texts, with nulls, repeats and odd columns."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from disputelens.llm import decontaminate, host_rules, language_model, near_copies, packing, passages, pieces
from disputelens.llm.language import LanguageModel
from disputelens.llm.quality import QualityModel
from disputelens.llm.toxicity import ToxicityModel

WORDS = [a + b for a, b in itertools.product(["ka", "lo", "mi", "né", "Tu", "ro"], ["ra", "ti", "s", "ø", "ven", "x."])]


def prose(seed: int, n: int, words: list[str] = WORDS) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: unique ones, copies, a shared passage, and odd cases."""
    shared = prose(99, 60)
    out = [prose(i, 20 + 17 * i) for i in range(12)]
    out += [out[5], out[5], out[7] + " tail", prose(50, 30) + shared + prose(51, 9), shared + prose(52, 70)]
    return [*out, None, "", " \n\t", "one", "a b", "x " * 80, "w" * 5000, prose(60, 6000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in three partitions, with columns named like those the operators add."""
    rows = [(i if i != 3 else None, t, "host" if i % 3 else None, -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)


def by_id(rows):
    return {r.doc_id: r for r in rows}


def test_repeated_passages_match_brute_force(docs, texts):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = by_id(passages.remove_repeated_passages(docs).collect())
    assert len(got) == len(texts)
    for n, w in enumerate(words):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        row = got[n if n != 3 else None]
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert (row.text or "").split() == [x for i, x in enumerate(w) if i not in gone]
        assert (row.text is None) == (texts[n] is None)


def plain_simhash(text: str | None) -> int:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs, texts):
    got = near_copies.near_copy_groups(docs).collect()
    prints = {(i if i != 3 else None): plain_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    groups = by_id(got)
    assert groups[12].component_id == groups[13].component_id == 5
    assert groups[17].component_id == groups[18].component_id == groups[19].component_id == 17
    kept = near_copies.keep_one_per_group(docs).collect()
    assert {5, None} <= {r.doc_id for r in kept} and not {12, 13, 18} & {r.doc_id for r in kept}


@pytest.mark.parametrize("crowd", [1, 500])
def test_links_are_all_pairs_within_three_bits(spark, crowd):
    pick = random.Random(4)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for base in list(prints):
        prints |= {base ^ sum({1 << pick.randrange(64) for _ in range(n)}) for n in (1, 2, 3, 4)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    rows = near_copies.link_fingerprints(table, crowd=crowd).collect()
    want = {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(sorted(r)) for r in rows} == want


def test_entries_of_fingerprints_are_never_broadcast(spark):
    links = near_copies.link_fingerprints(spark.range(1000).select(F.col("id").alias("fp")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) \[(\w+)#\d+L?, (part)?", plan)
    assert ("SortMergeJoin", "key", "part") in joins and ("BroadcastHashJoin", "key", "part") not in joins


def test_quality_rules(spark):
    good, bad = prose(1, 80), "same word again " * 30
    rows = [(i, good, "fine") for i in range(20)] + [(20 + i, bad, "junk") for i in range(60)]
    rows += [(90, good, "junk"), (91, bad, "small"), (92, good, None), (93, None, "fine"), (94, "a\nb\na\n\n\na", "fine")]
    got = by_id(host_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect())
    assert got[0].kept and got[92].kept and not got[20].kept and not got[93].kept
    assert got[90].host_failed and not got[90].kept and not got[90].base_failed
    assert got[20].n_repeat_words == 90 and got[94].n_dup_lines == 2 and got[94].word_chars == 4


def test_benchmark_passages(spark):
    item, short = prose(7, 30, ["alpha", "beta", "gamma", "delta", "eps", "zeta"]), "tiny item here"
    benchmark = [("q1", item), ("q1", item), ("q2", short), ("q3", None), ("q4", "..."), (None, item)]
    shouted = re.sub(r"\s+", " -- ", item).upper()
    texts = [prose(8, 40) + shouted + prose(9, 40), "TINY item, here!", " ".join(item.split()[:12]), None, "", prose(10, 99)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame(benchmark, "item_id string, text string"))
    got = by_id(found.collect())
    assert (got[0].n_hit, got[0].items, got[0].contaminated) == (30, ["q1"], True)
    assert (got[1].n_hit, got[1].items, got[1].contaminated) == (3, ["q2"], True)
    assert [(got[i].n_hit, got[i].contaminated) for i in (2, 3, 4, 5)] == [(0, False)] * 4


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(folder, name)


def test_pieces_round_trip_and_are_the_best(spark, docs, texts):
    path = tokenizer("piece_bpe_32k.model")
    ids = docs.select("doc_id", "text", pieces.encode(spark, path).alias("ids"))
    for row in ids.select("*", pieces.decode(spark, path).alias("back")).collect():
        assert row.back == row.text and (row.ids is None) == (row.text is None)
    model = pieces.PieceModel({"a": (-2.0, 300), "b": (-2.0, 301), "ab": (-3.0, 302), "ba": (-1.0, 303)}, 3, [])
    words = sorted({"".join(w) for n in range(1, 7) for w in itertools.product("ab", repeat=n)})

    def best(word: str) -> float:
        cuts = (model.pieces[word[:n]][0] + best(word[n:]) for n in (1, 2) if word[:n] in model.pieces and n <= len(word))
        return max(cuts) if word else 0.0

    score = {i: s for s, i in model.pieces.values()}
    for word, found in zip(words, pieces.Encoder(model).words(words), strict=True):
        assert sum(score[i] for i in found) == best(word)
    assert list(pieces.Encoder(model).words(["é"])) == [[3 + b for b in "é".encode()]]


def test_packed_tokens_give_back_every_document(docs, texts):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    spelled = {i: t for t, i in packing.load_ranks(ranks).items()}
    parts: dict = {}
    for m in packing.pack_tokens(docs.where("doc_id is not null"), ranks, length=128, rows=4).collect():
        ids, positions = np.frombuffer(m.ids, "<u4"), np.frombuffer(m.positions, "<u4")
        assert len(ids) == m.n_rows * 128 == m.segment_ends[-1]
        for a, b, doc, at in zip(m.segment_ends, m.segment_ends[1:], m.documents, m.document_offsets):
            assert positions[a:b].tolist() == list(range(b - a)) and a // 128 == (b - 1) // 128
            if at >= 0:
                parts.setdefault(doc, {})[at] = ids[a:b].tolist()
    got = {d: [i for at in sorted(p) for i in p[at]] for d, p in parts.items()}
    assert {d: b"".join(spelled[i] for i in ids[:-1]).decode() for d, ids in got.items()} == {
        i: t for i, t in enumerate(texts) if t is not None and i != 3
    }


def test_tokens_end_where_the_published_pattern_ends_them():
    ranks = packing.load_ranks(tokenizer("byte_bpe_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    published = tiktoken.Encoding("published", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encode = packing.encoder(ranks)
    for signs in itertools.product([" ", "\n", "\u3000", "the", "é", "12", "'ll", "!"], repeat=5):
        assert encode("".join(signs)).tolist() == published.encode_ordinary("".join(signs))


def test_packed_tokens_of_very_long_white_space(spark):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    spelled = {i: t for t, i in packing.load_ranks(ranks).items()}
    text = " " * 2_000_000 + "x"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    ids = np.concatenate([np.frombuffer(m.ids, "<u4") for m in packing.pack_tokens(docs, ranks, rows=2000).collect()])
    assert b"".join(spelled.get(i, b"") for i in ids.tolist()).decode() == text


def test_best_fit_takes_the_tightest_row():
    rows = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sorted(map(sorted, rows)) == [[0, 2], [1, 3, 4]]


def test_language_by_nearest_centroid(spark):
    tongues = {"aa": ["the", "thing", "and", "of", "wher"], "bb": ["für", "und", "schön", "ich"], "cc": ["que", "ción", "los"]}
    rows = [(i, prose(i, 40, w), k) for n, (k, w) in enumerate(tongues.items()) for i in range(n * 40, n * 40 + 40)]
    model = LanguageModel.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    asked = [(i, prose(500 + i, 25, w).upper(), k) for i, (k, w) in enumerate(tongues.items())]
    asked += [(10, None, "und"), (11, "12 34 !", "und"), (12, "", "und")]
    docs = spark.createDataFrame(asked, "doc_id int, text string, want string")
    for row in docs.select("want", model.predict(docs).alias("found")).collect():
        assert row.found.language == row.want and 0 <= row.found.score <= 1


def test_toxic_sentences_and_quality_are_learned_from_document_labels(spark):
    def toxic(i: int) -> str:  # "grumble" stands in for an insult
        return prose(i, 30) + ". You grumble now. " + prose(i + 1, 20)

    rows = [(toxic(i) if i % 3 == 0 else prose(i, 55), int(i % 3 == 0), int(i % 2)) for i in range(600)]
    rows = [(t if q else t.replace(" ", "&&& "), x, q) for t, x, q in rows]
    train = spark.createDataFrame(rows, "text string, toxic int, quality int")
    docs = spark.createDataFrame([(0, toxic(9001)), (1, prose(9002, 60)), (2, None), (3, "")], "doc_id int, text string")
    got = by_id(docs.select("doc_id", ToxicityModel.fit(train).score(docs).alias("found")).collect())
    assert got[0].found.score > 0.5 > got[1].found.score and got[0].found.sentences == ["You grumble now"]
    assert got[2].found.score == got[3].found.score == 0
    marked = docs.union(spark.createDataFrame([(4, prose(9003, 60).replace(" ", "&&& "))], docs.schema))
    got = by_id(marked.select("doc_id", QualityModel.fit(train).score(marked).alias("score")).collect())
    assert got[1].score > 0.7 > 0.3 > got[4].score


def test_quality_of_null_and_empty_texts_is_learned(spark):
    rows = [(prose(i, 50), 0) for i in range(200)] + [(None, 1), ("", 1), (" ", 1)] * 20
    train = spark.createDataFrame(rows, "text string, quality int")
    docs = spark.createDataFrame([(0, None), (1, "\n"), (2, prose(7000, 60))], "doc_id int, text string")
    got = by_id(docs.select("doc_id", QualityModel.fit(train).score(docs).alias("score")).collect())
    assert got[0].score == got[1].score > 0.7 > 0.3 > got[2].score


def test_language_scores_do_not_depend_on_neighbours(spark):
    words = {"aa": ["the", "thing", "and"], "bb": ["für", "und", "schön"]}
    rows = [(prose(i, 30, w), k) for k, w in words.items() for i in range(60)]
    model = LanguageModel.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = ["hello", "a", "u", "thing", *[prose(i, 5, words["bb"]) for i in range(40)]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(asked)], "doc_id int, text string")
    found = [by_id(d.select("doc_id", model.predict(d).alias("x")).collect()) for d in (docs.repartition(9), docs.coalesce(1))]
    assert found[0][3].x.score > 0
    for i, row in found[0].items():
        assert row.x.language == found[1][i].x.language and row.x.score == pytest.approx(found[1][i].x.score, abs=1e-5)


def test_network_scores_equal_a_step_by_step_reading():
    net = language_model.Network(np.random.default_rng(1).random(language_model.ENTRIES) * 50)
    pick = np.random.default_rng(2)
    for name, x in net.p.items():
        net.p[name] = (x + pick.normal(0, 0.2, x.shape)).astype(np.float32)
    texts = [[*pick.integers(1, language_model.ENTRIES, n), 0] for n in (3, 0, 40, 1, 7)]
    write = np.concatenate(texts).astype(int)
    first = np.append(0, np.cumsum([len(t) for t in texts]))
    got = net.score(np.append(0, write[:-1]), write, first)
    p, size = {k: x.astype(float) for k, x in net.p.items()}, language_model.HIDDEN
    for text, score in zip(texts, got, strict=True):
        h, total = np.zeros(size), 0.0
        for before, word in zip([0, *text], text):
            a, b = p["inputs"][before], h @ p["state"]
            gates = 1 / (1 + np.exp(-(a + b)[: 2 * size]))
            new = np.tanh(a[2 * size :] + gates[:size] * b[2 * size :])
            h = gates[size:] * h + (1 - gates[size:]) * new
            c = int(word**0.5)
            classes, own = h @ p["classes"] + p["class_bias"], slice(c * c, (c + 1) ** 2)
            members = p["members"][own] @ h + p["member_bias"][own]
            total += classes[c] - np.log(np.exp(classes).sum()) + members[word - c * c] - np.log(np.exp(members).sum())
        assert score == pytest.approx(total, rel=1e-4)


def test_network_limits_only_scores_that_could_overflow():
    net = language_model.Network(np.ones(language_model.ENTRIES))
    h, target = np.full((3, language_model.HIDDEN), 0.5, np.float32), np.array([5, 5, 7])
    for weight, limited in ((7.0, 56.0), (50.0, 60.0)):
        # entry 5 is in a class of five, whose other entries score zero
        net.p["members"][5], net.p["member_bias"][:] = weight, 0
        found = net.output(h, target)[0] - np.log(5 / language_model.ENTRIES)
        assert found == pytest.approx([0, 0, -limited], rel=1e-4, abs=1e-4)


def test_language_model_counts_and_beats_word_frequency(spark, docs, texts):
    ordered = [" ".join(WORDS[(i + k) % len(WORDS)] for k in range(200)) for i in range(150)]
    train = spark.createDataFrame([(t,) for t in ordered], "text string")
    model, counts = language_model.fit(train)
    asked = spark.createDataFrame([(0, ordered[3]), (1, "unseen " + ordered[4]), (2, None)], "doc_id int, text string")
    got = by_id(language_model.score_texts(asked, model, counts).collect())
    assert got[0].score > 0.9 * got[0].base_score
    assert (got[1].n_tokens, got[1].n_known, got[2].n_tokens) == (202, 201, 1)
    seen = Counter(w.lower() for t in ordered for w in t.split()) + Counter({None: 150})
    total, distinct = sum(seen.values()), len(seen)
    want = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*ordered[3].lower().split(), None])
    assert got[0].base_score == pytest.approx(want) and got[0].train_tokens == total


def test_language_model_learns_from_texts_after_a_very_long_one(spark):
    ordered = [" ".join(WORDS[(i + k) % len(WORDS)] for k in range(200)) for i in range(600)]
    train = spark.createDataFrame([(t,) for t in [prose(1, 650_000), *ordered]], "text string")
    model, counts = language_model.fit(train)
    asked = spark.createDataFrame([(ordered[3],)], "text string")
    got = language_model.score_texts(asked, model, counts).first()
    assert got.score > 0.8 * got.base_score


def test_language_model_tells_thousands_of_words_apart(spark):
    train = spark.createDataFrame([(" ".join(f"w{i}" for i in range(3000)),)] * 3, "text string")
    model, _ = language_model.fit(train)
    assert len(set(model.places) - {language_model.END, language_model.RARE}) == 3000


def test_one_row_of_each_group_stays_where_keys_repeat(spark):
    a, b, c = prose(1, 200), prose(2, 200), prose(3, 200)
    rows = [(5, a), (5, a), (5, b), (3, b), (None, c), (None, c), (None, b), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.keep_one_per_group(docs).collect()
    assert sorted(kept, key=str) == sorted([(5, a), (3, b), (None, c), (8, None)], key=str)


def test_items_without_id_still_count_as_hits(spark):
    docs = spark.createDataFrame([(1, prose(5, 20))], "doc_id int, text string")
    items = spark.createDataFrame([(None, prose(5, 20))], "item_id string, text string")
    found = decontaminate.find_contamination(docs, items).first()
    assert found.contaminated and found.n_hit == found.n_words and found["items"] == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    assert passages.remove_repeated_passages(docs).count() == 0
    assert near_copies.keep_one_per_group(docs).count() == 0
    assert host_rules.apply_quality_rules(docs).count() == 0
    assert decontaminate.find_contamination(docs, items).count() == 0
    model, counts = language_model.fit(docs)
    assert language_model.score_texts(docs, model, counts).count() == 0
    assert packing.pack_tokens(docs, tokenizer("byte_bpe_50k.tiktoken")).count() == 0
    assert docs.select(pieces.encode(spark, tokenizer("piece_bpe_32k.model"))).collect() == []


def test_models_without_training_rows_still_score(spark):
    train = spark.createDataFrame([], "text string, lang string, toxic int, quality int")
    docs = spark.createDataFrame([("some words",), (None,)], "text string")
    tongue = LanguageModel.fit(train).predict(docs).alias("tongue")
    toxic = ToxicityModel.fit(train).score(docs).alias("toxic")
    quality = QualityModel.fit(train).score(docs).alias("quality")
    for row in docs.select(tongue, toxic, quality).collect():
        assert row.tongue.language == "und" and 0 <= row.toxic.score <= 1 and 0 <= row.quality <= 1
