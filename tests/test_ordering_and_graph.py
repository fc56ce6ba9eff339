"""Distributed positions and connected components against direct Python answers."""

from __future__ import annotations

import gc
import random
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from disputelens.operators import graph
from disputelens.operators.graph import connected_components
from disputelens.operators.ordering import number_rows, running_total
from disputelens.session import Scratch, shared_dir


def test_running_total_matches_python(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(0, 30), rnd.randint(1, 5)) for _ in range(300)]
    # distinct (group, value) with a weight, as value counts are
    agg = {}
    for g, v, w in rows:
        agg[(g, v)] = agg.get((g, v), 0) + w
    df = spark.createDataFrame([(g, v, w) for (g, v), w in agg.items()], "g string, v int, w long").repartition(5)
    got = {(r.g, r.v): r.before for r in running_total(df, ["v"], "w", group=["g"]).collect()}
    for (g, v), _ in agg.items():
        expected = sum(w for (g2, v2), w in agg.items() if g2 == g and v2 < v)
        assert got[(g, v)] == expected


def test_number_rows_is_a_permutation_in_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 5), rnd.randint(0, 3)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(6)
    got = number_rows(df, ["a", "b"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 201))
    assert [(r.a, r.b) for r in got] == sorted(rows)


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in vertices:
        comps.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in comps.values() for v in members}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    vertices = [f"S{i:03d}" for i in range(80)]
    edges = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(60)]
    # a long chain, which needs many propagation rounds
    edges += [(f"S{i:03d}", f"S{i + 1:03d}") for i in range(60, 79)]
    df = spark.createDataFrame(edges, "src string, dst string")
    vdf = spark.createDataFrame([(v,) for v in vertices], "id string")
    got = {r.id: (r.component, r.component_size) for r in connected_components(df, vdf).collect()}
    assert got == _union_find(edges, vertices)


def test_components_of_one_graph_in_memory():
    rnd = random.Random(12)
    for n in (1, 5, 200):
        chain = [(i, i + 1) for i in range(n // 2)]
        edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(n // 3 + 1)] + chain
        root = graph.label_components(np.array([a for a, _ in edges]), np.array([b for _, b in edges]), n)
        assert {i: r for i, r in enumerate(root.tolist())} == {v: c for v, (c, _) in _union_find(edges, range(n)).items()}


@pytest.mark.parametrize("held", [0, 1_000_000])
def test_components_per_group(spark, monkeypatch, held):
    monkeypatch.setattr(graph, "HELD", held)
    edges = [(1990, 1, 2), (1990, 2, 3), (1991, 1, 2), (1991, 4, 5), (1991, 5, 5)]
    df = spark.createDataFrame(edges, "year int, src int, dst int")
    got = sorted(tuple(r) for r in connected_components(df, group=["year"]).collect())
    assert got == [(1990, 1, 1, 3), (1990, 2, 1, 3), (1990, 3, 1, 3), (1991, 1, 1, 2), (1991, 2, 1, 2), (1991, 4, 4, 2), (1991, 5, 4, 2)]
    alone = spark.createDataFrame([(1990, 9), (1990, 1), (1992, 7)], "year int, id int")
    more = sorted(tuple(r) for r in connected_components(df, alone, ["year"]).collect())
    assert more == sorted([*got, (1990, 9, 9, 1), (1992, 7, 7, 1)])


def test_self_pairs_only_make_a_single_component(spark):
    df = spark.createDataFrame([("AAA", "AAA")], "src string, dst string")
    vdf = df.select(F.col("src").alias("id"))
    assert [tuple(r) for r in connected_components(df, vdf).collect()] == [("AAA", "AAA", 1)]


def test_network_jobs_match_union_find_on_tables(spark, data_root):
    import os

    import duckdb

    from disputelens.plans import jobs
    from disputelens.plans.reference_sql import reference_sql

    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ["state_codes", "iso_mapping", "iso_overrides", "dispute_dyads", "alliance_years"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(reference_sql("clean_conflicts")).fetchall()
    edges = [(r[1], r[2]) for r in rows if r[1] != r[2]]
    vertices = {r[1] for r in rows} | {r[2] for r in rows}
    got = {r.Statecode: (r.component, r.component_size) for r in jobs.rivalry_components(spark, folder).collect()}
    assert got == _union_find(edges, vertices)

    pacts = con.execute("SELECT year, ccode1, ccode2 FROM alliance_years WHERE defense = 1").fetchall()
    expected = {}
    for year in {p[0] for p in pacts}:
        es = [(a, b) for y, a, b in pacts if y == year]
        vs = {a for a, _ in es} | {b for _, b in es}
        for v, c in _union_find([(a, b) for a, b in es if a != b], vs).items():
            expected[(year, v)] = c
    got = {(r.year, r.ccode): (r.bloc, r.bloc_size) for r in jobs.alliance_blocs(spark, folder).collect()}
    assert got == expected


def test_components_of_a_long_chain(spark):
    chain = spark.range(1500).selectExpr("id as src", "id + 1 as dst")
    got = connected_components(chain).selectExpr("max(component)", "min(component_size)", "count(id)").first()
    assert tuple(got) == (0, 1501, 1501)


def test_components_leave_only_their_result(spark):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/disputelens")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "src int, dst int")
    connected_components(edges)
    left = [f.getPath().getName() for f in files.listStatus(folder)]
    assert not [x for x in left if x.startswith("components-")]


def test_scratch_holds_its_tables_until_they_are_removed(spark):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/disputelens")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    with Scratch("unnamed") as scratch:
        tables = [weakref.ref(scratch.table(spark.range(1))) for _ in range(3)]
        gc.collect()
        assert all(t() is not None for t in tables)  # or a later table could get the same id
    assert not [f for f in files.listStatus(folder) if f.getPath().getName().startswith("unnamed-")]
