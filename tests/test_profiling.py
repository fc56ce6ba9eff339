"""Profiling statistics against direct Python computations on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from disputelens.operators import profiling
from disputelens.operators.combined import pearson


def _kendall_brute(xs, ys):
    pts = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    n = len(pts)
    c = d = tx = ty = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx = pts[i][0] - pts[j][0]
            dy = pts[i][1] - pts[j][1]
            if dx == 0:
                tx += 1
            if dy == 0:
                ty += 1
            if dx * dy > 0:
                c += 1
            elif dx * dy < 0:
                d += 1
    n0 = n * (n - 1) / 2
    if n < 2 or n0 - tx == 0 or n0 - ty == 0:
        return n, None
    return n, (c - d) / math.sqrt((n0 - tx) * (n0 - ty))


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(150):
        a = rnd.choice([None, float("nan")] + [float(rnd.randint(0, 6)) for _ in range(8)])
        b = rnd.choice([None] + [rnd.randint(-3, 3) for _ in range(6)])
        c = rnd.choice([None, round(rnd.uniform(0, 50), 2), round(rnd.uniform(0, 50), 2)])
        rows.append((a, b, c, 7.0, None))
    return spark.createDataFrame(rows, "a double, b int, c double, k double, z double"), rows


def test_kendall_matches_pair_counting(table):
    df, rows = table
    cols = ["a", "b", "c", "k", "z"]
    got = {(r.x, r.y): (r.n_pairs, r.correlation) for r in profiling.profile_kendall(df, cols).collect()}
    assert len(got) == 25
    clean = [[None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in r] for r in rows]
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            n, tau = _kendall_brute([r[i] for r in clean], [r[j] for r in clean])
            gn, gtau = got[(x, y)]
            assert gn == n
            if tau is None:
                assert gtau is None
            else:
                assert math.isclose(gtau, tau, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("compared", [40, 400, 100_000])
def test_kendall_in_parts_equals_pair_counting(spark, compared):
    """A third of the rows share one value; small parts make every way of comparing rows count."""
    pick = random.Random(3)
    rows = [(7.0 if i % 3 == 0 else pick.gauss(7, 3), round(pick.gauss(0, 9)) / 2, pick.random()) for i in range(700)]
    rows = [(a, b + a, c if i % 50 else 0.5) for i, (a, b, c) in enumerate(rows)]
    cells = profiling.pair_cells(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    got = {(r.x, r.y): r.correlation for r in profiling.kendall_from_cells(cells, compared).collect()}
    for x, y in [(0, 1), (0, 2), (1, 2)]:
        n, tau = _kendall_brute([r[x] for r in rows], [r[y] for r in rows])
        assert got["abc"[x], "abc"[y]] == pytest.approx(tau, abs=1e-12)


@pytest.mark.parametrize("sorted_at_once", [10, 100_000])
def test_spearman_with_frequent_values(spark, monkeypatch, sorted_at_once):
    """Half of one column is a single value; the same result comes from broadcast and from shuffled ranks."""
    monkeypatch.setattr(profiling, "SORTED", sorted_at_once)
    monkeypatch.setattr(profiling, "FREQUENT", 20)
    pick = random.Random(9)
    rows = [(0.0 if i % 2 else pick.gauss(0, 1), pick.gauss(i % 2, 1), float(pick.randint(0, 5))) for i in range(900)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.x, r.y): r.correlation for r in profiling.profile_spearman(df, ["a", "b", "c"]).collect()}
    ranks = [(np.searchsorted(np.sort(v), v, "left") + np.searchsorted(np.sort(v), v, "right")) / 2 for v in np.array(rows).T]
    for i, j in [(0, 1), (0, 2), (2, 1)]:
        assert got["abc"[i], "abc"[j]] == pytest.approx(np.corrcoef(ranks[i], ranks[j])[0, 1], abs=1e-12)


def test_quantiles_of_large_groups_sort_only_near_values(spark, monkeypatch):
    monkeypatch.setattr(profiling, "SORTED", 1000)
    pick = random.Random(4)
    values = {"many": [pick.gauss(0, 1) for _ in range(60_000)], "one": [3.0] * 40_000 + [pick.random() * 9 for _ in range(20_000)]}
    long = spark.createDataFrame([(k, v) for k, x in values.items() for v in x] + [("few", 1.0), ("few", 2.0)], "g string, num double")
    probs = {"least": 0.0, "q1": 0.25, "median": 0.5, "p999": 0.999, "most": 1.0}
    kept = profiling._near_quantiles(long, ["g"], list(probs.values()), True)
    assert kept.count() < 2000
    got = {r.g: r[1:] for r in profiling.exact_quantiles(long, ["g"], probs).collect()}
    for name, x in values.items():
        assert list(got[name]) == pytest.approx(np.quantile(x, list(probs.values())), abs=1e-12)
    assert list(got["few"]) == pytest.approx([1, 1.25, 1.5, 1.999, 2])


def test_quantiles_match_numpy(table):
    df, rows = table
    got = {r.column_name: r for r in profiling.profile_quantiles(df, ["a", "c", "z"]).collect()}
    vals = [r[2] for r in rows if r[2] is not None]
    expected = np.quantile(vals, [0.05, 0.25, 0.5, 0.75, 0.95])
    r = got["c"]
    assert np.allclose([r.p05, r.q1, r.median, r.q3, r.p95], expected)
    assert got["z"].median is None


def test_histogram_constant_and_missing_columns(table):
    df, rows = table
    out = profiling.profile_histogram(df, ["k", "z", "b"], 10).collect()
    k = sorted((r.bin, r["count"]) for r in out if r.column_name == "k")
    assert k[0] == (1, 150) and all(c == 0 for _, c in k[1:])
    assert not [r for r in out if r.column_name == "z"]
    b = [r for r in out if r.column_name == "b"]
    assert sum(r["count"] for r in b) == sum(1 for r in rows if r[1] is not None)


def test_mode_prefers_smallest_on_tie(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (1.0,), (3.0,)], "v double")
    r = profiling.profile_central_tendency(df, ["v"]).collect()[0]
    assert (r.mean, r.median, r.mode) == (1.8, 2.0, 1.0)


def test_pearson_is_null_for_constant_columns(table):
    df, _ = table
    got = {(r.x, r.y): r.correlation for r in profiling.profile_pearson(df, ["a", "k"]).collect()}
    assert got[("a", "k")] is None and got[("k", "k")] is None
    assert math.isclose(got[("a", "a")], 1.0)


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(9)
    vals = [rnd.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = profiling.profile_quantiles_approx(df, ["v"]).collect()[0]
    s = sorted(vals)
    n = len(s)
    for p, v in zip([0.05, 0.25, 0.5, 0.75, 0.95], [r.p05, r.q1, r.median, r.q3, r.p95]):
        below = sum(1 for x in s if x < v)
        at_or_below = sum(1 for x in s if x <= v)
        assert below <= math.ceil(p * n) + 0.01 * n
        assert at_or_below >= math.ceil(p * n) - 0.01 * n


def test_distinct_approx_within_five_percent(table):
    df, rows = table
    got = {r.column_name: r.approx_distinct for r in profiling.profile_distinct_approx(df, ["c", "z"], []).collect()}
    exact = len({r[2] for r in rows if r[2] is not None})
    assert abs(got["c"] - exact) <= 0.05 * exact
    assert got["z"] == 0


def test_report_repeats_no_statistic(table):
    df, _ = table
    rep = profiling.profile_report(df, ["a", "c"], ["b"]).collect()
    keys = [(r.column_name, r.statistic) for r in rep]
    assert len(keys) == len(set(keys))
    med = {r.column_name: r.number for r in rep if r.statistic == "median"}
    assert set(med) == {"a", "c"}


def test_binned_kendall_is_exact_kendall_of_the_bins(table, spark):
    df, rows = table
    cols = ["a", "c"]
    binned = profiling.quantile_bins(df, cols, 4).collect()
    got = {(r.x, r.y): r.correlation for r in profiling.profile_kendall_binned(df, cols, 4).collect()}
    n, tau = _kendall_brute([r.a for r in binned], [r.c for r in binned])
    assert math.isclose(got[("a", "c")], tau, rel_tol=1e-9)
    assert all(v is None or v in (0.0, 1.0, 2.0, 3.0) for r in binned for v in r)


def test_odd_column_names_and_a_single_row(spark):
    df = spark.createDataFrame([(1.5, "a", float("nan"))], "`x.y` double, `the name` string, `n v` double")
    assert [r.column_name for r in profiling.profile_catalogue(df).collect()] == ["x.y", "the name", "n v"]
    counts = {r.column_name: r for r in profiling.profile_counts(df, ["x.y", "n v"], ["the name"]).collect()}
    assert counts["x.y"].n_distinct == 1 and counts["n v"].n_missing == 1 and counts["the name"].n_zero is None
    q = {r.column_name: r for r in profiling.profile_quantiles(df, ["x.y", "n v"]).collect()}
    assert q["x.y"].median == 1.5 and q["n v"].median is None
    disp = {r.column_name: r.variance for r in profiling.profile_dispersion(df, ["x.y"]).collect()}
    assert disp["x.y"] is None
    pear = {(r.x, r.y): (r.n_pairs, r.correlation) for r in profiling.profile_pearson(df, ["x.y", "n v"]).collect()}
    assert pear[("x.y", "x.y")] == (1, None) and pear[("x.y", "n v")] == (0, None)
    hist = [r for r in profiling.profile_histogram(df, ["x.y"], 10).collect()]
    assert sorted((r.bin, r["count"]) for r in hist)[0] == (1, 1)


def test_value_on_the_upper_bound_falls_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    bins = {r.bin: r["count"] for r in profiling.profile_histogram(df, ["v"], 10).collect()}
    assert bins[1] == 1 and bins[6] == 1 and bins[10] == 1 and sum(bins.values()) == 3


def test_grouped_box_with_an_odd_group_name(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (2, 5.0), (None, 9.0)], "`out.come` int, sev double")
    got = {r["out.come"]: (r.n, r.median) for r in profiling.profile_grouped_box(df, "out.come", "sev").collect()}
    assert got == {1: (3, 2.0), 2: (1, 5.0)}


@pytest.mark.parametrize("constant", [1.0, 7.3])
def test_constant_columns_have_no_correlation_and_no_spread(spark, constant):
    df = spark.range(196, numPartitions=4).selectExpr(f"cast({constant} as double) as c", "sqrt(id) as v")
    got = {(r.x, r.y): r.correlation for r in profiling.profile_pearson(df, ["c", "v"]).collect()}
    assert got[("c", "v")] is None and got[("c", "c")] is None and got[("v", "v")] == pytest.approx(1)
    assert df.select(pearson("c", "v")).first()[0] is None
    spread = {r.column_name: r for r in profiling.profile_dispersion(df, ["c", "v"]).collect()}
    assert (spread["c"].variance, spread["c"].stddev) == (0, 0) and spread["v"].variance > 0


def test_empty_table_has_a_row_for_every_column(spark):
    df = spark.createDataFrame([], "a int, b string")
    counts = {r.column_name: r for r in profiling.profile_counts(df, ["a"], ["b"]).collect()}
    assert (counts["a"].n_missing, counts["a"].n_zero, counts["b"].n_missing) == (0, 0, 0)
    assert [tuple(r) for r in profiling.profile_categorical(df, ["b"]).collect()] == [("b", 0, None)]
