"""Pair panel, trade centrality and spending precedents on small made-up rows with results worked out by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from disputelens.operators.centrality import trade_network_centrality
from disputelens.operators.panel import dyad_year_panel
from disputelens.operators.precedents import spending_precedents

CONFLICTS = "Conflict_ID long, Statecode_A string, Statecode_B string, Year int, Start_Year int, End_Year int"
TRADE = "state_lo int, state_hi int, year int, imports_lo double, imports_hi double"
ALLIANCES = "ccode1 int, ccode2 int, year int"
SPENDING = "iso3 string, year int, spending double"
SHARES = "iso3 string, partner string, year int, trade double, share double"
NAN = float("nan")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([(1, "AAA"), (2, "BBB"), (20, "BBB"), (3, "CCC")], "CCode int, iso3 string")


def test_panel_shows_gaps_and_years_of_peace(spark, codes):
    conflicts = [(1, "BBB", "AAA", 1951, 1951, 1951), (1, "AAA", "BBB", 1951, 1951, 1951), (2, "CCC", "CCC", 1951, 1951, 1951)]
    trade = [
        (1, 2, 1950, 3.0, None), (1, 20, 1950, -1.0, 4.0),  # two codes of one country, one figure negative
        (2, 20, 1950, 9.0, 9.0),  # a country with itself
        (1, 2, 1940, -5.0, None),  # no figure at all
        (1, 99, 1950, 1.0, 1.0),  # a code without a country
    ]
    allied = [(2, 1, 1954), (1, 2, 1954), (3, 1, 1960), (2, 20, 1960)]
    spending = [("AAA", 1952, 7.0), ("BBB", 1952, NAN), ("BBB", 1953, None), ("BBB", 1954, 8.0)]
    panel = dyad_year_panel(
        spark.createDataFrame(conflicts, CONFLICTS),
        spark.createDataFrame(trade, TRADE),
        spark.createDataFrame(allied, ALLIANCES),
        spark.createDataFrame(spending, SPENDING),
        codes,
    )
    assert rows(panel, "state_lo", "state_hi", "year") == [
        ("AAA", "BBB", 1950, 7.0, None, None, False, 0, None),
        ("AAA", "BBB", 1951, None, None, None, False, 1, 0),
        ("AAA", "BBB", 1952, None, 7.0, None, False, 0, 1),
        ("AAA", "BBB", 1953, None, None, None, False, 0, 2),
        ("AAA", "BBB", 1954, None, None, 8.0, True, 0, 3),
        ("AAA", "CCC", 1960, None, None, None, True, 0, None),
    ]


def test_panel_of_empty_tables(spark, codes):
    empty = [spark.createDataFrame([], schema) for schema in (CONFLICTS, TRADE, ALLIANCES, SPENDING)]
    assert dyad_year_panel(*empty, codes).collect() == []


def _shares(trade: dict[tuple[str, str], float], year: int) -> list[tuple]:
    both = trade | {(b, a): v for (a, b), v in trade.items()}
    total = {a: sum(v for (x, _), v in both.items() if x == a) for a, _ in both}
    return [(a, b, year, v, v / total[a] if total[a] else None) for (a, b), v in both.items()]


def test_centrality_solves_its_equations(spark):
    rng = np.random.default_rng(5)
    names = [f"C{i:02}" for i in range(30)]
    dense = {(a, b): float(rng.pareto(0.5)) for a in names for b in names if a < b and rng.random() < 0.3}
    chain = {(a, b): 1.0 for a, b in zip(names, names[1:])}  # importance travels a long way and settles slowly
    links = {1990: dense, 1991: chain, 1992: {("AAA", "BBB"): 5.0, ("AAA", "CCC"): 0.0}}
    table = [row for year, trade in links.items() for row in _shares(trade, year)]
    found = trade_network_centrality(spark.createDataFrame(table, SHARES)).collect()
    for year in links:
        linked = [r for r in table if r[2] == year and r[3] > 0]
        members = sorted({r[0] for r in linked})
        passes = np.zeros((len(members), len(members)))
        for a, b, _, _, share in linked:
            passes[members.index(b), members.index(a)] = share
        exact = np.linalg.solve(np.eye(len(members)) - 0.85 * passes, np.full(len(members), 0.15 / len(members)))
        got = {r.iso3: r for r in found if r.year == year}
        assert sorted(got) == members
        assert [got[m].n_partners for m in members] == [sum(r[0] == m for r in linked) for m in members]
        assert np.allclose([got[m].centrality for m in members], exact, rtol=1e-7, atol=0)
        assert math.isclose(sum(r.centrality for r in got.values()), 1, rel_tol=1e-7)


def test_precedents_are_the_nearest_earlier_courses(spark):
    def course(iso3: str, start: int, *spent: float | None) -> list[tuple]:
        return [(iso3, start + i, s) for i, s in enumerate(spent)]

    doubling, steady = [1.0, 2.0, 4.0, 8.0, 16.0, 32.0], [5.0] * 6
    spending = [
        *course("AAA", 2000, *doubling),
        *course("AAA", 1980, *steady),
        *course("BBB", 1990, *doubling),
        *course("BBB", 1970, *doubling),
        *course("CCC", 1995, *doubling),  # ends in 2000, when the course of AAA has begun
        *course("DDD", 1990, 1.0, 2.0, 4.0, NAN, 16.0, 32.0),  # a gap: no course at all
        *course("EEE", 1990, *steady, 0.0),  # its last figure is 0, so it has no current course
    ]
    conflicts = [
        (1, "BBB", "AAA", 1976, 1976, 1976), (1, "AAA", "BBB", 1977, 1976, 1977), (2, "XXX", "BBB", 1980, 1980, 1980),
        (3, "BBB", "XXX", 1975, 1975, 1975), (4, "BBB", "XXX", 1981, 1981, 1981),  # a year too early and too late
    ]
    found = spending_precedents(spark.createDataFrame(spending, SPENDING), spark.createDataFrame(conflicts, CONFLICTS))
    assert rows(found.where("iso3 = 'AAA'"), "rank") == [
        ("AAA", 2005, 1, "BBB", 1975, 0.0, 2),
        ("AAA", 2005, 2, "BBB", 1995, 0.0, 0),
        ("AAA", 2005, 3, "AAA", 1985, 1.0, 0),
        ("AAA", 2005, 4, "EEE", 1995, 1.0, 0),
    ]
    assert {r.iso3 for r in found.collect()} == {"AAA", "BBB", "CCC"}
