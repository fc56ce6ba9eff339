"""Country, alliance and profile analyses on small made-up rows with results worked out by hand."""

from __future__ import annotations

import math

import pytest

from disputelens.operators import alliances, combined, conflicts, profiling, spending
from disputelens.plans import jobs

CONFLICT_ROW = (
    "Conflict_ID long, Statecode_A string, Statecode_B string, Year int, Start_Year int, End_Year int, "
    "Role_A int, Role_B int, Severity_A double, Severity_B double"
)
CODES = [(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "DDD"), (40, "DDD"), (5, "EEE")]


@pytest.fixture(scope="module")
def fights(spark):
    """One conflict of three states with a repeated and a swapped row, and one of a state with itself."""
    rows = [
        (1, "AAA", "BBB", 1950, 1950, 1951, 1, 3, 4.0, 2.0),
        (1, "AAA", "BBB", 1950, 1950, 1951, 1, 3, 4.0, 2.0),
        (1, "BBB", "AAA", 1951, 1951, 1952, 3, 1, 6.0, 1.0),
        (1, "CCC", "AAA", 1951, 1951, 1951, 4, 1, 3.0, 5.0),
        (1, "AAA", "CCC", 1952, 1951, 1952, 7, 2, 1.0, 1.0),
        (2, "DDD", "DDD", 1960, 1960, 1960, 1, 3, 1.0, 2.0),
    ]
    return spark.createDataFrame(rows, CONFLICT_ROW)


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame(CODES, "CCode int, iso3 string")


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_belligerents(fights):
    assert rows(conflicts.conflict_belligerents(fights), "Conflict_ID", "Statecode", "Role") == [
        (1, "AAA", 1, "Primary Initiator", 1950, 1951, 2, 5.0),
        (1, "AAA", 7, None, 1952, 1952, 1, 1.0),
        (1, "BBB", 3, "Primary target", 1950, 1951, 1, 6.0),
        (1, "CCC", 2, "Joiner on initiator side", 1952, 1952, 1, 1.0),
        (1, "CCC", 4, "Joiner on target side", 1951, 1951, 1, 3.0),
        (2, "DDD", 1, "Primary Initiator", 1960, 1960, 0, 1.0),
        (2, "DDD", 3, "Primary target", 1960, 1960, 0, 2.0),
    ]


def test_allies_defend_oppose_or_stay_out(spark, fights, codes):
    pacts = [
        (10, 2, 3, 1950, 1), (10, 2, 3, 1950, 1), (11, 3, 2, 1950, 1),  # CCC fought on both sides: it defended
        (12, 1, 2, 1950, 1),  # the attacker itself
        (13, 40, 2, 1950, 1), (13, 4, 2, 1950, 1),  # two codes of one absent country
        (14, 5, 2, 1951, 1), (15, 5, 2, 1950, 0), (16, 5, 2, 1950, None), (17, 99, 2, 1950, 1),  # none of these counts
        (18, 4, 40, 1960, 1),  # a country is no ally of itself
    ]
    table = spark.createDataFrame(pacts, "pact_id long, ccode1 int, ccode2 int, year int, defense int")
    assert rows(alliances.ally_support_in_conflicts(fights, table, codes), "ally") == [
        (1, "BBB", "AAA", 1, "opposed"),
        (1, "BBB", "CCC", 2, "defended"),
        (1, "BBB", "DDD", 1, "absent"),
    ]


def test_ally_support_with_missing_values(spark, codes):
    fights = [
        (None, "AAA", "BBB", 1950, 1950, 1950, 1, 3, 1.0, 1.0),  # without an id it is no conflict
        (1, "AAA", "BBB", 1951, 1951, 1951, 1, 3, 1.0, 1.0),
        (1, None, None, 1950, 1950, 1950, 3, 4, 1.0, 1.0),  # counts for the year in which the conflict began
        (1, "CCC", "BBB", 1951, None, 1951, None, None, 1.0, 1.0),
        (2, "AAA", "BBB", 1950, None, 1950, 1, 3, 1.0, 1.0),
    ]
    pacts = [(10, 2, 3, 1950, 1), (None, 3, 2, 1950, 1), (None, 2, 1, 1950, 1), (11, 2, 4, None, 1), (12, None, 2, 1950, 1)]
    table = spark.createDataFrame(pacts, "pact_id long, ccode1 int, ccode2 int, year int, defense int")
    found = alliances.ally_support_in_conflicts(spark.createDataFrame(fights, CONFLICT_ROW), table, codes)
    assert rows(found, "ally") == [(1, "BBB", "AAA", 0, "opposed"), (1, "BBB", "CCC", 1, "absent")]


@pytest.fixture(scope="module")
def yearly_trade(spark):
    figures = [
        ("AAA", 1944, 99.0, None, 1), ("AAA", 1945, 1.0, 2.0, 1), ("AAA", 1949, None, 5.0, 2), ("AAA", 1951, 0.0, None, 3),
        ("AAA", 1952, None, None, 3), ("AAA", 1957, 7.0, 1.0, 3), ("AAA", 1958, 99.0, 1.0, 3),
    ]
    return spark.createDataFrame(figures, "iso3 string, year int, imports double, exports double, n_partners long")


@pytest.fixture(scope="module")
def budgets(spark):
    figures = [("AAA", 1945, 10.0), ("AAA", 1949, 20.0), ("AAA", 1951, 0.0), ("AAA", 1953, float("nan")), ("AAA", 1954, None)]
    return spark.createDataFrame(figures, "iso3 string, year int, spending double")


def test_party_phases(fights, yearly_trade, budgets):
    found = combined.conflict_party_phases(fights, yearly_trade, budgets)
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in found.collect()}
    assert len(got) == found.count() == 12
    assert got[1, "AAA", "before"] == (2, 4.0, 2, 15.0)
    assert got[1, "AAA", "during"] == (1, 0.0, 1, 0.0)
    assert got[1, "AAA", "after"] == (1, 8.0, 0, None)
    assert got[2, "DDD", "during"] == (0, None, 0, None)


def test_spending_against_trade_per_country(spark, yearly_trade, budgets):
    one = combined.country_spending_trade_correlation(yearly_trade, budgets).collect()
    assert [tuple(r)[:4] for r in one] == [("AAA", 3, 1945, 1951)]
    assert one[0].trade_correlation == pytest.approx(10 * 5 / math.sqrt(200 * (38 / 3)))
    assert one[0].partner_correlation == pytest.approx(-0.5)
    flat = spark.createDataFrame([("AAA", y, 7.3) for y in (1945, 1949, 1951)], budgets.schema)
    assert tuple(combined.country_spending_trade_correlation(yearly_trade, flat).first())[4:] == (None, None)


def test_partner_shares(spark, codes):
    trade = [
        (1, 2, 1950, 3.0, None), (1, 4, 1950, 1.0, 2.0), (1, 40, 1950, -5.0, 3.0),
        (1, 3, 1950, None, -1.0), (4, 40, 1950, 8.0, 8.0), (2, 3, 1951, 0.0, None), (1, 99, 1950, 4.0, 4.0),
    ]
    table = spark.createDataFrame(trade, "state_lo int, state_hi int, year int, imports_lo double, imports_hi double")
    assert rows(combined.trade_partner_shares(table, codes), "year", "iso3", "partner") == [
        ("AAA", "BBB", 1950, 3.0, 3 / 9), ("AAA", "DDD", 1950, 6.0, 6 / 9), ("BBB", "AAA", 1950, 3.0, 1.0),
        ("DDD", "AAA", 1950, 6.0, 1.0), ("BBB", "CCC", 1951, 0.0, None), ("CCC", "BBB", 1951, 0.0, None),
    ]


def test_buildups(spark):
    series = {1950: 1.0, 1951: 2.0, 1952: 4.0, 1953: 4.0, 1954: 8.0, 1956: 9.0, 1957: None, 1958: 0.0, 1959: 5.0}
    figures = [("AAA", y, v) for y, v in series.items()] + [("AAA", 1960, float("nan")), ("BBB", 1950, 1.0)]
    table = spark.createDataFrame(figures, "iso3 string, year int, spending double")
    assert rows(spending.military_buildups(table), "start_year") == [
        ("AAA", 1950, 1952, 1.0, 4.0, 4.0, 1, False),
        ("AAA", 1953, 1954, 4.0, 8.0, 2.0, 2, False),
        ("AAA", 1958, 1959, 0.0, 5.0, None, 3, True),
    ]


def test_association_of_categories(spark):
    table = spark.createDataFrame(
        [("a", 1, "k"), ("a", 1, "k"), ("b", 2, "k"), ("b", 1, "k"), (None, 2, "k"), ("B", None, None)],
        "`the.name` string, code int, same string",
    )
    got = {(r.x, r.y): (r.n_pairs, r.cramers_v) for r in profiling.profile_cramers_v(table, table.columns).collect()}
    assert len(got) == 9 and got["the.name", "the.name"] == (5, pytest.approx(1))
    assert got["the.name", "code"] == got["code", "the.name"] == (4, pytest.approx(math.sqrt(1 / 3)))
    assert got["same", "code"] == (5, None)
    empty = profiling.profile_cramers_v(table.limit(0), table.columns).collect()
    assert {(r.n_pairs, r.cramers_v) for r in empty} == {(0, None)} and len(empty) == 9


def test_duplicate_rows(spark):
    nan = float("nan")
    table = spark.createDataFrame([(1, nan, None), (1, nan, None), (1, nan, ""), (2, 0.5, "é"), (2, 0.5, "É")], "a int, `b.c` double, t string")
    found = profiling.profile_duplicate_rows(table).collect()
    assert [(r.a, r.t, r.n_copies) for r in found] == [(1, None, 2)] and math.isnan(found[0]["b.c"])


def test_skewness_and_kurtosis(spark):
    values = [(1.0, 7.3, 1.0), (2.0, 7.3, 2.0), (3.0, 7.3, 4.0), (10.0, 7.3, None), (float("nan"), 7.3, None)]
    table = spark.createDataFrame(values, "v double, same double, three double")
    got = {r.column_name: tuple(r)[1:] for r in profiling.profile_skewness_kurtosis(table, table.columns).collect()}
    z = [(v - 4) / math.sqrt(50 / 3) for v in (1, 2, 3, 10)]
    assert got["v"] == (4, pytest.approx(4 / 6 * sum(x**3 for x in z)), pytest.approx(20 / 6 * sum(x**4 for x in z) - 13.5))
    assert got["same"] == (5, None, None) and got["three"][0] == 3 and got["three"][1] > 0 and got["three"][2] is None


def test_rival_networks_are_separate_in_each_decade(spark, data_root):
    folder = f"{data_root}/sf0.001"
    linked: dict[int, dict[str, set[str]]] = {}
    for row in jobs.load_conflicts(spark, folder).select("Year", "Statecode_A", "Statecode_B").collect():
        groups = linked.setdefault(row.Year // 10 * 10, {})
        merged = groups.get(row.Statecode_A, {row.Statecode_A}) | groups.get(row.Statecode_B, {row.Statecode_B})
        groups.update(dict.fromkeys(merged, merged))
    want = {(d, s, min(g), len(g)) for d, groups in linked.items() for s, g in groups.items()}
    got = [tuple(r) for r in jobs.rivalry_by_decade(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
