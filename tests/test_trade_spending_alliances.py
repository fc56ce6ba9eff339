"""Trade, spending, alliances and their joins on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from disputelens.operators import alliances, combined, profiling, spending, trade

NAN = float("nan")


def rows(df, *columns):
    """The rows as tuples in a fixed order."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def ordered(expected):
    return sorted(expected, key=str)


@pytest.fixture(scope="module")
def codes(spark):
    # two codes of one country; code 5 has no country
    return spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC"), (4, "CCC")], "CCode int, iso3 string")


@pytest.fixture(scope="module")
def reconciled(spark):
    first, later = datetime(2001, 1, 1), datetime(2002, 1, 1)
    reports = [
        (1, 2, 1950, 10.0, 20.0, first),
        (2, 1, 1950, 21.0, 11.0, later),  # revised and mirrored: this one counts
        (2, 1, 1950, 21.0, 11.0, later),
        (1, 3, 1950, -9.0, 5.0, first),
        (1, 3, 1950, 4.0, -9.0, first),  # tie in time: a figure beats a missing one
        (3, 4, 1950, 7.0, 8.0, first),
        (1, 1, 1950, 1.0, 1.0, later),
        (2, 5, 1951, NAN, None, first),
    ]
    schema = "ccode1 int, ccode2 int, year int, flow1 double, flow2 double, reported_at timestamp"
    return trade.trade_latest_reports(spark.createDataFrame(reports, schema)).cache()


@pytest.fixture(scope="module")
def budgets(spark):
    raw = [
        (" aaa", "A", 1950, 100.0, 2.0, False),
        ("AAA", "A", 1950, 100.0, 2.0, False),
        ("BBB", "B", 1950, None, 9.0, None),
        ("bbb ", "B", 1950, 5.0, 1.0, True),
        ("CCC", "C", 1950, 5.0, 1.0, False),
        ("CCC", "C", 1950, 5.0, 3.0, True),
        ("CCC", "C", 1952, None, None, None),
    ]
    schema = "iso3 string, country string, year int, spending double, share_gdp double, estimate boolean"
    return spending.clean_military_spending(spark.createDataFrame(raw, schema)).cache()


@pytest.fixture(scope="module")
def fights(spark):
    fought = [(10, "AAA", "BBB", 1950), (10, "BBB", "AAA", 1950), (11, "AAA", "BBB", 1950)]
    fought += [(12, "AAA", "CCC", 1951), (13, "CCC", "CCC", 1951)]
    schema = "Conflict_ID long, Statecode_A string, Statecode_B string, Year int, Start_Year int, End_Year int"
    return spark.createDataFrame([(*f, f[-1], f[-1]) for f in fought], schema)


def test_latest_report_of_each_pair(reconciled):
    assert rows(reconciled, "state_lo", "state_hi", "year", "imports_lo", "imports_hi") == ordered(
        [(1, 2, 1950, 11.0, 21.0), (1, 3, 1950, 4.0, None), (3, 4, 1950, 7.0, 8.0), (2, 5, 1951, None, None)]
    )


def test_trade_totals(reconciled):
    assert rows(trade.trade_state_year_totals(reconciled)) == ordered(
        [
            (1, 1950, 15.0, 21.0, 2),
            (2, 1950, 21.0, 11.0, 1),
            (3, 1950, 7.0, 12.0, 2),
            (4, 1950, 8.0, 7.0, 1),
            (2, 1951, None, None, 1),
            (5, 1951, None, None, 1),
        ]
    )


def test_one_budget_per_country_and_year(budgets):
    assert rows(budgets, "iso3", "year", "spending", "share_gdp", "estimate") == ordered(
        [
            ("AAA", 1950, 100.0, 2.0, False),
            ("BBB", 1950, 5.0, 1.0, True),
            ("CCC", 1950, 5.0, 3.0, True),
            ("CCC", 1952, None, None, None),
        ]
    )


def test_conflicts_beside_spending(fights, budgets):
    assert rows(combined.conflicts_and_spending_per_year(fights, budgets)) == ordered(
        [(1950, 2, 110.0, 3), (1951, 2, None, 0), (1952, 0, None, 0)]
    )
    assert rows(combined.conflict_participant_spending(fights, budgets)) == ordered(
        [(c, s, 1950, *b) for c in (10, 11) for s, b in (("AAA", (100.0, 2.0)), ("BBB", (5.0, 1.0)))]
        + [(12, "AAA", 1951, None, None), (12, "CCC", 1951, None, None), (13, "CCC", 1951, None, None)]
    )


def test_partners_and_enemies(spark, fights, reconciled, codes):
    tie = spark.createDataFrame([(14, "CCC", "AAA", 1959, 1959, 1959)], fights.schema)
    found = combined.partners_and_enemies_by_decade(fights.union(tie), reconciled, codes)
    assert rows(found, "iso3", "decade", "relation", "rank", "other", "weight") == ordered(
        [
            ("AAA", 1950, "partner", 1, "BBB", 32.0),
            ("AAA", 1950, "partner", 2, "CCC", 4.0),
            ("BBB", 1950, "partner", 1, "AAA", 32.0),
            ("CCC", 1950, "partner", 1, "AAA", 4.0),
            ("AAA", 1950, "enemy", 1, "BBB", 2.0),
            ("AAA", 1950, "enemy", 2, "CCC", 2.0),
            ("BBB", 1950, "enemy", 1, "AAA", 2.0),
            ("CCC", 1950, "enemy", 1, "AAA", 2.0),
        ]
    )


def test_coverage_of_the_sources(fights, reconciled, budgets, codes):
    gaps = combined.source_year_coverage(reconciled, budgets, codes, (1949, 1952), (1949, 1951))
    countries = ("AAA", "BBB", "CCC")
    expected = [("trade", c, y) for c in countries for y in (1949, 1951, 1952)]
    expected += [("spending", c, y) for c in countries for y in (1949, 1951)]
    assert rows(gaps, "source", "iso3", "year") == ordered(expected)
    assert rows(combined.common_years_all_sources(fights, reconciled, budgets)) == [(1950,)]
    common = combined.common_state_codes_across_sources(fights.where("Year = 1950"), reconciled, budgets, codes)
    assert rows(common) == [("AAA",), ("BBB",)]


def test_alliances_and_disputes_between_allies(spark):
    pacts = [(7, 1, 2, 1950, 1, 0, None, 0)] * 2
    pacts += [(7, 1, 3, 1950, 0, 1, 0, 0), (8, 1, 2, 1950, None, 0, 1, 0), (9, 2, 1, 1950, 0, 0, 0, 1)]
    schema = "pact_id long, ccode1 int, ccode2 int, year int, defense int, neutrality int, nonaggression int, entente int"
    pacts = spark.createDataFrame(pacts, schema)
    assert rows(alliances.alliance_membership_per_year(pacts)) == [(1, 1950, 2, 2, 1, 1, 1, 0), (2, 1950, 1, 1, 0, 0, 0, 1)]
    disputes = [(50, 1, 2, 1950), (50, 1, 2, 1950), (50, 2, 1, 1950), (51, 1, 2, 1951), (52, None, 2, 1950)]
    disputes = spark.createDataFrame(disputes, "disno long, statea int, stateb int, year int")
    assert rows(alliances.alliance_dispute_overlap(disputes, pacts)) == [(50, 1, 2, 1950, 2, 1), (50, 2, 1, 1950, 1, 0)]


def test_rank_correlation_with_ties_and_gaps(spark):
    # ranks 1, 2.5, 2.5, 4 against 1, 3, 2, 4
    table = [(1.0, 10), (2.0, 30), (2.0, 20), (4.0, 40), (5.0, None), (NAN, 1)]
    found = profiling.profile_spearman(spark.createDataFrame(table, "x double, y int"), ["x", "y"]).collect()
    got = {(r.x, r.y): (r.n_pairs, r.correlation) for r in found}
    assert {k: v[0] for k, v in got.items()} == {("x", "x"): 5, ("x", "y"): 4, ("y", "x"): 4, ("y", "y"): 5}
    assert math.isclose(got["x", "y"][1], 4.5 / math.sqrt(4.5 * 5)) and got["x", "y"] == got["y", "x"]
    assert math.isclose(got["x", "x"][1], 1.0)


def test_most_frequent_values_break_ties_by_bytes(spark):
    table = spark.createDataFrame([(v,) for v in ["b", "b", "a", "a", "é", "c", None, "B"]], "s string")
    found = profiling.profile_top_values(table, ["s"], 3)
    assert rows(found, "rank", "value", "count", "share") == [(1, "a", 2, 0.25), (2, "b", 2, 0.25), (3, "B", 1, 0.125)]


def test_whiskers_end_at_present_values(spark):
    table = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 5, 6, 7, 8, 100, None]], "n int")
    assert rows(profiling.profile_box_stats(table, ["n"])) == [("n", 3.0, 5.0, 7.0, 1.0, 8.0, 1)]


def test_pair_density_counts_rows_per_cell(spark):
    table = spark.createDataFrame([(0.0, 0.0), (10.0, 10.0), (4.0, 9.0), (4.0, 9.0), (None, 1.0), (1.0, NAN)], "x double, y double")
    assert rows(profiling.profile_pair_density(table, "x", "y", 2)) == [(1, 1, 1), (1, 2, 2), (2, 2, 1)]


def test_trade_of_minus_one_or_less_gives_no_point(spark):
    """Made-up figures: one pair reports -9 the year before its conflict, which has no logarithm."""
    from disputelens.operators import combined

    conflicts = spark.createDataFrame(
        [(1, "AAA", "BBB", 1950, 1950, 1952), (2, "AAA", "CCC", 1950, 1950, 1950), (3, "BBB", "CCC", 1950, 1950, 1955)],
        "Conflict_ID long, Statecode_A string, Statecode_B string, Year int, Start_Year int, End_Year int",
    )
    trade = [(1, 2, 1949, 5.0, 2.0), (1, 3, 1949, -9.0, 0.0), (2, 3, 1949, 1.0, 0.0)]
    reconciled = spark.createDataFrame(trade, "state_lo int, state_hi int, year int, imports_lo double, imports_hi double")
    codes = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "CCC")], "CCode int, iso3 string")
    assert combined.duration_trade_fit(conflicts, reconciled, codes).first().n_points == 2
    assert combined.trade_dependence_vs_duration(conflicts, reconciled, codes).first().n_points == 2
