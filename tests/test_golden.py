"""A hand-worked case: nine raw rows and a lookup with a repeat, a merge and a gap."""

from __future__ import annotations

import math

import pytest

from disputelens.operators import cleaning, conflicts

# Country codes: code 1 repeated, codes 3 and 4 merge into CCC, code 5 has none.
LOOKUP = [("S1", 1, "One", "AAA"), ("S1", 1, "One", "AAA"), ("S2", 2, "Two", "BBB"),
          ("S3", 3, "Three", "CCC"), ("S4", 4, "Four", "CCC"), ("S5", 5, "Five", None),
          ("S6", 6, "Six", "DDD")]

RAW_COLUMNS = ("disno bigint, statea int, stateb int, year int, strtyr int, endyear int, outcome int, "
               "fatlev int, hihost int, rolea int, roleb int, severity double, severitya double, severityb double")

RAW = [
    (10, 1, 2, 1950, 1950, 1951, 0, 4, 4, 1, 3, 8.0, 8.0, 5.0),
    (10, 2, 1, 1950, 1950, 1951, 0, 4, 4, 3, 1, 8.0, 5.0, 8.0),
    (10, 1, 2, 1951, 1950, 1951, 1, 2, 4, 1, 3, 6.0, 6.0, 3.0),
    (10, 2, 3, 1951, 1951, 1951, 2, 2, 4, 3, 2, 6.0, 3.0, 6.0),
    (20, 3, 4, 1961, 1961, 1961, 5, 0, 3, 1, 3, 2.0, 2.0, 1.0),
    (30, 1, 5, 1940, 1940, 1940, 6, 1, 4, 1, 3, 4.0, 4.0, 4.0),
    (40, 1, 6, 1970, 1969, 1972, 9, 0, 2, 2, 4, 1.0, 1.0, 1.0),
    (50, 2, 3, 1980, 1980, 1980, 5, 1, None, 1, 3, 3.0, 3.0, 2.0),
    (60, 9, 1, 1990, 1990, 1990, 8, 0, 2, 1, 3, 1.0, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def clean(spark):
    countries = spark.createDataFrame(LOOKUP, "StateAbb string, CCode int, StateNme string, iso3 string")
    raw = spark.createDataFrame(RAW, RAW_COLUMNS)
    return cleaning.clean_conflicts(raw, countries).cache()


def test_cleaning_keeps_complete_mapped_rows(clean):
    rows = clean.collect()
    assert len(rows) == 6
    assert sorted({r.Conflict_ID for r in rows}) == [10, 20, 40]
    self_pair = [r for r in rows if r.Conflict_ID == 20][0]
    assert (self_pair.Statecode_A, self_pair.Statecode_B) == ("CCC", "CCC")


def test_every_dropped_row_has_one_reason(spark):
    countries = spark.createDataFrame(LOOKUP, "StateAbb string, CCode int, StateNme string, iso3 string")
    report = cleaning.dropped_rows_report(spark.createDataFrame(RAW, RAW_COLUMNS), countries)
    assert {r.reason: r.n_rows for r in report.collect()} == {
        "statea_unmapped": 1, "stateb_unmapped": 1, "missing_value": 1, "kept": 6
    }


def test_involvement(clean):
    got = {r.Statecode: (r.Total_Conflicts, r.Log_Conflicts) for r in conflicts.conflict_involvement(clean).collect()}
    assert {k: v[0] for k, v in got.items()} == {"AAA": 2, "BBB": 1, "CCC": 2, "DDD": 1}
    assert math.isclose(got["AAA"][1], 1.0986122886681098)
    assert math.isclose(got["DDD"][1], 0.6931471805599453)


def test_overview(clean):
    a = conflicts.overview_metrics(clean).collect()[0]
    assert (a.Recorded_Conflicts, a.Year_Min, a.Year_Max, a.Year_Range, a.Involved_States) == (3, 1950, 1972, "1950 - 1972", 3)
    b = conflicts.overview_metrics(clean, sides="both").collect()[0]
    assert b.Involved_States == 4


def test_year_bounds(clean):
    r = conflicts.year_bounds(clean).collect()[0]
    assert (r.Year_Min, r.Year_Max) == (1950, 1970)


def test_search(clean):
    rows = conflicts.conflict_search(clean, ["AAA"], 1951, 1970).collect()
    assert sorted((r.Conflict_ID, r.Year) for r in rows) == [(10, 1951), (40, 1970)]
    assert conflicts.conflict_search(clean, ["DDD"], 1900, 2000).count() == 0
    assert conflicts.conflict_search(clean, [], 1900, 2000).count() == 0
    assert conflicts.conflict_search(clean, ["AAA"], 1970, 1951).count() == 0


def test_detail_takes_latest_row_with_tie_break(clean):
    r = conflicts.conflict_detail(clean, 10).collect()[0]
    assert r.Period == "1951 - 1951"
    assert r.Max_Fatality == 4
    assert (r.Outcome, r.Outcome_Label) == (2, "Victory for state B")
    assert (r.State_A, r.Role_A, r.Role_A_Label, r.Severity_A) == ("BBB", 3, "Primary target", 3.0)
    assert (r.State_B, r.Role_B, r.Role_B_Label, r.Severity_B) == ("CCC", 2, "Joiner on initiator side", 6.0)


def test_detail_does_not_depend_on_partitioning(clean):
    a = sorted(conflicts.conflict_detail(clean).collect())
    b = sorted(conflicts.conflict_detail(clean.repartition(7)).collect())
    assert a == b


def test_unknown_codes_give_null_labels(spark):
    df = spark.createDataFrame([(10, 0, -9)], "Outcome int, Role_A int, Role_B int")
    from disputelens.functions import outcome_label, role_label

    r = df.select(outcome_label("Outcome").alias("o"), role_label("Role_A").alias("a"), role_label("Role_B").alias("b")).collect()[0]
    assert (r.o, r.a, r.b) == (None, None, None)


def test_strict_label_fails_on_unknown_code(spark):
    from disputelens.functions import outcome_label

    df = spark.createDataFrame([(10,)], "Outcome int")
    with pytest.raises(Exception):
        df.select(outcome_label("Outcome", strict=True)).collect()


def test_timeline_numbers_rows_in_year_order(clean):
    rows = conflicts.conflict_timeline(clean, 10).orderBy("Position").collect()
    assert [r.Position for r in rows] == [1, 2, 3, 4]
    assert [r.Year for r in rows] == [1950, 1950, 1951, 1951]
    assert [r.Statecode_A for r in rows] == ["AAA", "BBB", "AAA", "BBB"]
    assert conflicts.conflict_timeline(clean, 999).count() == 0


def test_small_aggregates(clean, spark):
    assert conflicts.recorded_conflicts(clean).collect()[0][0] == 3
    assert tuple(conflicts.year_span(clean).collect()[0]) == (1950, 1972)
    assert conflicts.involved_states(clean).collect()[0][0] == 3
    assert conflicts.involved_states(clean, "both").collect()[0][0] == 4
    firsts = {r.Conflict_ID: r.First_Year for r in conflicts.distinct_values(clean, "Conflict_ID", "Year").collect()}
    assert firsts == {10: 1950, 20: 1961, 40: 1970}
    counts = spark.createDataFrame([("DEU", 2), ("DEU", 3), (None, 1)], "s string, n long")
    assert conflicts.grouped_sum(counts, "s", "n").collect() == [("DEU", 5)]
