"""Code crosswalk edge cases: repeated keys, null keys, overrides that fill and beat."""

from __future__ import annotations

import os

from disputelens.operators import crosswalk
from disputelens.sources import csv_to_parquet


def test_build_countries_keeps_every_state_row(spark):
    states = spark.createDataFrame(
        [("AAA", 1, "One"), ("AAA", 1, "One"), ("BBB", 2, "Two"), ("CCC", 3, "Three"), ("DDD", 4, "Four")],
        "StateAbb string, CCode int, StateNme string",
    )
    mapping = spark.createDataFrame([(1, "XAA"), (2, "XBB"), (9, "XZZ"), (None, "XNN")], "CCode int, iso3 string")
    overrides = spark.createDataFrame([(2, "XOV"), (3, "XFI"), (8, "XUN")], "CCode int, iso3 string")
    got = sorted(tuple(r) for r in crosswalk.build_countries(states, mapping, overrides).collect())
    assert got == [
        ("AAA", 1, "One", "XAA"),
        ("AAA", 1, "One", "XAA"),
        ("BBB", 2, "Two", "XOV"),
        ("CCC", 3, "Three", "XFI"),
        ("DDD", 4, "Four", None),
    ]


def test_no_overrides_and_repeated_key_with_different_values(spark):
    states = spark.createDataFrame([("A", 1, "One")], "StateAbb string, CCode int, StateNme string")
    mapping = spark.createDataFrame([(1, "ZZZ"), (1, "AAA")], "CCode int, iso3 string")
    overrides = spark.createDataFrame([], "CCode int, iso3 string")
    rows = crosswalk.build_countries(states, mapping, overrides).collect()
    assert len(rows) == 1 and rows[0].iso3 == "AAA"


def test_resolve_codes_equals_countries_lookup(spark):
    states = spark.createDataFrame(
        [("A", 1, "x"), ("A", 1, "x"), ("B", 2, "y"), ("C", 3, "z")], "StateAbb string, CCode int, StateNme string"
    )
    mapping = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (7, "GGG")], "CCode int, iso3 string")
    overrides = spark.createDataFrame([(2, "CCC"), (3, "DDD"), (8, "HHH")], "CCode int, iso3 string")
    a = sorted(tuple(r) for r in crosswalk.resolve_codes(states, mapping, overrides).collect())
    countries = crosswalk.build_countries(states, mapping, overrides)
    b = sorted(tuple(r) for r in crosswalk.country_lookup(countries).collect())
    assert a == b == [(1, "AAA"), (2, "CCC"), (3, "DDD")]


def test_recoding_keeps_row_count_and_nulls_unknown_codes(spark):
    countries = spark.createDataFrame(
        [("A", 1, "x", "AAA"), ("A", 1, "x", "AAA"), ("B", 2, "y", None)], "StateAbb string, CCode int, StateNme string, iso3 string"
    )
    facts = spark.createDataFrame([(1, 2), (2, 1), (5, None), (1, 1)], "a int, b int")
    got = crosswalk.recode_states(facts, ["a", "b"], countries).collect()
    assert len(got) == 4
    assert sorted((tuple(r) for r in got), key=str) == sorted([("AAA", None), (None, "AAA"), (None, None), ("AAA", "AAA")], key=str)


def test_dedupe_by_key_keeps_the_first_row_in_order(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "b"), (1, 1, "a"), (2, 5, "z")], "k int, o int, v string")
    got = sorted(tuple(r) for r in crosswalk.dedupe_by_key(df, ["k"], ["o"]).collect())
    assert got == [(1, 1, "a"), (2, 5, "z")]


def test_merged_codes_report(spark):
    countries = spark.createDataFrame(
        [("A", 260, "x", "DEU"), ("B", 255, "y", "DEU"), ("B", 255, "y", "DEU"), ("C", 2, "z", "USA"), ("D", 5, "w", None)],
        "StateAbb string, CCode int, StateNme string, iso3 string",
    )
    got = [tuple(r) for r in crosswalk.merged_codes_report(countries).collect()]
    assert got == [("DEU", 2, [255, 260])]


def test_csv_to_parquet_round_trip(spark, scratch):
    src = os.path.join(scratch, "trade.csv")
    with open(src, "w") as f:
        f.write("ccode1,ccode2,year,flow1\n2,20,1990,1.5\n2,20,1990,1.5\n20,2,1991,NA\n")
    out = csv_to_parquet(spark, src, os.path.join(scratch, "trade_parquet"))
    assert out.columns == ["ccode1", "ccode2", "year", "flow1"]
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([(2, 20, 1990, 1.5), (2, 20, 1990, 1.5), (20, 2, 1991, None)], key=str)
