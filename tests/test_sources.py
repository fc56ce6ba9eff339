"""Delimited text and Parquet sources and sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from disputelens.plans import jobs
from disputelens.sources import csv_scan, csv_scan_delimited, csv_sink, parquet_sink

SCHEMA = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("name", T.StringType())])


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


@pytest.mark.parametrize("end", [b"\n", b"\r\n", b"\r"])
def test_record_ends(spark, scratch, end):
    path = _write(scratch, "t.csv", end.join([b"code,name", b"1,a", b"2,b"]) + end)
    assert sorted(csv_scan(spark, path, SCHEMA).collect()) == [(1, "a"), (2, "b")]


def test_na_is_missing_but_nam_is_text(spark, scratch):
    path = _write(scratch, "t.csv", b"code,name\n1,NA\n2,NAM\nNA,x\n")
    rows = sorted(csv_scan(spark, path, SCHEMA).collect(), key=str)
    assert (1, None) in rows and (2, "NAM") in rows and (None, "x") in rows


def test_doubled_quotes_and_delimiters(spark, scratch):
    path = _write(scratch, "t.csv", b'code;name\n1;"say ""hi"", then go"\n')
    rows = csv_scan(spark, path, SCHEMA, sep=";").collect()
    assert rows == [(1, 'say "hi", then go')]


def test_columns_matched_by_header_name(spark, scratch):
    path = _write(scratch, "t.csv", b"name,extra,code\na,z,1\n")
    assert csv_scan(spark, path, SCHEMA).collect() == [(1, "a")]


@pytest.mark.parametrize("rows", [b"1,a\n2,b,c\n", b"1,a\n2\n"])
@pytest.mark.parametrize("multiline", [False, True])
def test_ragged_row_stops_every_job_that_reads_it(spark, scratch, rows, multiline):
    path = _write(scratch, "t.csv", b"code,name\n" + rows)
    for table in (csv_scan_delimited(spark, path, multiline=multiline), csv_scan(spark, path, SCHEMA, strict=True)):
        for job in (table.count, table.select("code").collect, table.collect):
            with pytest.raises(Exception, match="malformed row"):
                job()


def test_files_with_different_headers_are_not_mixed(spark, scratch):
    _write(scratch, "a.csv", b"code,name\n1,a\n")
    _write(scratch, "b.csv", b"name,code\na,1\n")
    with pytest.raises(Exception):
        csv_scan(spark, scratch, SCHEMA, strict=True).collect()


def test_import_of_original_text_files(spark, scratch):
    """Made-up files: columns in another order, an extra column, and a field with delimiter, quote and line break."""
    raw = "notes;disno;statea;stateb;year;strtyr;endyear;outcome;fatlev;hihost;rolea;roleb;severity;severitya;severityb;"
    raw += "namea;nameb;war;release;recorded_at;more"
    row = '{};7;{};2;1950;1950;1951;5;{};3;1;3;1.5;2.5;0;A;B;0;1;2001-02-03T04:05:06.000007Z;x'
    rows = [row.format('"a ""b""; c\nd"', 1, 2), row.format("NA", 1, ""), row.format("", 9, 2), row.format("n", 1, 2)]
    _write(scratch, "dispute_dyads.csv", "\n".join([raw, *rows]).encode())
    _write(scratch, "countries.csv", b"StateAbb;CCode;StateNme;iso3\nA;1;Aland;AAA\nA;1;Aland;AAA\nB;2;B;BBB\nC;9;C;NA\n")
    trade = b"ccode1;ccode2;year;flow1;flow2;source1;source2;reported_at;comment\n1;2;1950;-9;NA;1;2;2001-01-01T00:00:00.000001Z;\"\"\n"
    _write(scratch, "trade_flows.csv", trade)
    pact = "pact_id;ccode1;ccode2;year;defense;neutrality;nonaggression;entente;start_year;end_year;pact_name;recorded_at"
    _write(scratch, "alliance_years.csv", f"{pact}\n1;1;2;1950;1;0;NA;0;1949;;Pact (1);2001-01-01T00:00:00Z\n".encode())
    out = os.path.join(scratch, "out")
    for _ in range(2):
        got = jobs.import_source_files(spark, scratch, ";", out).collect()
        assert [tuple(r) for r in got] == [(7, "AAA", "BBB", 1950, 1950, 1951, 5, 2, 3, 1, 3, 1.5, 2.5, 0.0)] * 2
    stored = spark.read.parquet(f"{out}/trade_flows").first()
    assert (stored.flow1, stored.flow2, stored.comment, stored.reported_at.microsecond) == (-9.0, None, None, 1)
    assert spark.read.parquet(f"{out}/alliance_years").first().end_year is None
    _write(scratch, "trade_flows.csv", trade + b"1;2;1951;1;1;1;2;2001-01-01T00:00:00Z;a;b\n")
    with pytest.raises(Exception, match="malformed row"):
        jobs.import_source_files(spark, scratch, ";", out)


def test_header_only(spark, scratch):
    path = _write(scratch, "t.csv", b"code,name\n")
    assert csv_scan(spark, path, SCHEMA).count() == 0


def test_csv_round_trip_keeps_text_byte_for_byte(spark, scratch):
    # Made-up names with commas, quotes, double spaces, accents and edge spaces.
    rows = [(1, 'Côte, "Ivoire"'), (2, "two  spaces"), (3, " edge "), (4, None), (5, "Ünïcode‑hyphen")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = os.path.join(scratch, "out")
    csv_sink(df, out)
    csv_sink(df, out)
    assert sorted(csv_scan(spark, out, SCHEMA).collect(), key=str) == sorted(rows, key=str)


def test_parquet_overwrite_replaces_earlier_output(spark, scratch):
    out = os.path.join(scratch, "p")
    parquet_sink(spark.range(10), out)
    parquet_sink(spark.range(3), out)
    assert spark.read.parquet(out).count() == 3


def test_extra_index_column_is_ignored(spark, scratch):
    from disputelens.sources import read_table

    folder = os.path.join(scratch, "tables")
    df = spark.createDataFrame([(1, "AAA", 0)], "CCode int, iso3 string, __index_level_0__ long")
    df.write.parquet(os.path.join(folder, "iso_mapping.parquet"))
    assert read_table(spark, folder, "iso_mapping").columns == ["CCode", "iso3"]
