"""Release merges, streaming ingest and streaming counts: restarts, repeats and any batch order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from disputelens.operators.cleaning import clean_conflicts, latest_dispute_revisions
from disputelens.operators.conflicts import approx_conflict_involvement, conflict_involvement
from disputelens.plans import jobs
from disputelens.schemas import DISPUTE_DYADS, DISPUTE_ROW_KEY
from disputelens.sources import read_table
from disputelens.streaming.ingest import (
    current_conflicts,
    dispute_store,
    read_involvement,
    start_dispute_ingest,
    start_involvement_stream,
)
from disputelens.streaming.store import RevisionStore

from compare import assert_same_rows


def _folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_merge_is_order_free_and_idempotent(spark, data_root, scratch):
    raw = read_table(spark, _folder(data_root), "dispute_dyads")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    store = dispute_store(spark, os.path.join(scratch, "store"))
    for i in [2, 0, 1]:
        store.merge(parts[i])
    store.merge(parts[0])
    store.merge(parts[1].limit(3))
    assert_same_rows(store.read().collect(), latest_dispute_revisions(raw).collect())


def test_stream_ingest_survives_restart(spark, data_root, scratch):
    raw = read_table(spark, _folder(data_root), "dispute_dyads")
    source = os.path.join(scratch, "incoming")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(source, f"part{i}"))
    store = os.path.join(scratch, "store")
    ckpt = os.path.join(scratch, "ckpt")
    glob = os.path.join(source, "part*")
    q = start_dispute_ingest(spark, glob, store, ckpt, base_path=source, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    parts[2].write.parquet(os.path.join(source, "part2"))
    parts[0].write.parquet(os.path.join(source, "part3"))
    q = start_dispute_ingest(spark, glob, store, ckpt, base_path=source, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    lookup = jobs.load_code_lookup(spark, _folder(data_root))
    got = current_conflicts(dispute_store(spark, store), lookup, unique=True)
    expected = clean_conflicts(latest_dispute_revisions(raw), lookup, unique=True)
    assert_same_rows(got.collect(), expected.collect())


def test_involvement_stream_ignores_repeats(spark, data_root, scratch):
    rows = jobs.load_conflicts(spark, _folder(data_root))
    source = os.path.join(scratch, "conflicts")
    first, second = rows.randomSplit([1.0, 1.0], seed=1)
    first.write.parquet(os.path.join(source, "a"))
    sink = os.path.join(scratch, "counts")
    ckpt = os.path.join(scratch, "ckpt")
    src_glob = os.path.join(source, "*", "*.parquet")
    q = start_involvement_stream(spark, src_glob, sink, ckpt)
    q.processAllAvailable()
    q.stop()
    second.write.parquet(os.path.join(source, "b"))
    first.write.parquet(os.path.join(source, "c"))
    q = start_involvement_stream(spark, src_glob, sink, ckpt)
    q.processAllAvailable()
    q.stop()
    assert_same_rows(read_involvement(spark, sink).collect(), conflict_involvement(rows).collect())


def test_approx_involvement_within_bounds(spark, data_root):
    rows = jobs.load_conflicts(spark, os.path.join(data_root, "sf0.01"))
    exact = {r.Statecode: r.Total_Conflicts for r in conflict_involvement(rows).collect()}
    approx = {r.Statecode: r.Total_Conflicts for r in approx_conflict_involvement(rows).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= max(1, 0.05 * n)


def test_phase_trade_covers_every_conflict_pair(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.conflict_phase_trade(spark, folder)
    pairs = jobs.dyad_trade_spending_in_conflict(spark, folder).select("Conflict_ID", "state_lo", "state_hi").distinct()
    assert out.select("Conflict_ID", "state_lo", "state_hi").distinct().count() == pairs.count()
    assert out.where(~F.col("phase").isin("before", "during", "after")).count() == 0


def test_phase_trade_matches_direct_computation(spark, data_root):
    import math

    import duckdb

    from disputelens.plans.reference_sql import reference_block_sql, reference_sql

    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ["state_codes", "iso_mapping", "iso_overrides", "dispute_dyads", "trade_flows", "military_spending"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE TABLE pair_trade AS {reference_block_sql('iso_pair_trade')}")
    con.execute(f"CREATE TABLE spend AS {reference_block_sql('spending')}")
    spans = con.execute(
        f"""WITH c AS ({reference_sql('clean_conflicts')})
            SELECT Conflict_ID, least(Statecode_A, Statecode_B), greatest(Statecode_A, Statecode_B),
                   min(Start_Year), max(End_Year)
            FROM c WHERE Statecode_A <> Statecode_B GROUP BY 1, 2, 3"""
    ).fetchall()
    got = {(r.Conflict_ID, r.state_lo, r.state_hi, r.phase): r for r in jobs.conflict_phase_trade(spark, folder).collect()}
    assert len(got) == 3 * len(spans)

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))

    for cid, lo, hi, start, end in spans:
        for phase, first, last in [("before", start - 5, start - 1), ("during", start, end), ("after", end + 1, end + 5)]:
            r = got[(cid, lo, hi, phase)]
            assert (r.first_year, r.last_year) == (first, last)
            n, mean = con.execute(
                "SELECT count(trade), avg(trade) FROM pair_trade WHERE iso_lo = ? AND iso_hi = ? AND year BETWEEN ? AND ?",
                [lo, hi, first, last],
            ).fetchone()
            assert r.n_trade_years == n and close(r.mean_trade, mean)
            s_lo = con.execute(
                "SELECT avg(spending) FROM spend WHERE iso3 = ? AND year BETWEEN ? AND ?", [lo, first, last]
            ).fetchone()[0]
            assert close(r.mean_spending_lo, s_lo)


def test_merge_rerun_after_a_stop_before_refresh(spark, data_root, scratch):
    from pyspark.sql import functions as F

    raw = read_table(spark, _folder(data_root), "dispute_dyads")
    first, second = raw.randomSplit([1.0, 1.0], seed=8)
    store = dispute_store(spark, os.path.join(scratch, "store"))
    store.merge(first)
    # A stop after the batch reached the log but before the current table was refreshed.
    logged = second.select(*store.columns).withColumn("bucket", store._bucket()).withColumn("batch", F.lit(store.delivery_id(second)))
    store._write_partitions(logged, store.log_path, ["bucket", "batch"])
    store.merge(second)
    assert_same_rows(store.read().collect(), latest_dispute_revisions(raw).collect())


def test_waiting_releases_are_filed_apart_and_merged_at_once(spark, data_root, scratch, monkeypatch):
    refreshed, refresh = [], RevisionStore.refresh
    monkeypatch.setattr(RevisionStore, "refresh", lambda store, years: refreshed.append(years) or refresh(store, years))
    raw = read_table(spark, _folder(data_root), "dispute_dyads")
    for _ in range(2):
        got = jobs.merge_dispute_release(spark, _folder(data_root), store=f"{scratch}/store")
    log = spark.read.parquet(f"{scratch}/store/log")
    assert log.select("batch").distinct().count() == log.select("release").distinct().count() > 1
    assert log.count() == raw.dropna(subset=DISPUTE_ROW_KEY).count()
    assert len(refreshed) == 2
    lookup = jobs.load_code_lookup(spark, _folder(data_root))
    assert_same_rows(got.collect(), clean_conflicts(latest_dispute_revisions(raw), lookup, unique=True).collect())


def test_latest_revision_is_found_with_each_text_held_once(spark, scratch):
    nan = float("nan")
    rows = [
        (1, 2, 3, 1950, 1, nan, "a"), (1, 2, 3, 1950, 1, None, "b"), (1, 2, 3, 1950, 1, 0.5, None),  # any number beats none
        (2, 2, 3, 1950, 1, None, None), (2, 2, 3, 1950, 1, nan, None),  # all else equal, NaN is kept before null
        (3, 2, 3, 1950, 2, None, None), (3, 2, 3, 1950, 1, 9.0, "z"), (3, 2, 3, None, 9, 9.0, "z"),
    ]
    table = spark.createDataFrame(rows, "disno long, statea int, stateb int, year int, release int, severity double, notes string")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in DISPUTE_DYADS if f.name not in table.columns}
    store = dispute_store(spark, os.path.join(scratch, "store"))
    store.merge(table.withColumns(missing))
    got = [(r.disno, r.release, str(r.severity), r.notes) for r in store.read().orderBy("disno").collect()]
    assert got == [(1, 1, "0.5", None), (2, 1, "nan", None), (3, 2, "None", None)]
    plan = store._latest(table.withColumns(missing).withColumn("bucket", F.col("year")))._jdf.queryExecution().analyzed()
    winner = plan.children().apply(0).schema().apply("_w").dataType().simpleString(1000)
    assert winner.count(": string") == 3


def test_trade_arrives_in_two_deliveries(spark, data_root, scratch):
    """Halves of a table, delivered one after the other and in either order, give what the whole gives."""
    flows = spark.read.parquet(f"{data_root}/sf0.001/trade_flows.parquet")
    halves = [flows.where(F.crc32(F.col("year").cast("string")) % 2 == i) for i in (0, 1)]
    for i, half in enumerate(halves):
        half.write.parquet(f"{scratch}/half{i}/trade_flows.parquet")
    for i in (1, 0):
        merged = jobs.trade_latest_reports(spark, f"{scratch}/half{i}", store=f"{scratch}/store")
    whole = jobs.trade_latest_reports(spark, f"{data_root}/sf0.001", store=f"{scratch}/other")
    assert_same_rows(merged.collect(), whole.collect())


def test_tables_of_two_folders_stay_apart(spark):
    assert jobs.table_path(spark, "conflicts", "/a") == jobs.table_path(spark, "conflicts", "/a/")
    assert jobs.table_path(spark, "conflicts", "/a") != jobs.table_path(spark, "conflicts", "/b")
    assert spark.sparkContext.getCheckpointDir() not in jobs.table_path(spark, "conflicts", "/a")


def test_empty_tables_give_no_rows_and_later_deliveries_work(spark, data_root, scratch):
    real, empty = _folder(data_root), os.path.join(scratch, "tables")
    for name in ("dispute_dyads", "trade_flows"):
        read_table(spark, real, name).where("false").write.parquet(f"{empty}/{name}.parquet")
    for name in ("state_codes", "iso_mapping", "iso_overrides"):
        read_table(spark, real, name).write.parquet(f"{empty}/{name}.parquet")
    for n, job in enumerate([jobs.merge_dispute_release, jobs.stream_dispute_ingest, jobs.trade_latest_reports]):
        store = os.path.join(scratch, f"store{n}")
        assert job(spark, empty, store=store).collect() == []
        if job is not jobs.stream_dispute_ingest:  # a stream goes on with its own source
            assert_same_rows(job(spark, real, store=store).collect(), job(spark, real, store=f"{store}_new").collect())
