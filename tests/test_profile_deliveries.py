"""Profiles that grow by deliveries against the values themselves, on small made-up tables."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from disputelens.plans import jobs
from disputelens.sources import read_table
from disputelens.streaming.profiles import add_deliveries, current_profile


def test_any_order_and_repeats_give_the_profile_of_all_rows(spark, scratch):
    pick = random.Random(6)
    rows = [(i % 7 if i > 50 else 9, pick.choice([pick.gauss(0, 50), -9.0, 0.0, -0.0, None, math.nan]), None) for i in range(30_000)]
    table = spark.createDataFrame(rows, "delivery int, flow double, nothing double")
    store = os.path.join(scratch, "profile")
    for part in ["delivery in (3, 4)", "delivery = 9", "delivery < 3", "delivery = 9", "delivery in (5, 6)", "delivery = 3"]:
        add_deliveries(table.where(part), ["flow", "nothing"], F.col("delivery"), store)
    got = {r.column_name: r for r in current_profile(spark, store).collect()}
    values = sorted(v for _, v, _ in rows if v is not None and not math.isnan(v))
    flow, n = got["flow"], len(values)
    assert (flow.n_rows, flow.n_missing, flow.min_value, flow.max_value) == (30_000, 30_000 - n, values[0], values[-1])
    assert math.isclose(flow.mean, sum(values) / n, rel_tol=1e-9)
    assert abs(flow.approx_distinct - len(set(values))) <= 0.05 * len(set(values))
    for p, v in ((0.25, flow.q1), (0.5, flow.median), (0.75, flow.q3)):
        assert v in values
        assert sum(x < v for x in values) <= math.ceil(p * n) + 0.01 * n
        assert sum(x <= v for x in values) >= math.ceil(p * n) - 0.01 * n
    assert tuple(got["nothing"][1:]) == (30_000, 30_000, None, None, None, 0, None, None, None)


def test_trade_profile_does_not_change_when_run_again(spark, data_root, scratch):
    folder, store = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "profile")
    first = sorted(jobs.profile_deliveries(spark, folder, store).drop("mean").collect())
    assert sorted(jobs.profile_deliveries(spark, folder, store).drop("mean").collect())[0][:6] == first[0][:6]
    n_rows = read_table(spark, folder, "trade_flows").count()
    assert [(r.column_name, r.n_rows) for r in first] == [("flow1", n_rows), ("flow2", n_rows), ("year", n_rows)]
