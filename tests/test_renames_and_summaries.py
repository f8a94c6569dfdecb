"""Renamed tables, rolling percentiles and the plan of changes against plain versions."""

import math
import random
import tempfile
from datetime import date, timedelta

from billwise.config import AdvisorConfig, CONSUMED_READ
from billwise.operators.planning import change_plan
from billwise.operators.renames import renamed_resources
from frames import  metric_rows, metrics_frame

CONFIG = AdvisorConfig()
FIRST, HOUR = CONFIG.window_start, timedelta(hours=1)


def test_matches_equal_taking_the_best_pair_again_and_again(spark):
    rnd = random.Random(3)
    tables, rows = {}, []
    for i in range(40):
        start, end = sorted(rnd.sample(range(0, 336, 12), 2))
        units = rnd.choice([0, 1, 2, 2, 3, 5, 8])
        account = rnd.choice(["a", "b"])
        tables[account, f"t{i}"] = (start, end, 2 * units / (end - start + 1))
        rows += [r for at in (start, end) for r in metric_rows(f"t{i}", CONSUMED_READ, [units], FIRST + at * HOUR, account=account)]
    pairs = []
    for (account, old), (s1, e1, r1) in tables.items():
        for (other, new), (s2, e2, r2) in tables.items():
            if account == other and e1 < 312 and s2 > 24 and s2 > s1 and e2 > e1 and abs(s2 - e1) <= 72 and min(r1, r2) > 0 and min(r1, r2) / max(r1, r2) >= 0.5:
                pairs.append((-min(r1, r2) / max(r1, r2), abs(s2 - e1), old, new, account))
    expected = set()
    for _, _, old, new, account in sorted(pairs):
        if not any(a == account and (o == old or n == new) for a, o, n in expected):
            expected.add((account, old, new))
    got = renamed_resources(metrics_frame(spark, rows), CONFIG).collect()
    assert len(expected) > 3 and {(r.account_id, r.old_name, r.new_name) for r in got} == expected and len(got) == len(expected)


def test_change_plan(spark):
    tuned = spark.createDataFrame([("a", "r", name, 70.0, 5, cost, ok) for name, cost, ok in [
        ("t", 1.0, True), ("t:i", 2.0, True), ("u", 1.0, False), ("v", 9.0, True), ("w", 1.0, True), ("gone", 1.0, True)]],
        "account_id string, region string, name string, utilization double, min_capacity bigint, cost double, within_limit boolean")
    totals = spark.createDataFrame([("a", "r", name, m, od / 2, prov / 2) for name, od, prov in [
        ("t", 2.0, 9.0), ("t:i", 4.0, 1.0), ("u", 3.0, 8.0), ("v", 9.5, 10.0), ("w", 0.0, 0.0), ("gone", 5.0, 5.0)] for m in "xy"],
        "account_id string, region string, index_name string, metric_name string, ondemand_cost double, current_provisioned_cost double")
    resources = spark.createDataFrame([("a", "r", t, i, "Provisioned") for t, i in [("t", None), ("t", "i"), ("u", None), ("v", None), ("w", None)]],
                                      "account_id string, region string, table_name string, index_name string, throughput_mode string")
    got = {r.name: (r.action, r.new_utilization, r.current_cost, r.planned_cost) for r in change_plan(tuned, totals, resources).collect()}
    assert got == {"t": ("provisioned", 70, 9, 1), "t:i": ("provisioned", 70, 1, 2), "u": ("ondemand", None, 8, 3),
                   "v": ("keep", None, 10, 10), "w": ("keep", None, 0, 0)}
