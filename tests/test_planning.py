"""Settings, commitments, removals, backtest and simulation error, worked out by hand or by plain Python."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_READ, PROVISIONED_WRITE
from billwise.operators import capacity, catalog, costs, planning
from frames import ACCOUNT, REGION, descriptor, frames_of, metric_rows, metrics_frame, policy, target

HOUR = timedelta(hours=1)
CONFIG = AdvisorConfig()


def busy(name, seed=3):
    """Two hours of uneven reads and steady writes."""
    reads = [((i * 37 + seed * i * i) % 90) * 60.0 for i in range(120)]
    return metric_rows(name, CONSUMED_READ, reads) + metric_rows(name, CONSUMED_WRITE, [30.0] * 120)


def test_commitment_is_the_cheapest_whole_number(spark):
    levels = {"a": [10.0] * 200, "b": [0.5] * 150 + [7.0] * 20}
    rows = [r for n, units in levels.items() for r in metric_rows(n, PROVISIONED_READ, units, step=HOUR)]
    rows += metric_rows("c", PROVISIONED_WRITE, [100.0] * 100, step=HOUR)  # too few hours to reserve for
    got = {r.metric_name: r for r in planning.commitment_plan(costs.hourly_provisioned(metrics_frame(spark, rows)), CONFIG).collect()}
    demand = [sum(u[h] for u in levels.values() if h < len(u)) for h in range(336)]
    cost = {r: 1.3e-4 * (0.45 * 336 * r + sum(max(d - r, 0) for d in demand)) for r in range(30)}
    best = min(cost, key=lambda r: (round(cost[r], 12), r))
    read = got[PROVISIONED_READ]
    assert read.reserved_units == best > 0
    assert (read.current_cost, read.planned_cost) == pytest.approx((cost[0], cost[best]))
    write = got[PROVISIONED_WRITE]
    assert (write.reserved_units, write.saving) == (0, 0.0) and write.current_cost == pytest.approx(6.5e-4 * 10_000)


def test_unused_indexes(spark):
    tables, *_ = frames_of(spark, [descriptor("t", indexes=["idle", "read", "silent"]), descriptor("o", "PAY_PER_REQUEST", ["i"])])
    rows = (metric_rows("t:idle", CONSUMED_READ, [0, 0]) + metric_rows("t:idle", CONSUMED_WRITE, [3, 4])
            + metric_rows("t:idle", PROVISIONED_WRITE, [10], step=HOUR) + metric_rows("t:read", CONSUMED_READ, [1])
            + metric_rows("o:i", CONSUMED_WRITE, [8]) + metric_rows("gone:i", CONSUMED_WRITE, [8]) + metric_rows("t", CONSUMED_WRITE, [8]))
    metrics = metrics_frame(spark, rows).withColumn("consumed", F.col("metric_name").startswith("Consumed"))
    got = {r.name: (r.throughput_mode, r.write_units, r.cost)
           for r in planning.unused_indexes(catalog.expand_resources(tables), metrics, CONFIG).collect()}
    assert got == {"t:idle": ("Provisioned", 7.0, pytest.approx(10 * 6.5e-4)), "t:silent": ("Provisioned", 0.0, 0.0),
                   "o:i": ("Ondemand", 8.0, pytest.approx(8 * 1.25e-6))}


@pytest.mark.parametrize("most_over", [0.01, 0.2, 1.0])
def test_tuned_settings_match_single_runs(spark, most_over):
    metrics = metrics_frame(spark, busy("a") + busy("b", 5)).cache()
    utilizations, minimums = (40, 70, 90), (1, 25)
    got = {r.name: r for r in planning.tune_autoscaling_settings(
        capacity.sweep_hourly_estimates(metrics, utilizations, minimums), CONFIG, most_over).collect()}
    options = {"a": [], "b": []}
    for u in utilizations:
        for m in minimums:
            config = CONFIG.with_settings(u, m)
            steps = capacity.estimate_capacity(metrics, config)
            hours = costs.hourly_costs(metrics, steps, config).groupBy("index_name").agg(F.sum("est_provisioned_cost").alias("cost")).collect()
            over = {r.name: r.share for r in steps.groupBy("name").agg(F.avg((F.col("unitps") > F.col("estunit")).cast("int")).alias("share")).collect()}
            for r in hours:
                options[r.index_name].append((over[r.index_name], r.cost, -u, m))
    for name, found in options.items():
        allowed = [x for x in found if x[0] <= most_over] or [x for x in found if x[0] == min(found)[0]]
        lowest = min(x[1] for x in allowed)
        best = min(x for x in allowed if x[1] <= lowest * (1 + 1e-9))
        row = got[name]
        assert (row.over_share, row.cost, -row.utilization, row.min_capacity) == (pytest.approx(best[0]), pytest.approx(best[1]), best[2], best[3])
        assert row.within_limit == (best[0] <= most_over)
        assert row.default_cost == pytest.approx(next(x[1] for x in found if x[2:] == (-70, 1)))


def test_simulation_runs_under_each_resources_own_settings(spark):
    dims = [("dynamodb:table:ReadCapacityUnits", 50.0, 5), ("dynamodb:table:WriteCapacityUnits", 90.0, 2)]
    tables = [descriptor(t) for t in ("a", "b", "half")]
    targets = [target(f"table/{t}", d, lo) for t in ("a", "b") for d, _, lo in dims] + [target("table/half", dims[0][0])]
    policies = [policy(f"table/{t}", d, [u if t == "a" else 70.0]) for t in ("a", "b", "half") for d, u, _ in dims]
    rows = [r for t in ("a", "b", "half") for r in busy(t) + metric_rows(t, PROVISIONED_READ, [40.0, 0.0], step=HOUR)]
    metrics = metrics_frame(spark, rows).cache()
    found = planning.validate_simulation(metrics, catalog.build_catalog(*frames_of(spark, tables, targets, policies)), CONFIG).collect()
    assert {(r.index_name, r.metric_name) for r in found} == {("a", PROVISIONED_READ), ("b", PROVISIONED_READ)}
    own = AdvisorConfig(read_utilization=50, write_utilization=90, read_min_capacity=5, write_min_capacity=2)
    hours = [r.est_provisioned_unit for r in costs.hourly_costs(metrics, capacity.estimate_capacity(metrics, own), own)
             .where(f"index_name = 'a' AND metric_name = '{PROVISIONED_READ}'").orderBy("timestamp").collect()]
    a = next(r for r in found if r.index_name == "a")
    assert (a.hours, a.mean_actual) == (2, 20.0)
    assert a.mean_simulated == pytest.approx(sum(hours) / 2)
    assert a.mean_abs_error == pytest.approx((abs(hours[0] - 40) + hours[1]) / 2)
    assert a.error_share == pytest.approx(a.mean_abs_error / 20)


def test_backtest_prices_the_earlier_advice(spark):
    schema = "account_id string, region string, index_name string, metric_name string, est_provisioned_cost double, current_provisioned_cost double, ondemand_cost double"

    def totals(**by_name):
        return spark.createDataFrame([(ACCOUNT, REGION, n, PROVISIONED_READ, *map(float, v)) for n, v in by_name.items()], schema)

    first = totals(t=(5, 20, 9), o=(9, 0, 5), gone=(1, 1, 1))
    second = totals(t=(8, 10, 3), o=(4, 0, 6), new=(1, 1, 1))
    known = catalog.build_catalog(*frames_of(spark, [descriptor("t"), descriptor("o", "PAY_PER_REQUEST")]))
    got = {r.index_name: tuple(r)[4:] for r in planning.backtest_recommendation(first, second, known, CONFIG).collect()}
    assert got == {"t": ("Provisioned", "Provisioned_Modify", "Ondemand", 8.0, 3.0, 5.0),
                   "o": ("Ondemand", "Ondemand", "Provisioned", 6.0, 4.0, 2.0)}


def test_empty_series_give_empty_plans(spark):
    metrics = metrics_frame(spark, [])
    assert planning.commitment_plan(costs.hourly_provisioned(metrics), CONFIG).count() == 0
    assert planning.tune_autoscaling_settings(capacity.sweep_hourly_estimates(metrics, (70,), (1,)), CONFIG).count() == 0
