"""Fleet and traffic reports on small inputs with results worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from billwise.config import AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_READ, PROVISIONED_WRITE
from billwise.operators import advice, capacity, catalog, fleet, traffic
from frames import ACCOUNT, REGION, START, UTC, descriptor, frames_of, metric_rows, metrics_frame

HOUR, MINUTE = timedelta(hours=1), timedelta(minutes=1)
CONFIG = AdvisorConfig()
SUMMARY = ("account_id string, region string, index_name string, metric_name string, status string, recommended_mode string, "
           "current_cost double, recommended_cost double, ondemand_cost double, number_of_days long")


def at(*minutes, name="t", metric=CONSUMED_READ, unit=60.0):
    return [r for m in minutes for r in metric_rows(name, metric, [unit], START + m * MINUTE)]


def naive(ts):
    return ts.replace(tzinfo=None)


def by(frame, *keys):
    """What is in each row beside account, region and the given keys."""
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]:
            tuple(v for k, v in r.asDict().items() if k not in (*keys, "account_id", "region")) for r in frame.collect()}


def test_sessions_end_after_thirty_quiet_minutes(spark):
    got = traffic.traffic_sessions(metrics_frame(spark, at(0, 29, 59, 60))).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.minutes, r.units) for r in got] == [
        (naive(START), naive(START + 30 * MINUTE), 2, 120.0), (naive(START + 59 * MINUTE), naive(START + 61 * MINUTE), 2, 120.0)]


@pytest.mark.parametrize("first, last, days", [(20, 28, 1), (20, 43, 1), (20, 44, 2), (0, 0, 1)])
def test_observed_days_are_whole_periods(spark, first, last, days):
    day = datetime(2026, 11, 3, tzinfo=UTC)
    totals = spark.createDataFrame([(ACCOUNT, REGION, "t", PROVISIONED_READ, day + first * HOUR, day + last * HOUR)],
                                   "account_id string, region string, index_name string, metric_name string, first_hour timestamp, last_hour timestamp")
    assert advice.observed_days(totals).first().number_of_days == days


def test_summary_reports(spark):
    rows = [("a", PROVISIONED_READ, "Not Optimized", "Ondemand", 10.0, 4.0, 4.0, 10), ("a", PROVISIONED_WRITE, "Optimized", "Provisioned", 5.0, 5.0, 9.0, 15),
            ("b", PROVISIONED_READ, "Not Optimized", "Provisioned", 8.0, 2.0, 8.0, 1), ("b", PROVISIONED_WRITE, "Optimized", "Provisioned_Modify", 1.0, 1.0, 2.0, 1)]
    summary = spark.createDataFrame([(ACCOUNT, REGION, *r) for r in rows], SUMMARY)
    assert tuple(fleet.fleet_savings_by_account(summary).first())[2:] == (4, 2, 24.0, 12.0, 12.0)
    top = fleet.top_savings_resources(summary, 1).collect()  # a tie: the smaller key wins
    assert [r.index_name for r in top] == ["a"]
    assert by(fleet.projected_monthly_costs(summary), "index_name", "metric_name")["a", PROVISIONED_WRITE] == (10.0, 10.0, 18.0)
    assert by(fleet.conflicting_direction_advice(summary), "index_name") == {"a": ("Ondemand", "Provisioned")}


def test_table_level_advice_and_hourly_reports(spark):
    totals = spark.createDataFrame([(ACCOUNT, REGION, "t", "t", 3.0, 9.0, 4.0), (ACCOUNT, REGION, "t", "t:i", 2.0, 0.0, 0.5), (ACCOUNT, REGION, "u", "u", 1.0, 0.0, 1.0)],
                                   "account_id string, region string, base_table_name string, index_name string, est_provisioned_cost double, current_provisioned_cost double, ondemand_cost double")
    assert by(fleet.table_level_advice(totals), "base_table_name") == {"t": (5.0, 4.5, 9.0, "Ondemand", 2), "u": (1.0, 1.0, 0.0, "Ondemand", 1)}
    hourly = spark.createDataFrame([(ACCOUNT, REGION, n, PROVISIONED_READ, START + h * HOUR, e, c, 1.0) for n, h, e, c in
                                    [("t", 0, 1.0, 3.0), ("t", 1, 2.0, 2.0), ("t", 2, 1.0, None), ("u", 0, 5.0, 1.0)]],
                                   "account_id string, region string, index_name string, metric_name string, timestamp timestamp, est_provisioned_cost double, current_provisioned_cost double, ondemand_cost double")
    assert by(fleet.overprovisioned_hours(hourly), "index_name") == {"t": (PROVISIONED_READ, 2, 1, 2.0), "u": (PROVISIONED_READ, 1, 0, 0.0)}
    assert by(fleet.hourly_cost_rollup(hourly), "timestamp")[naive(START)] == (6.0, 4.0, 2.0, 2)


def test_step_reports(spark):
    caps = [5.0, 5.0, 8.0, 2.0, 2.0]
    estimates = spark.createDataFrame([(ACCOUNT, REGION, CONSUMED_READ, START + i * MINUTE, "t", 60 * r, r, c) for i, (r, c) in enumerate(zip([5.0, 6.0, 8.0, 3.0, 1.0], caps))],
                                      "account_id string, region string, metric_name string, timestamp timestamp, name string, unit double, unitps double, estunit double")
    assert by(fleet.throttle_risk_minutes(estimates), "name")["t"] == (CONSUMED_READ, 5, 2, 1.5)
    assert by(fleet.scaling_events(estimates), "day")[date(2026, 11, 2)] == ("t", CONSUMED_READ, 1, 1, 8.0)
    assert [r.dec15 for r in capacity.recent_decrease(estimates).orderBy("step").collect()] == [False, False, False, False, True]
    bounds = spark.createDataFrame([(ACCOUNT, REGION, "t", PROVISIONED_READ, 4)], "account_id string, region string, index_name string, metric_name string, max_capacity long")
    assert by(fleet.estimate_above_max_capacity(estimates, bounds), "name")["t"] == (CONSUMED_READ, 4, 3, 8.0)


def test_reports_on_metrics(spark):
    rows = (at(0, 1, 61) + at(0, unit=120.0, metric=CONSUMED_WRITE) + metric_rows("t", PROVISIONED_READ, [2.0, 0.0], step=HOUR, start=START)
            + metric_rows("t:i", PROVISIONED_WRITE, [3.0, 4.0], step=HOUR))
    metrics = metrics_frame(spark, rows)
    assert by(fleet.hourly_utilization(metrics), "timestamp") == {
        naive(START): ("t", PROVISIONED_READ, 120 / 3600, 2.0, pytest.approx(100 / 60)), naive(START + HOUR): ("t", PROVISIONED_READ, 60 / 3600, 0.0, None)}
    assert by(fleet.daily_cost_trend(metrics, CONFIG), "direction") == {
        "read": (date(2026, 11, 2), pytest.approx(180 * 2.5e-7), pytest.approx(2 * 1.3e-4)), "write": (date(2026, 11, 2), pytest.approx(120 * 1.25e-6), pytest.approx(7 * 6.5e-4))}
    tables, *_ = frames_of(spark, [descriptor("t", indexes=["i"]), descriptor("quiet"), descriptor("o", "PAY_PER_REQUEST")])
    resources = catalog.expand_resources(tables)
    assert by(fleet.idle_provisioned_resources(resources, metrics, CONFIG), "name") == {"t:i": (0, 0, pytest.approx(7 * 6.5e-4)), "quiet": (0, 0, 0.0)}
    series = metrics.select("account_id", "region", "name", "metric_name").union(metrics_frame(spark, at(0, name="gone")).select("account_id", "region", "name", "metric_name"))
    assert by(fleet.unmonitored_resources(resources, series), "name") == {"quiet": ("no_metrics",), "o": ("no_metrics",), "gone": ("not_in_catalog",)}
    assert by(fleet.resource_lifetime(metrics, CONFIG), "name")["t"] == (naive(START), naive(START + 61 * MINUTE), True)


def test_patterns_and_forecast(spark):
    last = datetime(2026, 11, 14, 5, tzinfo=UTC)
    rows = (metric_rows("t", CONSUMED_READ, [70.0, 70.0], last, step=timedelta(days=-1)) + metric_rows("t", CONSUMED_READ, [7.0], last + 90 * MINUTE)
            + metric_rows("old", CONSUMED_READ, [9.0], START) + metric_rows("zero", CONSUMED_READ, [0.0], last))
    metrics = metrics_frame(spark, rows)
    got = by(traffic.consumption_forecast(metrics, CONFIG), "name", "timestamp")
    assert len(got) == 3 * 24
    assert {(n, ts.hour): v[1] for (n, ts), v in got.items() if v[1]} == {("t", 5): 20.0, ("t", 6): 1.0}
    assert {r.name: r.pattern for r in traffic.traffic_pattern_classes(metrics, CONFIG).collect()} == {"t": "sparse", "old": "sparse", "zero": "idle"}


def test_table_and_index_reports(spark):
    hours = spark.createDataFrame([(ACCOUNT, REGION, n, c) for n, c in [("t", 1.0), ("t", 2.0), ("t:i", 1.0), ("free", 0.0)]],
                                  "account_id string, region string, name string, ondemand_cost double")
    assert by(fleet.index_cost_share(hours), "name") == {"t": ("t", 3.0, 0.75), "t:i": ("t", 1.0, 0.25), "free": ("free", 0.0, None)}
    tables, *_ = frames_of(spark, [descriptor("t", read_units=4, write_units=7)])
    provisioned = spark.createDataFrame([(ACCOUNT, REGION, n, PROVISIONED_READ, u) for n, u in [("t", 3.0), ("t", 6.0), ("t:i", 90.0)]],
                                        "account_id string, region string, name string, metric_name string, provisioned_unit double")
    assert by(fleet.configured_vs_observed_capacity(tables, provisioned), "direction") == {"read": ("t", 4, 4.5, 2), "write": ("t", 7, None, 0)}


def test_rate_percentiles(spark):
    rates = spark.createDataFrame([(ACCOUNT, REGION, "t", CONSUMED_READ, float(i)) for i in range(1, 101)],
                                  "account_id string, region string, name string, metric_name string, unitps double")
    assert by(fleet.approx_rate_percentiles(rates), "name") == {"t": (CONSUMED_READ, 100, 50.0, 90.0, 99.0)}


def test_switches_to_on_demand_inside_the_window(spark):
    def switched(name, when):
        row = list(descriptor(name, "PAY_PER_REQUEST"))
        row[5] = ("PAY_PER_REQUEST", when)
        return tuple(row)

    inside = CONFIG.window_end - timedelta(days=2)
    tables, *_ = frames_of(spark, [switched("now", inside), switched("before", CONFIG.window_start - MINUTE), switched("never", None), descriptor("t")])
    assert by(fleet.billing_mode_switches(tables, CONFIG), "table_name") == {"now": (naive(inside),)}
