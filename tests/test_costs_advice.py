"""Hand-derived cases of hourly pricing and of the billing-mode rules."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from billwise.config import (AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_READ,
                             PROVISIONED_WRITE)
from billwise.operators.advice import recommended_mode_expr, savings_columns
from billwise.operators.capacity import estimate_capacity
from billwise.operators.costs import hourly_costs
from frames import START, metric_rows, metrics_frame

CONFIG = AdvisorConfig(read_utilization=50, write_utilization=50)


def hour_of(spark, samples, provisioned_read, provisioned_write=100.0):
    rows = (metric_rows("t", CONSUMED_READ, [600] * samples) + metric_rows("t", CONSUMED_WRITE, [600] * samples))
    if provisioned_read is not None:
        rows += metric_rows("t", PROVISIONED_READ, [provisioned_read], step=timedelta(hours=1))
    if provisioned_write is not None:
        rows += metric_rows("t", PROVISIONED_WRITE, [provisioned_write], step=timedelta(hours=1))
    metrics = metrics_frame(spark, rows)
    hourly = hourly_costs(metrics, estimate_capacity(metrics, CONFIG), CONFIG)
    return {r.metric_name: r for r in hourly.collect()}


def test_read_and_write_hour(spark):
    hours = hour_of(spark, 60, 100.0)
    read, write = hours[PROVISIONED_READ], hours[PROVISIONED_WRITE]
    assert (read.est_provisioned_cost, read.ondemand_cost, read.current_provisioned_cost, read.current_cost) == \
        pytest.approx((0.0026, 0.009, 0.013, 0.013))
    assert (write.est_provisioned_cost, write.ondemand_cost, write.current_provisioned_cost, write.current_cost) == \
        pytest.approx((0.013, 0.045, 0.065, 0.065))
    assert read.index_name == "t" and read.base_table_name == "t"
    assert read.min_capacity == 1 and read.target_utilization == 50.0


def test_no_provisioned_sample_keeps_current_cost_null(spark):
    read = hour_of(spark, 60, None)[PROVISIONED_READ]
    assert read.current_provisioned_cost is None and read.current_cost is None
    assert read.est_provisioned_cost == pytest.approx(0.0026)


def test_zero_provisioned_cost_falls_back_to_ondemand(spark):
    read = hour_of(spark, 60, 0.0)[PROVISIONED_READ]
    assert read.current_provisioned_cost == 0
    assert read.current_cost == pytest.approx(0.009)


def test_one_sample_hour_is_a_full_provisioned_hour(spark):
    read = hour_of(spark, 1, 100.0)[PROVISIONED_READ]
    assert (read.est_provisioned_cost, read.ondemand_cost, read.current_provisioned_cost) == \
        pytest.approx((0.0026, 0.00015, 0.013))


def test_provisioned_hours_without_estimates_give_no_row(spark):
    rows = (metric_rows("t", CONSUMED_READ, [600] * 3) + metric_rows("t", CONSUMED_WRITE, [600] * 3)
            + metric_rows("t", PROVISIONED_READ, [100.0] * 3, step=timedelta(hours=1)))
    metrics = metrics_frame(spark, rows)
    hourly = hourly_costs(metrics, estimate_capacity(metrics, CONFIG), CONFIG)
    assert hourly.count() == 2


@pytest.mark.parametrize("e, c, o, current, recommended, savings, current_cost, recommended_cost", [
    (50, 100, 200, "Provisioned", "Provisioned_Modify", 0.5, 100, 50),
    (85, 100, 200, "Provisioned", "Provisioned", None, 100, 100),      # exactly 15% is not enough
    (90, 100, 95, "Provisioned", "Provisioned", None, 100, 100),
    (50, 100, 20, "Provisioned", "Ondemand", 0.8, 100, 20),
    (50, 0, 200, "Ondemand", "Provisioned", 0.75, 200, 50),
    (50, 0, 50, "Ondemand", "Ondemand", None, 50, 50),                 # a tie stays on demand
    (50, 100, 200, "Ondemand", "Provisioned_Modify", None, 200, 50),
    (300, 100, 200, "Ondemand", "Provisioned", -0.5, 200, 300),
    (50, 0, 20, "Provisioned", "Ondemand", None, 0, 20),               # no division by zero
])
def test_recommendation_rules(spark, e, c, o, current, recommended, savings, current_cost, recommended_cost):
    df = spark.createDataFrame([(float(e), float(c), float(o), current)], "e double, c double, o double, cur string")
    rec = recommended_mode_expr(F.col("e"), F.col("c"), F.col("o"), 0.15)
    out = df.withColumn("rec", rec).select(
        "rec", *savings_columns(F.col("e"), F.col("c"), F.col("o"), F.col("cur"), F.col("rec"))).first()
    assert out.rec == recommended
    assert out.status == ("Optimized" if current == recommended else "Not Optimized")
    assert out.savings_pct == (pytest.approx(savings) if savings is not None else None)
    assert (out.current_cost, out.recommended_cost) == pytest.approx((current_cost, recommended_cost))


def test_actual_capacity_changes(spark):
    from billwise.operators.costs import hourly_provisioned
    from billwise.operators.fleet import actual_capacity_changes

    rows = metric_rows("t", PROVISIONED_READ, [10, 10, 12.5, 20, 5], step=timedelta(hours=1))
    out = actual_capacity_changes(hourly_provisioned(metrics_frame(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.hours, r.increases, r.decreases, r.fractional_hours, r.max_provisioned) == (5, 2, 1, 1, 20.0)


@pytest.mark.parametrize("fleet_name", ["sf0.001", "sf0.01"])
def test_single_pass_hourly_costs_equal_two_pass(spark, data_dir, fleet_name):
    import os
    from collections import Counter

    from billwise import jobs
    from billwise.operators.costs import hourly_costs_single_pass

    metrics = jobs._metrics(spark, os.path.join(data_dir, fleet_name))
    config = AdvisorConfig()
    two = hourly_costs(metrics, estimate_capacity(metrics, config), config).collect()
    one = hourly_costs_single_pass(metrics, config).collect()

    def bag(rows):
        return Counter(tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in rows)

    assert len(one) == len(two) and bag(one) == bag(two)
