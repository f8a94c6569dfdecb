"""Listing anomalies and active resources on hand-made rows."""

import datetime as dt

from billwise.operators.fleet import actual_capacity_changes, approx_active_resources


def test_active_resources_are_exact(spark):
    rows = [("1", "r", f"t{i % 5}", "ConsumedReadCapacityUnits", dt.datetime(2026, 11, 1 + i % 2, i % 24), 1.0) for i in range(60)]
    metrics = spark.createDataFrame(rows, "account_id string, region string, name string, metric_name string, timestamp timestamp, unit double")
    assert sorted(r.active for r in approx_active_resources(metrics).collect()) == [5, 5]


def test_capacity_changes_compare_adjacent_hours_only(spark):
    rows = [("1", "r", "t", "ProvisionedReadCapacityUnits", dt.datetime(2026, 11, 1, h), u) for h, u in ((0, 5.0), (1, 10.0), (5, 7.0), (6, 6.5))]
    hours = spark.createDataFrame(rows, "account_id string, region string, name string, metric_name string, timestamp timestamp, provisioned_unit double")
    got = actual_capacity_changes(hours).first()
    assert (got.hours, got.increases, got.decreases, got.fractional_hours) == (4, 1, 1, 1)
