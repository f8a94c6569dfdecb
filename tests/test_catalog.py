"""Catalog cases: billing mode, targets, policies and the flags they give."""

from datetime import timedelta

from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE
from billwise.operators import advice, capacity, catalog, costs
from frames import (EXPORTED, START, descriptor, frames_of, metric_rows, metrics_frame, policy, target)

READ_DIM = "dynamodb:table:ReadCapacityUnits"
WRITE_DIM = "dynamodb:table:WriteCapacityUnits"


def rows_of(df):
    return sorted(tuple(r) for r in df.drop("account_id", "region").collect())


def test_ondemand_table_and_index_have_null_settings(spark):
    d, t, p = frames_of(spark, [descriptor("a", "PAY_PER_REQUEST", ["i"])], [target("table/a", READ_DIM)])
    assert rows_of(catalog.build_catalog(d, t, p)) == [
        ("a", "a", None, None, None, None, None, "Ondemand"),
        ("a", "a:i", None, None, None, None, None, "Ondemand")]


def test_provisioned_without_targets_is_false(spark):
    d, t, p = frames_of(spark, [descriptor("a"), descriptor("b", summary=False)])
    assert rows_of(catalog.build_catalog(d, t, p)) == [
        ("a", "a", None, None, None, None, "False", "Provisioned"),
        ("b", "b", None, None, None, None, "False", "Provisioned")]


def test_targets_with_policies(spark):
    d, t, p = frames_of(spark, [descriptor("a")],
                        [target("table/a", READ_DIM, 5, 4000), target("table/a", WRITE_DIM, 5, 4000),
                         target("table/a", WRITE_DIM, 5, 4000)],
                        [policy("table/a", READ_DIM, [60.0, 80.0]), policy("table/a", WRITE_DIM, [50.5])])
    assert rows_of(catalog.build_catalog(d, t, p)) == [
        ("a", "a", "ProvisionedReadCapacityUnits", 5, 4000, 60.0, "True", "Provisioned"),
        ("a", "a", "ProvisionedWriteCapacityUnits", 5, 4000, 50.5, "True", "Provisioned")]


def test_targets_without_policies_repeat(spark):
    d, t, p = frames_of(spark, [descriptor("a")], [target("table/a", READ_DIM), target("table/a", WRITE_DIM)],
                        [policy("table/a", WRITE_DIM, [None, 70.0])])
    assert rows_of(catalog.build_catalog(d, t, p)) == [
        ("a", "a", None, None, None, None, "policy_missing", "Provisioned")] * 2
    gaps = {r.scalable_dimension: r.reason for r in catalog.policy_gaps(t, p).collect()}
    assert gaps == {READ_DIM: "no_policy_row", WRITE_DIM: "first_not_target_tracking"}


def test_latest_successful_describe_wins(spark):
    d, _, _ = frames_of(spark, [descriptor("a", "PROVISIONED", exported=EXPORTED),
                                descriptor("a", "PAY_PER_REQUEST", ["i"], exported=EXPORTED + timedelta(hours=1)),
                                descriptor("a", error="ResourceNotFoundException",
                                           exported=EXPORTED + timedelta(hours=2)),
                                descriptor("A", exported=EXPORTED)])
    latest = {r.table_name: r for r in catalog.latest_table_descriptors(d).collect()}
    assert set(latest) == {"a", "A"}
    assert latest["a"].billing_mode == "PAY_PER_REQUEST" and latest["a"].index_names == ["i"]
    assert latest["A"].index_names == []
    only = catalog.latest_table_descriptors(d, "A").collect()
    assert [r.table_name for r in only] == ["A"]


def test_summary_flags_and_current_mode(spark):
    # Table a is provisioned with two policy-less targets; table z has metrics but no descriptor.
    d, t, p = frames_of(spark, [descriptor("a")], [target("table/a", READ_DIM), target("table/a", WRITE_DIM)])
    cat = catalog.build_catalog(d, t, p)
    config = AdvisorConfig(read_utilization=50, write_utilization=50)
    rows = []
    for name in ("a", "z"):
        rows += metric_rows(name, CONSUMED_READ, [600] * 30) + metric_rows(name, CONSUMED_WRITE, [600] * 30)
    metrics = metrics_frame(spark, rows)
    hourly = costs.hourly_costs(metrics, capacity.estimate_capacity(metrics, config), config)
    summary = {(r.index_name, r.metric_name): r for r in advice.recommend(hourly, cat, config).collect()}
    assert len(summary) == 4 and advice.recommend(hourly, cat, config).count() == 4
    a = summary[("a", "ProvisionedReadCapacityUnits")]
    assert a.current_mode == "Provisioned" and a.autoscaling_enabled is False
    z = summary[("z", "ProvisionedReadCapacityUnits")]
    assert z.current_mode == "Ondemand" and z.autoscaling_enabled is None
    assert a.number_of_days == 1


def test_autoscaling_state_and_orphans(spark):
    d, t, p = frames_of(spark, [descriptor("a", indexes=["i"]), descriptor("b", "PAY_PER_REQUEST")],
                        [target("table/a", READ_DIM), target("table/a/index/i", "dynamodb:index:ReadCapacityUnits"),
                         target("table/b", READ_DIM), target("table/gone", READ_DIM)],
                        [policy("table/a", READ_DIM, [70.0])])
    state = {r.name: (r.state, r.targets) for r in catalog.autoscaling_state(d, t, p).collect()}
    assert state == {"a": ("True", 1), "a:i": ("policy_missing", 1), "b": (None, 0)}
    orphans = {r.resource_id: r.reason for r in catalog.orphan_scaling_targets(d, t).collect()}
    assert orphans == {"table/b": "ondemand", "table/gone": "unknown_resource"}
