"""Plan shape: no Cartesian products, one Python stage for the estimate, one shuffle of the metric
data before it, and no re-shuffle by series keys."""

import os
import re

import pytest

from billwise import jobs

RUNS_ON_CALL = {"capacity_report", "merge_metric_samples", "stream_metric_samples",
                "streaming_hourly_ondemand_cost", "streaming_capacity_alerts", "incremental_capacity_report"}
LAZY_JOBS = sorted(name for name in dir(jobs)
                   if not name.startswith("_") and callable(getattr(jobs, name))
                   and getattr(getattr(jobs, name), "__module__", "") == "billwise.jobs"
                   and name not in RUNS_ON_CALL)


def plan_of(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cartesian_product(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_estimate_has_one_python_stage_and_one_metric_shuffle(spark, folder):
    plan = plan_of(jobs.estimate_capacity(spark, folder))
    assert plan.count("FlatMapGroupsInPandas") == 1
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\), (\w+)", plan)
    # The one explicit shuffle of responses by resource; the only other exchange is the small
    # aggregate of the listing into per-resource admission flags.
    by_resource = [keys for keys, origin in shuffles if origin == "REPARTITION_BY_COL"]
    assert len(by_resource) == 1 and re.match(r"account_id#\d+, region#\d+, name#\d+, \d+$", by_resource[0])
    assert not [k for k, _ in shuffles if "timestamp" in k or "metric_name" in k or "step" in k]


def test_paired_steps_are_hashed_not_sorted(spark, folder):
    plan = plan_of(jobs.hourly_costs(spark, folder))
    assert "step#" in plan and not [line for line in plan.splitlines() if "SortAggregate" in line and "step#" in line]


def test_summary_scans_responses_once(spark, folder):
    df = jobs.recommend_billing_mode(spark, folder)
    df.collect()
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    final = text.split("== Initial Plan ==")[0]
    assert final.count("FlatMapGroupsInPandas") == 1
    assert len(re.findall(r"FileScan parquet [^\n]*metric_responses", final)) == 1


@pytest.mark.parametrize("name", ["estimate_capacity", "recent_decrease", "scaling_events", "consumed_rates", "pair_directions"])
def test_tasks_have_bounded_samples(spark, folder, name):
    """Samples become rows only in tasks whose number follows the size of the files, and no task sorts
    them to find repeats: a few tasks with all samples would run out of memory on a larger fleet."""
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert re.search(r"hashpartitioning\(account_id#\d+, region#\d+, name#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "timestamp#" in line]


@pytest.mark.parametrize("name", ["hourly_costs", "resource_totals", "utilization_sweep"])
def test_simulation_sorts_no_samples(spark, folder, name):
    """Each series reaches the simulation as one row: sorting its samples would fill a task's memory."""
    before = plan_of(getattr(jobs, name)(spark, folder)).split("FlatMapGroupsInPandas")[1]
    assert not re.search(r"Sort \[[^\n]*timestamp#|Window \[|SortAggregate", before)


@pytest.mark.parametrize("name", ["hourly_costs", "resource_totals", "utilization_sweep", "validate_simulation"])
def test_samples_are_shuffled_once(spark, folder, name):
    """Samples are cleaned by the task that simulates their resource, and leave it as hours: between the shuffle
    of the responses and the simulation there is no other one, and no hour is shuffled."""
    plan = plan_of(getattr(jobs, name)(spark, folder))
    carried = [columns for columns in re.findall(r"REPARTITION_BY_COL(.*?)FileScan", plan, re.S)]
    assert len(carried) == 1 and plan.count("FlatMapGroupsInPandas") == 1 and "FlatMapGroupsInArrow" not in plan
    assert not re.search(r"Exchange hashpartitioning\([^)]*(timestamp|hour_us)#", plan)


def test_index_cost_share_reads_responses_once(spark, folder):
    assert len(re.findall(r"FileScan parquet [^\n]*metric_responses", plan_of(jobs.index_cost_share(spark, folder)))) == 1
