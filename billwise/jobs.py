"""Named jobs of the advisor.  Each takes a session and the folder holding the five exports and
returns its result as a DataFrame, using the default run parameters (window ending
2026-11-15 00:00 UTC, 14 days, utilization 70, minimum 1)."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from billwise.config import AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, Price, price_list
from billwise.operators import advice, capacity, catalog, costs, fleet, health, planning, renames, samples, schedules, traffic
from billwise.plans import rate_summaries, report
from billwise.plans.advisor import run_advisor
from billwise.plans.incremental import replay_by_day
from billwise.plans.sample_table import backfill_sample_table
from billwise.session import job_dir, state_dir
from billwise.sinks import read_csv, write_csv, write_parquet
from billwise.sources import Exports, find_export, load_exports
from billwise.streaming import ingest

DEFAULT = AdvisorConfig()

SWEEP_UTILIZATIONS = (40, 50, 60, 70, 80, 90)
SWEEP_MIN_CAPACITIES = (1, 5, 25)

# The prices of the year, with those of requests halved on 8 November at noon.
HALVED = datetime(2026, 11, 8, 12)
PRICES = price_list(DEFAULT, datetime(2026, 1, 1)) + [Price(CONSUMED_READ, HALVED, 1.25e-7), Price(CONSUMED_WRITE, HALVED, 6.25e-7)]


def _exports(spark: SparkSession, folder: str) -> Exports:
    return load_exports(spark, folder)


def _metrics(spark: SparkSession, folder: str, config: AdvisorConfig = DEFAULT) -> DataFrame:
    ex = _exports(spark, folder)
    return samples.clean_metrics(ex.metric_responses, ex.metric_listing, config)


def _series(ex: Exports, config: AdvisorConfig = DEFAULT) -> DataFrame:
    return samples.windowed_results(ex.metric_responses, ex.metric_listing, config)


def _catalog(ex: Exports, config: AdvisorConfig = DEFAULT) -> DataFrame:
    return catalog.build_catalog(ex.table_descriptors, ex.scaling_targets, ex.scaling_policies, config.table_name)


def _hourly(ex: Exports, config: AdvisorConfig = DEFAULT) -> DataFrame:
    return costs.hourly_costs_single_pass(_series(ex, config), config)


# Catalog -------------------------------------------------------------------------------------

def latest_table_descriptors(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.latest_table_descriptors(_exports(spark, folder).table_descriptors, DEFAULT.table_name)


def expand_resources(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.expand_resources(_exports(spark, folder).table_descriptors)


def scaling_settings(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return catalog.scaling_settings(ex.scaling_targets, ex.scaling_policies).drop("gap")


def autoscaling_state(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return catalog.autoscaling_state(ex.table_descriptors, ex.scaling_targets, ex.scaling_policies)


def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog, written as CSV and read back."""
    found, out = _catalog(_exports(spark, folder)), f"{job_dir(spark, 'catalog')}/{report.CATALOG_FILE}"
    write_csv(found, out)
    return read_csv(spark, out, found.schema)


def policy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return catalog.policy_gaps(ex.scaling_targets, ex.scaling_policies)


def orphan_scaling_targets(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return catalog.orphan_scaling_targets(ex.table_descriptors, ex.scaling_targets)


def billing_mode_switches(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.billing_mode_switches(_exports(spark, folder).table_descriptors, DEFAULT)


# Metric ingest -------------------------------------------------------------------------------

def flatten_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return samples.flatten_samples(_exports(spark, folder).metric_responses)


def metric_series_listing(spark: SparkSession, folder: str) -> DataFrame:
    return samples.series_listing(_exports(spark, folder).metric_listing, DEFAULT.table_name)


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    return samples.select_series(_exports(spark, folder).metric_listing, DEFAULT.table_name)


def lookback_samples(spark: SparkSession, folder: str) -> DataFrame:
    return samples.lookback_samples(_exports(spark, folder).metric_responses, DEFAULT)


def period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return samples.period_rollup(_exports(spark, folder).metric_responses)


def prepare_metrics(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return samples.prepare_metrics(ex.metric_responses, ex.metric_listing, DEFAULT)


def quarantine_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Bad results, written to a table of their own."""
    bad, out = health.quarantine_bad_responses(_exports(spark, folder).metric_responses), f"{job_dir(spark, 'quarantine')}/bad_results"
    write_parquet(bad, out)
    return spark.read.schema(bad.schema).parquet(out)


def collection_health(spark: SparkSession, folder: str) -> DataFrame:
    return health.collection_health(_exports(spark, folder).metric_responses)


def overlapping_samples(spark: SparkSession, folder: str) -> DataFrame:
    return health.overlapping_samples(_exports(spark, folder).metric_responses)


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return health.collection_gaps(_exports(spark, folder).metric_responses, DEFAULT)


def listing_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return health.listing_anomalies(_exports(spark, folder).metric_listing)


def unmonitored_resources(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return fleet.unmonitored_resources(catalog.expand_resources(ex.table_descriptors),
                                       samples.select_series(ex.metric_listing))


def sample_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.sample_coverage(_metrics(spark, folder))


def resource_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.resource_lifetime(_metrics(spark, folder), DEFAULT)


# Capacity simulation -------------------------------------------------------------------------

def consumed_rates(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.consumed_rates(_metrics(spark, folder))


def pair_directions(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.pair_directions(capacity.consumed_rates(_metrics(spark, folder)))


def trailing_2_demand(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.trailing_2_demand(capacity.consumed_rates(_metrics(spark, folder)))


def trailing_15_peak(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.trailing_15_peak(capacity.consumed_rates(_metrics(spark, folder)))


def estimate_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.estimate_capacity(_series(_exports(spark, folder)), DEFAULT)


def recent_decrease(spark: SparkSession, folder: str) -> DataFrame:
    return capacity.recent_decrease(capacity.estimate_capacity(_series(_exports(spark, folder)), DEFAULT))


def throttle_risk_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.throttle_risk_minutes(capacity.estimate_capacity(_series(_exports(spark, folder)), DEFAULT))


def scaling_events(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.scaling_events(capacity.estimate_capacity(_series(_exports(spark, folder)), DEFAULT))


def estimate_above_max_capacity(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return fleet.estimate_above_max_capacity(capacity.estimate_capacity(_series(ex), DEFAULT), _catalog(ex))


def utilization_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Window cost of the simulated capacity for a grid of utilizations and minimums."""
    from pyspark.sql import functions as F

    hourly = capacity.sweep_hourly_estimates(_series(_exports(spark, folder)), SWEEP_UTILIZATIONS, SWEEP_MIN_CAPACITIES)
    return costs.sweep_costs(hourly, DEFAULT).select(
        "account_id", "region", "index_name", "metric_name", F.col("utilization").cast("double"),
        F.col("min_capacity").cast("long"), "est_provisioned_cost", "ondemand_cost")


# Costs ---------------------------------------------------------------------------------------

def hourly_provisioned(spark: SparkSession, folder: str) -> DataFrame:
    return costs.hourly_provisioned(_metrics(spark, folder))


def hourly_ondemand_cost(spark: SparkSession, folder: str) -> DataFrame:
    return costs.hourly_ondemand_cost(_metrics(spark, folder), DEFAULT)


def hourly_provisioned_cost(spark: SparkSession, folder: str) -> DataFrame:
    return costs.hourly_provisioned_cost(_metrics(spark, folder), DEFAULT)


def hourly_costs(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly(_exports(spark, folder))


def costs_by_price_period(spark: SparkSession, folder: str) -> DataFrame:
    return costs.costs_by_price_period(_metrics(spark, folder), PRICES, DEFAULT)


def renamed_resources(spark: SparkSession, folder: str) -> DataFrame:
    return renames.renamed_resources(_metrics(spark, folder), DEFAULT)


def actual_capacity_changes(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.actual_capacity_changes(costs.hourly_provisioned(_metrics(spark, folder)))


def hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.hourly_utilization(_metrics(spark, folder))


def daily_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.daily_cost_trend(_metrics(spark, folder), DEFAULT)


def hourly_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.hourly_cost_rollup(_hourly(_exports(spark, folder)))


def overprovisioned_hours(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.overprovisioned_hours(_hourly(_exports(spark, folder)))


def index_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.index_cost_share(costs.hourly_ondemand_cost(_metrics(spark, folder), DEFAULT))


def read_write_mix(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.read_write_mix(_metrics(spark, folder))


def account_consumption_daily(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.account_consumption_daily(_metrics(spark, folder))


def configured_vs_observed_capacity(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    metrics = samples.clean_metrics(ex.metric_responses, ex.metric_listing, DEFAULT)
    return fleet.configured_vs_observed_capacity(ex.table_descriptors, costs.hourly_provisioned(metrics))


def idle_provisioned_resources(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return fleet.idle_provisioned_resources(catalog.expand_resources(ex.table_descriptors), _metrics(spark, folder), DEFAULT)


# Advice --------------------------------------------------------------------------------------

def resource_totals(spark: SparkSession, folder: str) -> DataFrame:
    return advice.resource_totals(_hourly(_exports(spark, folder)))


def observed_days(spark: SparkSession, folder: str) -> DataFrame:
    return advice.observed_days(advice.resource_totals(_hourly(_exports(spark, folder))))


def recommended_mode(spark: SparkSession, folder: str) -> DataFrame:
    return advice.recommended_mode(advice.resource_totals(_hourly(_exports(spark, folder))), DEFAULT)


def current_mode(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return advice.current_mode(advice.resource_totals(_hourly(ex)), _catalog(ex))


def savings_and_costs(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return advice.savings_and_costs(advice.resource_totals(_hourly(ex)), _catalog(ex), DEFAULT)


def attach_settings(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return advice.attach_settings(advice.resource_totals(_hourly(ex)), _catalog(ex))


def recommend_billing_mode(spark: SparkSession, folder: str) -> DataFrame:
    return run_advisor(_exports(spark, folder), DEFAULT).summary


def table_level_advice(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.table_level_advice(advice.resource_totals(_hourly(_exports(spark, folder))))


def fleet_savings_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.fleet_savings_by_account(recommend_billing_mode(spark, folder))


def top_savings_resources(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.top_savings_resources(recommend_billing_mode(spark, folder))


def savings_rank_within_account(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.savings_rank_within_account(recommend_billing_mode(spark, folder))


def projected_monthly_costs(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.projected_monthly_costs(recommend_billing_mode(spark, folder))


def conflicting_direction_advice(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.conflicting_direction_advice(recommend_billing_mode(spark, folder))


# Traffic shape -------------------------------------------------------------------------------

def peak_to_average(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.peak_to_average(capacity.consumed_rates(_metrics(spark, folder)))


def approx_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_rate_percentiles(capacity.consumed_rates(_metrics(spark, folder)))


def approx_active_resources(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.approx_active_resources(_metrics(spark, folder))


def traffic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_sessions(_metrics(spark, folder))


def traffic_change_points(spark: SparkSession, folder: str) -> DataFrame:
    return schedules.traffic_change_points(_metrics(spark, folder), DEFAULT)


def traffic_pattern_classes(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.traffic_pattern_classes(_metrics(spark, folder), DEFAULT)


def consumption_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.consumption_forecast(_metrics(spark, folder), DEFAULT)


# Planning ------------------------------------------------------------------------------------

def backtest_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """The advice of the window's second-last week against what the last week cost."""
    ex = _exports(spark, folder)
    weeks = [replace(DEFAULT, lookback_days=7, window_end=DEFAULT.window_end - timedelta(days=d)) for d in (7, 0)]
    first, second = (advice.resource_totals(_hourly(ex, week)) for week in weeks)
    return planning.backtest_recommendation(first, second, _catalog(ex), DEFAULT)


def tune_autoscaling_settings(spark: SparkSession, folder: str) -> DataFrame:
    sweep = capacity.sweep_hourly_estimates(_series(_exports(spark, folder)), SWEEP_UTILIZATIONS, SWEEP_MIN_CAPACITIES)
    return planning.tune_autoscaling_settings(sweep, DEFAULT)


def change_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The plan of changes, written as CSV and read back."""
    ex = _exports(spark, folder)
    plan = planning.change_plan(tune_autoscaling_settings(spark, folder), advice.resource_totals(_hourly(ex)), catalog.expand_resources(ex.table_descriptors))
    out = f"{job_dir(spark, 'change_plan')}/change_plan.csv"
    write_csv(plan, out)
    return read_csv(spark, out, plan.schema)


def validate_simulation(spark: SparkSession, folder: str) -> DataFrame:
    ex = _exports(spark, folder)
    return planning.validate_simulation(_series(ex), _catalog(ex), DEFAULT)


def commitment_plan(spark: SparkSession, folder: str) -> DataFrame:
    return planning.commitment_plan(costs.hourly_provisioned(_metrics(spark, folder)), DEFAULT)


def mode_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return schedules.mode_schedule(_hourly(_exports(spark, folder)))


def scheduled_minimums(spark: SparkSession, folder: str) -> DataFrame:
    return schedules.scheduled_minimums(_metrics(spark, folder))


def unused_indexes(spark: SparkSession, folder: str) -> DataFrame:
    resources = catalog.expand_resources(_exports(spark, folder).table_descriptors)
    return planning.unused_indexes(resources, _metrics(spark, folder), DEFAULT)


# Files, tables and streams -------------------------------------------------------------------
# These jobs write under the session's shared checkpoint folder.  Reports go to a new folder for each
# call; tables and streams keep one folder for each input, so that the next call resumes.

def capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole advisor run written as CSV files; returns the written summary read back."""
    out = job_dir(spark, "capacity_report")
    report.capacity_report(_exports(spark, folder), DEFAULT, out)
    return report.read_summary(spark, out)


def debug_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """The report with its debug files; returns rows, resources and a total of each file as read back."""
    ex, out = _exports(spark, folder), job_dir(spark, "debug_report")
    report.capacity_report(ex, DEFAULT, out, debug=True)
    return report.report_totals(ex, DEFAULT, out)


def _stateful(run, spark: SparkSession, folder: str, *settings) -> DataFrame:
    """A stream over the responses in ``folder``, resumed where its last call stopped."""
    path, _ = find_export(spark, folder, "metric_responses")
    work = state_dir(spark, f"{run.__name__}/results_by_day", path)
    return run(spark, path, _exports(spark, folder).metric_listing, f"{work}/out", f"{work}/checkpoint", *settings)


def rolling_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly percentiles from a table of daily summaries, here filled with all days of the window at once."""
    ex, table = _exports(spark, folder), job_dir(spark, "rate_summaries")
    days = [(DEFAULT.window_start + timedelta(days=d)).date() for d in range(DEFAULT.lookback_days)]
    rate_summaries.add_days(spark, ex.metric_responses, ex.metric_listing, table, days)
    return rate_summaries.rolling_rate_percentiles(spark, table, DEFAULT)


def merge_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the persistent sample table one collection day at a time."""
    ex = _exports(spark, folder)
    work = state_dir(spark, "samples_by_day", find_export(spark, folder, "metric_responses")[0])
    return backfill_sample_table(spark, ex.metric_responses, ex.metric_listing, work)


def stream_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    return _stateful(ingest.stream_metric_samples, spark, folder)


def streaming_hourly_ondemand_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _stateful(ingest.streaming_hourly_ondemand_cost, spark, folder, DEFAULT)


def streaming_capacity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _stateful(ingest.streaming_capacity_alerts, spark, folder)


def streaming_traffic_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _stateful(ingest.streaming_traffic_sessions, spark, folder, DEFAULT)


def incremental_capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the exports day by day into the persistent advice table."""
    work = state_dir(spark, "advice_by_account", find_export(spark, folder, "metric_responses")[0])
    return replay_by_day(spark, _exports(spark, folder), work, DEFAULT)
