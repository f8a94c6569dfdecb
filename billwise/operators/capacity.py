"""Capacity that target-tracking autoscaling would have provisioned.

Spark cleans the series and deals them by resource, one row with arrays for each.  The recurrence
(each step depends on the previous outputs of both directions through a shared daily scale-in budget)
cannot be written as a window function, so it runs in one grouped-map pandas function per resource.  A group holds at most one
paired row per minute of the look-back window (20,160 at 14 days), so no group can outgrow a task.

Rules, per resource over paired steps i (``need(x) = (x / utilization) * 100``):

* i = 0: ``cap = max(need(rate[0]), floor)``; i = 1, 2 keep ``cap[0]``.
* A read sample at exactly 00:00:00 resets the shared budget before the rules below.
* i >= 3, scale out: if ``need(min of the two previous rates) >= cap[i-1]`` take
  ``need(max of the two previous rates)``, else hold.
* i >= 15, scale in to ``low = max(min(need(max of the 15 previous rates), cap), floor)``:
  while fewer than 4 decreases were spent today, each direction without a decrease in the last 14
  steps takes ``low`` and every real decrease spends one; afterwards only when neither direction
  decreased in the last 59 steps, and if both would fall only one (alternating, write first) does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_METRICS, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_METRICS
from billwise.functions import is_consumed
from billwise.operators import autoscaling, series
from billwise.operators.autoscaling import simulate
from billwise.operators.samples import RESOURCE, SERIES, as_series, consumed_rows, tasks_for, unpacked

# Workers need not have this package installed: the recurrence travels with the function.
cloudpickle.register_pickle_by_value(autoscaling)

def consumed_rates(metrics: DataFrame) -> DataFrame:
    """Consumed series numbered from 0 in time order, with the per-second rate ``unitps``."""
    return (consumed_rows(metrics)
            .select("account_id", "region", "name", "metric_name", "timestamp",
                    (F.row_number().over(Window.partitionBy(*SERIES).orderBy("timestamp")) - 1).cast("long").alias("step"),
                    "unit", (F.col("unit") / F.lit(60.0)).alias("unitps")))


def with_trailing_demand(rates: DataFrame) -> DataFrame:
    """Add ``min2``/``max2`` (previous 2 rows) and ``max15`` (previous 15 rows) of ``unitps``.

    Frames count rows, not minutes, and exclude the current row; they are NULL at step 0.
    """
    # Timestamps are unique within a series, so time order is step order; sharing the ordering of
    # the step numbering lets Spark compute both in one sorted window pass.
    in_order = Window.partitionBy(*SERIES).orderBy("timestamp")
    last2 = in_order.rowsBetween(-2, -1)
    last15 = in_order.rowsBetween(-15, -1)
    return rates.select("*",
                        F.min("unitps").over(last2).alias("min2"),
                        F.max("unitps").over(last2).alias("max2"),
                        F.max("unitps").over(last15).alias("max15"))


def trailing_2_demand(rates: DataFrame) -> DataFrame:
    return with_trailing_demand(rates).select(*SERIES, "step", "unitps", "min2", "max2")


def trailing_15_peak(rates: DataFrame) -> DataFrame:
    return with_trailing_demand(rates).select(*SERIES, "step", "unitps", "max15")


def _side(prefix: str, metric: str, columns: Sequence[str]) -> list:
    is_side = F.col("metric_name") == metric
    return [F.max(F.when(is_side, F.col(c))).alias(f"{prefix}_{c}") for c in columns]


_PAIR_FIELDS = ("timestamp", "unit", "unitps", "min2", "max2", "max15")


def paired_steps(rates: DataFrame) -> DataFrame:
    """The i-th read next to the i-th write of each resource, with trailing demand of both.

    Steps present in only one direction (the longer series' tail) are dropped; a resource with a
    single direction gives no rows.  The aggregate groups by resource and step, so it reuses the
    resource partitioning of its input.
    """
    enriched = with_trailing_demand(rates)
    pairs = (enriched.groupBy(*RESOURCE, "step")
             .agg(*_side("read", CONSUMED_READ, _PAIR_FIELDS), *_side("write", CONSUMED_WRITE, _PAIR_FIELDS)))
    return pairs.where(F.col("read_timestamp").isNotNull() & F.col("write_timestamp").isNotNull())


def pair_directions(rates: DataFrame) -> DataFrame:
    return paired_steps(rates).select(
        *RESOURCE, "step", F.col("read_timestamp").alias("read_ts"), "read_unit",
        F.col("write_timestamp").alias("write_ts"), "write_unit")


_SIMULATED = "account_id string, region string, name string, metric_name string, time_us array<bigint>, unit array<double>, estunit array<double>"


def _simulate(metrics: DataFrame, run: Callable[[tuple, pd.DataFrame], pd.DataFrame], out: str, own: DataFrame | None = None) -> DataFrame:
    """``run`` on the series of each resource; ``metrics`` may also be what ``clean_series`` or ``windowed_results`` returns.

    Reads and writes are paired and looked back at inside the task, so no step is shuffled or sorted.
    Results are cleaned there too, so that a resource's samples are shuffled once.
    """
    if "timestamps" in metrics.columns:
        rows, step = metrics, lambda key, results: run(key, series.rolled(results, CONSUMED_METRICS))
    else:
        rows, step = as_series(metrics), run
    if own is not None:
        rows = rows.join(own, RESOURCE)
    return rows.groupBy(*RESOURCE).applyInPandas(step, out)


def estimate_capacity(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Simulated capacity ``estunit`` at every paired consumed sample, per resource and direction."""
    setting = _setting(config)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return autoscaling.simulate_resource(key, rows, CONSUMED_METRICS, setting)

    found = _simulate(metrics.where(is_consumed("metric_name")), run, _SIMULATED)
    return (unpacked(found.repartition(tasks_for(metrics), *RESOURCE), "time_us", "unit", "estunit")
            .select("account_id", "region", "metric_name", "timestamp", "name", "unit", (F.col("unit") / F.lit(60.0)).alias("unitps"), "estunit"))


def _setting(config: AdvisorConfig) -> tuple[float, float, float, float]:
    return (float(config.read_utilization), float(config.write_utilization), float(config.read_min_capacity), float(config.write_min_capacity))


_HOURLY_SWEEP_OUT = ("account_id string, region string, name string, setting int, metric_name string, hour_us array<bigint>, "
                     "est_mean array<double>, units array<double>, steps array<bigint>, steps_over array<bigint>")


def sweep_hourly_estimates(metrics: DataFrame, utilizations: Sequence[float],
                           min_capacities: Sequence[int]) -> DataFrame:
    """Hourly mean simulated capacity for every (utilization, minimum) pair.

    One row per resource, direction, setting and hour with ``est_provisioned_unit``, the hour's
    consumed units of the paired steps (``ondemand_unit``, the same for every setting), the number of
    ``steps`` and of those whose rate exceeds the simulated capacity (``steps_over``).  Each
    resource's series is simulated for all settings and reduced to hours in one task, so the
    simulation runs once and no per-step rows leave Python.
    """
    grid = [(float(u), int(m)) for u in utilizations for m in min_capacities]
    settings = [(u, u, float(m), float(m)) for u, m in grid]

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return autoscaling.hourly_sweep(key, rows, CONSUMED_METRICS, settings)

    hourly = _simulate(metrics.where(is_consumed("metric_name")), run, _HOURLY_SWEEP_OUT)
    util_of = F.element_at(F.array(*[F.lit(u) for u, _ in grid]), F.col("setting") + 1)
    min_of = F.element_at(F.array(*[F.lit(m).cast("long") for _, m in grid]), F.col("setting") + 1)
    return unpacked(hourly.select(*SERIES, util_of.alias("utilization"), min_of.alias("min_capacity"), "hour_us", F.col("est_mean").alias("est_provisioned_unit"),
                                  F.col("units").alias("ondemand_unit"), "steps", "steps_over"),
                    "hour_us", "est_provisioned_unit", "ondemand_unit", "steps", "steps_over").select(
        *SERIES, "timestamp", "utilization", "min_capacity", "est_provisioned_unit", "ondemand_unit", "steps", "steps_over")


#: Read and write utilization, read and write minimum of one resource.
OWN_SETTINGS = ("own_read_utilization", "own_write_utilization", "own_read_min", "own_write_min")


_HOURS_OUT = ("account_id string, region string, name string, metric_name string, hour_us array<bigint>, "
              "ondemand_unit array<double>, est_provisioned_unit array<double>, provisioned_unit array<double>")


def hourly_estimates(metrics: DataFrame, config: AdvisorConfig, own: DataFrame | None = None) -> DataFrame:
    """Hours with estimates: consumed units, mean simulated and mean actual capacity of each.

    The task that simulates a resource sums its minutes and looks up its provisioned hours, so neither
    minutes nor hours are shuffled.  ``metric_name`` is the provisioned metric of the direction.
    With ``own`` (one row per resource with ``OWN_SETTINGS``), only its resources are simulated, each
    under its own settings instead of those in ``config``.
    """
    extra, setting = OWN_SETTINGS if own is not None else (), _setting(config)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return autoscaling.hourly_capacity(key, rows, CONSUMED_METRICS, PROVISIONED_METRICS, tuple(rows[list(extra)].iloc[0]) if extra and len(rows) else setting)

    units = ("ondemand_unit", "est_provisioned_unit", "provisioned_unit")
    return unpacked(_simulate(metrics, run, _HOURS_OUT, own), "hour_us", *units).select(*SERIES, "timestamp", *units)


def recent_decrease(estimates: DataFrame) -> DataFrame:
    """Per step, whether capacity fell between neighbours in the previous 15 or 60 steps."""
    order = Window.partitionBy(*SERIES).orderBy("timestamp")
    stepped = estimates.select(*SERIES, "timestamp", "estunit",
                               (F.row_number().over(order) - 1).cast("long").alias("step"),
                               (F.col("estunit") < F.lag("estunit").over(order)).alias("dec"))
    dec15 = F.coalesce(F.max("dec").over(order.rowsBetween(-14, -1)), F.lit(False))
    dec60 = F.coalesce(F.max("dec").over(order.rowsBetween(-59, -1)), F.lit(False))
    return stepped.select(*SERIES, "step", "estunit", dec15.alias("dec15"), dec60.alias("dec60"))


__all__ = ["CONSUMED_METRICS", "consumed_rates", "estimate_capacity",
           "pair_directions", "paired_steps", "recent_decrease", "simulate", "trailing_15_peak",
           "trailing_2_demand", "with_trailing_demand"]
