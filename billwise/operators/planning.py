"""What to change next: settings, commitments and removals, and how far the simulation can be trusted."""

from __future__ import annotations

from math import floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_READ, PROVISIONED_WRITE
from billwise.functions import base_table_name, consumed_to_provisioned, hour_price, request_price
from billwise.operators.advice import TOTAL_KEY, recommended_cost_expr, recommended_mode_expr, with_current_mode
from billwise.operators.capacity import OWN_SETTINGS, hourly_estimates
from billwise.operators.costs import priced
from billwise.operators.samples import FAMILY, RESOURCE


def backtest_recommendation(first: DataFrame, second: DataFrame, catalog: DataFrame, config: AdvisorConfig) -> DataFrame:
    """What the mode advised on one period's totals cost in the next, against that period's own advice.

    ``first`` and ``second`` are ``resource_totals`` of the two periods; only resource-directions in
    both count.  ``regret`` can be negative, because the advice does not always take the cheapest mode.
    """
    e, c, o = (F.col(x) for x in ("est_provisioned_cost", "current_provisioned_cost", "ondemand_cost"))
    mode = recommended_mode_expr(e, c, o, config.modify_threshold)
    advised = first.select(*TOTAL_KEY, mode.alias("advised_mode"))
    both = with_current_mode(second, catalog).withColumn("best_mode", mode).join(advised, TOTAL_KEY)
    current = F.col("current_mode")
    costs = both.select(*TOTAL_KEY, "current_mode", "advised_mode", "best_mode",
                        recommended_cost_expr(e, c, o, current, F.col("advised_mode")).alias("advised_cost"),
                        recommended_cost_expr(e, c, o, current, F.col("best_mode")).alias("best_cost"))
    return costs.withColumn("regret", F.col("advised_cost") - F.col("best_cost"))


def tune_autoscaling_settings(sweep: DataFrame, config: AdvisorConfig, most_over: float = 0.01) -> DataFrame:
    """The cheapest settings of each resource whose capacity would have covered its traffic.

    ``sweep`` is ``sweep_hourly_estimates``.  Settings qualify if at most the share ``most_over`` of
    the steps consumed more than was provisioned; if none does, those with the smallest share do.
    Costs that differ by no more than rounding are ties; they go to the smaller share, then the lower
    cost, the higher utilization and the lower minimum.  ``default_cost`` is that of the read
    settings in ``config``.
    """
    price = hour_price(consumed_to_provisioned("metric_name"), config)
    settings = (sweep.groupBy(*RESOURCE, "utilization", "min_capacity")
                .agg(F.sum(F.col("est_provisioned_unit") * price).alias("cost"),
                     (F.sum("steps_over") / F.sum("steps")).alias("over_share")))
    # In this order the smallest struct is the tie-break's choice.
    option = F.struct("over_share", "cost", (-F.col("utilization")).alias("below"), "min_capacity")
    every = settings.groupBy(*RESOURCE).agg(F.collect_list(option).alias("options"))
    least = F.array_min(F.transform("options", lambda x: x["over_share"]))
    allowed = every.withColumn("limit", F.greatest(least, F.lit(float(most_over)))).select(
        *RESOURCE, "options", F.filter("options", lambda x: x["over_share"] <= F.col("limit")).alias("allowed"))
    cheapest = allowed.withColumn("lowest", F.array_min(F.transform("allowed", lambda x: x["cost"])))
    chosen = cheapest.withColumn("best", F.array_min(F.filter("allowed", lambda x: x["cost"] <= F.col("lowest") * (1 + 1e-9))))
    default = F.filter("options", lambda x: (x["below"] == -float(config.read_utilization))
                       & (x["min_capacity"] == config.read_min_capacity))
    return chosen.select(*RESOURCE, (-F.col("best.below")).alias("utilization"), F.col("best.min_capacity").alias("min_capacity"),
                         F.col("best.cost").alias("cost"), F.get(default, 0)["cost"].alias("default_cost"),
                         F.col("best.over_share").alias("over_share"), (F.col("best.over_share") <= most_over).alias("within_limit"))


def change_plan(tuned: DataFrame, totals: DataFrame, resources: DataFrame, least_saving: float = 0.15) -> DataFrame:
    """What to change on each table: billing mode and autoscaling settings, decided together.

    ``tuned`` is ``tune_autoscaling_settings``, ``totals`` ``resource_totals`` and ``resources``
    ``expand_resources``.  A table, with all of its indexes, goes on demand if that costs no more than the
    tuned settings, or if these could not cover the traffic of all its resources.  It is left as it is
    unless the change saves more than the share ``least_saving``.
    """
    costs = totals.groupBy("account_id", "region", F.col("index_name").alias("name")).agg(
        F.sum("ondemand_cost").alias("ondemand"), F.sum("current_provisioned_cost").alias("provisioned"))
    tables = resources.where(F.col("index_name").isNull()).select("account_id", "region", F.col("table_name").alias("base_table_name"), "throughput_mode")
    now = F.when(F.col("throughput_mode") == "Provisioned", F.col("provisioned")).otherwise(F.col("ondemand"))
    rows = (tuned.join(costs, RESOURCE).withColumn("base_table_name", base_table_name("name"))
            .join(tables, ["account_id", "region", "base_table_name"]).withColumn("now", now))
    table = Window.partitionBy("account_id", "region", "base_table_name")
    now_all, ondemand_all, tuned_all = (F.sum(c).over(table) for c in ("now", "ondemand", "cost"))
    ondemand = (ondemand_all <= tuned_all) | ~F.min("within_limit").over(table)
    best = F.when(ondemand, ondemand_all).otherwise(tuned_all)
    worth = F.coalesce(F.try_divide(now_all - best, now_all) > least_saving, F.lit(False))
    decided = rows.withColumn("action", F.when(~worth, F.lit("keep")).when(ondemand, F.lit("ondemand")).otherwise(F.lit("provisioned")))
    action = F.col("action")
    return decided.select(
        "account_id", "region", "base_table_name", "name", "action", F.when(action == "provisioned", F.col("utilization")).alias("new_utilization"),
        F.when(action == "provisioned", F.col("min_capacity")).alias("new_min_capacity"), F.col("now").alias("current_cost"),
        F.when(action == "keep", F.col("now")).when(action == "ondemand", F.col("ondemand")).otherwise(F.col("cost")).alias("planned_cost"))


def own_settings(catalog: DataFrame) -> DataFrame:
    """Utilization and minimum of both directions, for resources that have exactly one usable
    autoscaling target for each."""
    def of(metric: str, column: str) -> Column:
        return F.max(F.when(F.col("metric_name") == metric, F.col(column))).cast("double")

    def targets(metric: str) -> Column:
        return F.count(F.when(F.col("metric_name") == metric, 1))

    usable = catalog.where("autoscaling_enabled = 'True'").groupBy("account_id", "region", F.col("index_name").alias("name")).agg(
        targets(PROVISIONED_READ).alias("reads"), targets(PROVISIONED_WRITE).alias("writes"),
        *(of(metric, column).alias(name) for name, (metric, column) in zip(OWN_SETTINGS, (
            (PROVISIONED_READ, "target_utilization"), (PROVISIONED_WRITE, "target_utilization"),
            (PROVISIONED_READ, "min_capacity"), (PROVISIONED_WRITE, "min_capacity")))))
    in_range = [(F.col(u) > 0) & (F.col(u) <= 100) for u in OWN_SETTINGS[:2]]
    return usable.where((F.col("reads") == 1) & (F.col("writes") == 1) & in_range[0] & in_range[1]).select(*RESOURCE, *OWN_SETTINGS)


def validate_simulation(metrics: DataFrame, catalog: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Simulated against real hourly capacity, each resource simulated under its own settings."""
    hours = priced(hourly_estimates(metrics, config, own_settings(catalog)), config)
    error = F.avg(F.abs(F.col("est_provisioned_unit") - F.col("provisioned_unit")))
    compared = hours.where(F.col("provisioned_unit").isNotNull()).groupBy(*TOTAL_KEY).agg(
        F.count("*").alias("hours"), F.avg("est_provisioned_unit").alias("mean_simulated"),
        F.avg("provisioned_unit").alias("mean_actual"), error.alias("mean_abs_error"))
    return compared.withColumn("error_share", F.try_divide("mean_abs_error", "mean_actual"))


def commitment_plan(hours: DataFrame, config: AdvisorConfig, price_factor: float = 0.45) -> DataFrame:
    """Capacity that each account should reserve for the whole window, for all its resources together.

    ``hours`` is ``hourly_provisioned``.  A reserved unit costs ``price_factor`` of the price in every
    hour, used or not; demand above the reservation costs the full price.  One more unit pays off as
    long as it is needed in more than that share of the hours, so the best number is next to the
    demand at that rank; both whole numbers around it are priced.
    """
    n = 24 * config.lookback_days
    demand = hours.groupBy("account_id", "region", "metric_name", "timestamp").agg(F.sum("provisioned_unit").alias("demand"))
    # At most one value for each hour of the window.
    plans = demand.groupBy("account_id", "region", "metric_name").agg(F.sort_array(F.collect_list("demand"), False).alias("demand"))
    at_rank = F.coalesce(F.get("demand", F.lit(floor(price_factor * n))), F.lit(0.0))

    def units(reserved: Column) -> Column:
        above = F.aggregate("demand", F.lit(0.0), lambda total, d: total + F.greatest(d - reserved, F.lit(0.0)))
        return F.lit(price_factor * n) * reserved + above

    options = (plans.withColumn("low", F.floor(at_rank).cast("double")).withColumn("high", F.ceil(at_rank).cast("double"))
              .withColumn("low_units", units(F.col("low"))).withColumn("high_units", units(F.col("high"))))
    more = F.col("high_units") < F.col("low_units") * (1 - 1e-12)  # rounding is no gain
    price = hour_price("metric_name", config)
    return (options.select("account_id", "region", "metric_name", F.when(more, F.col("high")).otherwise(F.col("low")).cast("long").alias("reserved_units"),
                          (price * units(F.lit(0.0))).alias("current_cost"),
                          (price * F.when(more, F.col("high_units")).otherwise(F.col("low_units"))).alias("planned_cost"))
            .withColumn("saving", F.col("current_cost") - F.col("planned_cost")))


def unused_indexes(resources: DataFrame, metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Indexes without a consumed read unit in the window, with their writes and what they cost."""
    def total(value: Column, where: Column) -> Column:
        return F.sum(F.when(where, value))

    metric, unit = F.col("metric_name"), F.col("unit")
    used = metrics.where(F.col("name").contains(":")).groupBy(*RESOURCE).agg(
        total(unit, metric == CONSUMED_READ).alias("read_units"), total(unit, metric == CONSUMED_WRITE).alias("write_units"),
        total(unit * request_price(metric, config), F.col(FAMILY)).alias("ondemand"),
        total(unit * hour_price(metric, config), ~F.col(FAMILY)).alias("provisioned"))
    indexes = resources.where(F.col("index_name").isNotNull()).select(*RESOURCE, "throughput_mode")
    cost = F.when(F.col("throughput_mode") == "Provisioned", F.col("provisioned")).otherwise(F.col("ondemand"))
    return (indexes.join(used, RESOURCE, "left").where(F.coalesce("read_units", F.lit(0.0)) == 0)
            .select(*RESOURCE, "throughput_mode", F.coalesce("write_units", F.lit(0.0)).alias("write_units"),
                    F.coalesce(cost, F.lit(0.0)).alias("cost")))
