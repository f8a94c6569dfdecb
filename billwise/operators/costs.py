"""Hourly pricing of consumed, provisioned and simulated capacity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CAPACITY_METRICS, PROVISIONED_METRICS, Price, check_prices
from billwise.functions import base_table_name, consumed_to_provisioned, floor_to_hour, hour_price, is_consumed, request_price, utc_day
from billwise.operators.samples import SERIES, consumed_rows, provisioned_rows

_HOUR_KEY = SERIES + ["timestamp"]


def hourly_provisioned(metrics: DataFrame) -> DataFrame:
    """Mean provisioned capacity per resource, direction and hour."""
    return (provisioned_rows(metrics)
            .groupBy(*SERIES, floor_to_hour("timestamp").alias("timestamp"))
            .agg(F.avg("unit").alias("provisioned_unit")))


def hourly_provisioned_cost(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """What the provisioned capacity of each hour costs; an hour with one sample is a full hour."""
    hours = hourly_provisioned(metrics)
    return hours.withColumn("current_provisioned_cost",
                            F.col("provisioned_unit") * hour_price("metric_name", config))


def hourly_ondemand_cost(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """On-demand cost per hour of all consumed minutes of each resource and direction."""
    return (consumed_rows(metrics)
            .groupBy(*SERIES, floor_to_hour("timestamp").alias("timestamp"))
            .agg(F.sum("unit").alias("ondemand_unit"))
            .withColumn("ondemand_cost", F.col("ondemand_unit") * request_price("metric_name", config)))


def hourly_costs(metrics: DataFrame, estimates: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Per resource, direction and hour with estimates: simulated, actual and on-demand cost.

    Estimated hours and actual provisioned hours are combined by a union and one aggregate on the
    hour key rather than a join.  Each task sums its minutes to hours before they are shuffled.  An
    hour counts only if it has estimate rows.
    """
    est = estimates.select(
        "account_id", "region", "name",
        consumed_to_provisioned("metric_name").alias("metric_name"),
        floor_to_hour("timestamp").alias("timestamp"),
        F.col("unit").alias("consumed"), F.col("estunit"),
        F.lit(None).cast("double").alias("provisioned"))
    prov = (provisioned_rows(metrics)
            .select("account_id", "region", "name", "metric_name", floor_to_hour("timestamp").alias("timestamp"),
                    F.lit(None).cast("double").alias("consumed"), F.lit(None).cast("double").alias("estunit"),
                    F.col("unit").alias("provisioned")))
    return price_hours(est.unionByName(prov), config)


def hourly_costs_single_pass(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """``hourly_costs`` with the hours summed by the task that simulates a resource (see
    ``capacity.hourly_estimates``), so the samples are processed once."""
    from billwise.operators.capacity import hourly_estimates

    return priced(hourly_estimates(metrics, config), config)


def price_hours(rows: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Hourly units and costs from estimate rows (consumed, estunit) and provisioned rows."""
    hours = (rows.groupBy(*_HOUR_KEY)
             .agg(F.sum("consumed").alias("ondemand_unit"),
                  F.avg("estunit").alias("est_provisioned_unit"),
                  F.avg("provisioned").alias("provisioned_unit"),
                  F.count("estunit").alias("estimate_rows"))
             .where(F.col("estimate_rows") > 0))
    return priced(hours, config)


def priced(hours: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Costs of hours with their consumed, simulated and actual units."""
    metric = F.col("metric_name")
    current_prov = F.col("provisioned_unit") * hour_price(metric, config)
    ondemand = F.col("ondemand_unit") * request_price(metric, config)
    is_read = metric == PROVISIONED_METRICS[0]
    return hours.select(
        F.col("account_id"), F.col("region"), F.col("name").alias("index_name"), F.col("timestamp"), metric,
        F.col("est_provisioned_unit"), F.col("provisioned_unit"), F.col("ondemand_unit"),
        current_prov.alias("current_provisioned_cost"),
        (F.col("est_provisioned_unit") * hour_price(metric, config)).alias("est_provisioned_cost"),
        ondemand.alias("ondemand_cost"),
        F.when(current_prov == 0, ondemand).otherwise(current_prov).alias("current_cost"),
        F.when(is_read, F.lit(config.read_min_capacity)).otherwise(F.lit(config.write_min_capacity))
        .cast("long").alias("min_capacity"),
        F.when(is_read, F.lit(float(config.read_utilization))).otherwise(F.lit(float(config.write_utilization)))
        .alias("target_utilization"),
        base_table_name("name").alias("base_table_name"))


def sweep_costs(hourly: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Window totals per resource, direction and setting from ``sweep_hourly_estimates``."""
    setting = ["utilization", "min_capacity"]
    metric = consumed_to_provisioned("metric_name")
    priced = hourly.select(
        "account_id", "region", F.col("name").alias("index_name"), metric.alias("metric_name"), *setting,
        (F.col("est_provisioned_unit") * hour_price(metric, config)).alias("est"),
        (F.col("ondemand_unit") * request_price(metric, config)).alias("od"))
    return priced.groupBy("account_id", "region", "index_name", "metric_name", *setting).agg(
        F.coalesce(F.sum("est"), F.lit(0.0)).alias("est_provisioned_cost"),
        F.coalesce(F.sum("od"), F.lit(0.0)).alias("ondemand_cost"))


def costs_by_price_period(metrics: DataFrame, prices: Sequence[Price], config: AdvisorConfig) -> DataFrame:
    """Units and cost of each series for every price that it paid, when prices change with time.

    A row pays the latest price of its metric that is valid at its timestamp.  The list is first laid out
    by day, so that an equality join finds the few prices that count on a row's day, however long the
    list is.  Raises ``InvalidConfig`` if the list is ambiguous or leaves the window's start unpriced.
    """
    check_prices(prices, config)
    days = []
    for metric in CAPACITY_METRICS:
        listed = sorted((p.valid_from, float(p.price)) for p in prices if p.metric_name == metric)
        current, at = None, 0
        for day in (config.window_start + timedelta(days=d) for d in range(config.lookback_days)):
            valid = [current] if current else []
            while at < len(listed) and listed[at][0] < day + timedelta(days=1):
                current = listed[at]
                valid = [current] if current[0] <= day else [*valid, current]
                at += 1
            days.append((metric, day.date(), valid))
    by_day = metrics.sparkSession.createDataFrame(days, "metric_name string, day date, valid array<struct<valid_from:timestamp,price:double>>")
    paid = F.element_at(F.filter("valid", lambda p: p["valid_from"] <= F.col("timestamp")), -1)
    return (metrics.withColumn("day", utc_day("timestamp")).join(by_day, ["metric_name", "day"])
            .select(*SERIES, "unit", paid.alias("paid"))
            .groupBy(*SERIES, F.col("paid.valid_from").alias("valid_from"), F.col("paid.price").alias("price"))
            .agg(F.sum("unit").alias("units")).withColumn("cost", F.col("units") * F.col("price")))
