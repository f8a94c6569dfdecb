"""Shape of consumed traffic: bursts, pattern classes and a next-day forecast."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig
from billwise.functions import floor_to_hour, timestamp_lit
from billwise.functions.timebuckets import DAY_US, HOUR_US, MINUTE_US
from billwise.operators.samples import SERIES, consumed_rows


def traffic_sessions(metrics: DataFrame, gap_minutes: int = 30, key: list[str] = SERIES) -> DataFrame:
    """Runs of consumed minutes of each ``key`` whose neighbours are less than ``gap_minutes`` apart.

    A gap flag from ``lag`` and a running sum of flags number the sessions inside each series'
    window partition; the series is already partitioned by resource, so no extra exchange.
    """
    order = Window.partitionBy(*key).orderBy("timestamp")
    us = F.unix_micros("timestamp")
    gap = us - F.lag(us).over(order)
    starts = (consumed_rows(metrics)
              .select(*key, "timestamp", "unit",
                      F.when(gap.isNull() | (gap >= F.lit(gap_minutes * MINUTE_US)), 1).otherwise(0).alias("new")))
    numbered = starts.withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*key, "session")
            .agg(F.min("timestamp").alias("session_start"),
                 F.max("timestamp").alias("last"), F.count("*").alias("minutes"), F.sum("unit").alias("units"))
            .select(*key, "session_start",
                    F.timestamp_micros(F.unix_micros("last") + F.lit(MINUTE_US)).alias("session_end"),
                    "minutes", "units"))


def joined_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The sessions of each series, from those of its single days: neighbours that are less than
    ``gap_minutes`` apart over midnight are one."""
    order = Window.partitionBy(*SERIES).orderBy("session_start")
    last = F.unix_micros(F.lag("session_end").over(order)) - MINUTE_US
    new = F.coalesce(F.unix_micros("session_start") - last >= gap_minutes * MINUTE_US, F.lit(True)).cast("int")
    numbered = parts.withColumn("new", new).withColumn("session", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*SERIES, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("minutes").alias("minutes"), F.sum("units").alias("units")).drop("session")


def _hour_of_day(column: str) -> Column:
    return F.floor(F.pmod(F.unix_micros(column), F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")


def traffic_pattern_classes(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Classify each consumed series as 'idle', 'sparse', 'spiky', 'periodic' or 'steady'.

    Features per series: share of window minutes with traffic, peak-to-mean minute rate,
    coefficient of variation of hourly units (quiet hours count as 0), and how much of the hourly
    variance the hour-of-day profile explains (a daily cycle).  Minutes are reduced to hours, hours to
    hours of the day, and those to one row, in one chain of aggregates.
    """
    window_minutes = config.lookback_days * 24 * 60
    hours = (consumed_rows(metrics).groupBy(*SERIES, floor_to_hour("timestamp").alias("hour"))
             .agg(F.sum("unit").alias("units"), F.count("*").alias("minutes"), F.max("unit").alias("peak")))
    feats = (hours.groupBy(*SERIES, _hour_of_day("hour").alias("offset"))
             .agg(F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"),
                  F.sum("minutes").alias("minutes"), F.max("peak").alias("peak"))
             .groupBy(*SERIES)
             .agg(F.sum("units").alias("total"), F.sum("squares").alias("sum_sq"), F.sum("minutes").alias("active_minutes"),
                  F.max("peak").alias("peak_minute"), F.sum(F.col("units") * F.col("units")).alias("hod_sq"))
             .withColumn("mean_minute", F.col("total") / F.col("active_minutes")))
    n, days = F.lit(config.lookback_days * 24.0), F.lit(float(config.lookback_days))
    mean_h = F.col("total") / n
    var_h = F.col("sum_sq") / n - mean_h * mean_h
    # Variance explained by a fixed hour-of-day profile: between-bucket sum of squares.
    between = F.col("hod_sq") / (F.lit(24.0) * days * days) - mean_h * mean_h
    feats = (feats.select(*SERIES,
                     (F.col("active_minutes") / F.lit(float(window_minutes))).alias("active_share"),
                     F.try_divide(F.col("peak_minute"), F.when(F.col("mean_minute") > 0, F.col("mean_minute")))
                     .alias("peak_to_mean"),
                     F.try_divide(F.sqrt(F.greatest(var_h, F.lit(0.0))), F.when(mean_h > 0, mean_h)).alias("hourly_cv"),
                     F.try_divide(F.greatest(between, F.lit(0.0)), F.when(var_h > 0, var_h)).alias("daily_profile_r2")))
    klass = (F.when(F.col("peak_to_mean").isNull(), F.lit("idle"))
             .when(F.col("active_share") < 0.2, F.lit("sparse"))
             .when(F.col("peak_to_mean") >= 10, F.lit("spiky"))
             .when(F.col("daily_profile_r2") >= 0.5, F.lit("periodic"))
             .when(F.col("hourly_cv") < 0.5, F.lit("steady"))
             .otherwise(F.lit("variable")))
    return feats.withColumn("pattern", klass)


def consumption_forecast(metrics: DataFrame, config: AdvisorConfig, history_days: int = 7) -> DataFrame:
    """Next day's hourly consumed units per series: the mean of the same hour of day over the
    last ``history_days`` days of the window, quiet hours counting as zero."""
    days = min(history_days, config.lookback_days)
    recent = F.col("timestamp") >= timestamp_lit(config.window_end - timedelta(days=days))
    profile = (consumed_rows(metrics).groupBy(*SERIES, _hour_of_day("timestamp").alias("offset"))
               .agg(F.coalesce(F.sum(F.when(recent, F.col("unit"))), F.lit(0.0)).alias("units"))
               .groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("offset", "units"))).alias("profile")))
    hours = profile.select(*SERIES, "profile", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("offset"))
    end_us = F.unix_micros(timestamp_lit(config.window_end))
    units = F.coalesce(F.try_element_at("profile", F.col("offset")), F.lit(0.0))
    return hours.select(*SERIES, F.timestamp_micros(end_us + F.col("offset") * F.lit(HOUR_US)).alias("timestamp"),
                        (units / F.lit(float(days))).alias("forecast_units"))
