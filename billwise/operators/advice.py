"""Window totals per resource and direction, and the billing-mode advice derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig

TOTAL_KEY = ["account_id", "region", "index_name", "metric_name"]
_DAY_SECONDS = 86_400


def resource_totals(hourly: DataFrame) -> DataFrame:
    """Per resource and direction: cost sums (an all-NULL sum is 0), first and last hour, and the
    mean simulated settings."""
    return (hourly.groupBy("account_id", "region", "index_name", "base_table_name", "metric_name")
            .agg(F.coalesce(F.sum("est_provisioned_cost"), F.lit(0.0)).alias("est_provisioned_cost"),
                 F.coalesce(F.sum("current_provisioned_cost"), F.lit(0.0)).alias("current_provisioned_cost"),
                 F.coalesce(F.sum("ondemand_cost"), F.lit(0.0)).alias("ondemand_cost"),
                 F.min("timestamp").alias("first_hour"), F.max("timestamp").alias("last_hour"),
                 F.avg("min_capacity").alias("min_capacity"), F.avg("target_utilization").alias("target_utilization"))
            .select("account_id", "region", "index_name", "base_table_name", "metric_name",
                    "est_provisioned_cost", "current_provisioned_cost", "ondemand_cost", "first_hour",
                    "last_hour", "min_capacity", "target_utilization"))


def number_of_days(first: Column, last: Column) -> Column:
    """Whole 24-hour periods from ``first`` to ``last``, plus one (not calendar-date changes)."""
    seconds = F.unix_seconds(last) - F.unix_seconds(first)
    return (F.floor(seconds / F.lit(_DAY_SECONDS)) + 1).cast("long")


def observed_days(totals: DataFrame) -> DataFrame:
    return totals.select(*TOTAL_KEY, number_of_days(F.col("first_hour"), F.col("last_hour")).alias("number_of_days"))


def recommended_mode_expr(e: Column, c: Column, o: Column, threshold: float) -> Column:
    """The four ordered rules: re-tune provisioned, stay provisioned, switch to provisioned, on-demand."""
    return (F.when((e < c) & (F.try_divide(c - e, c) > F.lit(threshold)) & (e < o), F.lit("Provisioned_Modify"))
            .when((c != 0) & (c < o), F.lit("Provisioned"))
            .when(e < o, F.lit("Provisioned"))
            .otherwise(F.lit("Ondemand")))


def recommended_mode(totals: DataFrame, config: AdvisorConfig) -> DataFrame:
    e, c, o = F.col("est_provisioned_cost"), F.col("current_provisioned_cost"), F.col("ondemand_cost")
    return totals.select(*TOTAL_KEY, recommended_mode_expr(e, c, o, config.modify_threshold).alias("recommended_mode"))


def provisioned_resources(catalog: DataFrame) -> DataFrame:
    """Resource keys with at least one catalog row that is not on-demand."""
    return (catalog.where(F.col("throughput_mode") != "Ondemand")
            .select("account_id", "region", "index_name").distinct()
            .withColumn("in_provisioned_catalog", F.lit(True)))


def with_current_mode(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = totals.join(provisioned_resources(catalog), ["account_id", "region", "index_name"], "left")
    mode = F.when(F.col("in_provisioned_catalog").isNotNull(), F.lit("Provisioned")).otherwise(F.lit("Ondemand"))
    return joined.withColumn("current_mode", mode).drop("in_provisioned_catalog")


def current_mode(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_current_mode(totals, catalog).select(*TOTAL_KEY, "current_mode")


def recommended_cost_expr(e: Column, c: Column, o: Column, current: Column, recommended: Column) -> Column:
    """What the recommended mode costs: simulated, on-demand, or the present provisioned capacity."""
    return (F.when(recommended == "Provisioned_Modify", e)
            .when(recommended == "Ondemand", o)
            .when(current == "Provisioned", c)
            .otherwise(e))


def savings_columns(e: Column, c: Column, o: Column, current: Column, recommended: Column) -> list[Column]:
    """status, savings_pct, current_cost and recommended_cost implied by the two modes."""
    status = F.when(current == recommended, F.lit("Optimized")).otherwise(F.lit("Not Optimized"))
    savings = (F.when((current == "Provisioned") & (recommended == "Provisioned_Modify"), F.try_divide(c - e, c))
               .when((current == "Provisioned") & (recommended == "Ondemand"), F.try_divide(c - o, c))
               .when((current == "Ondemand") & (recommended == "Provisioned"), F.try_divide(o - e, o)))
    current_cost = F.when(current == "Provisioned", c).otherwise(o)
    recommended_cost = recommended_cost_expr(e, c, o, current, recommended)
    return [status.alias("status"), savings.alias("savings_pct"),
            current_cost.alias("current_cost"), recommended_cost.alias("recommended_cost")]


def _advised(totals: DataFrame, catalog: DataFrame, config: AdvisorConfig) -> DataFrame:
    e, c, o = F.col("est_provisioned_cost"), F.col("current_provisioned_cost"), F.col("ondemand_cost")
    moded = with_current_mode(totals, catalog).withColumn(
        "recommended_mode", recommended_mode_expr(e, c, o, config.modify_threshold))
    return moded.select("*", *savings_columns(e, c, o, F.col("current_mode"), F.col("recommended_mode")))


def savings_and_costs(totals: DataFrame, catalog: DataFrame, config: AdvisorConfig) -> DataFrame:
    return _advised(totals, catalog, config).select(
        *TOTAL_KEY, "current_mode", "recommended_mode", "status", "savings_pct", "current_cost", "recommended_cost")


def _settings_side(catalog: DataFrame) -> DataFrame:
    return catalog.select("account_id", "region", "base_table_name", "index_name", "metric_name",
                          F.col("min_capacity").alias("current_min_capacity"),
                          F.col("target_utilization").alias("current_target_utilization"),
                          F.col("autoscaling_enabled").alias("flag"))


def _with_settings(advised: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join to the catalog on the full resource-direction key; repeated catalog rows repeat."""
    joined = advised.join(_settings_side(catalog),
                          ["account_id", "region", "base_table_name", "index_name", "metric_name"], "left")
    enabled = (F.when(F.col("flag").isNotNull(), F.col("flag") == "True")
               .when(F.col("current_mode") == "Provisioned", F.lit(False)))
    return joined.withColumn("autoscaling_enabled", enabled).drop("flag")


def attach_settings(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    return _with_settings(with_current_mode(totals, catalog), catalog).select(
        *TOTAL_KEY, "current_min_capacity", "current_target_utilization", "autoscaling_enabled")


SUMMARY_COLUMNS = [
    "account_id", "region", "index_name", "base_table_name", "metric_name", "est_provisioned_cost",
    "current_provisioned_cost", "ondemand_cost", "recommended_mode", "current_mode", "status", "savings_pct",
    "current_cost", "recommended_cost", "number_of_days", "current_min_capacity", "simulated_min_capacity",
    "current_target_utilization", "simulated_target_utilization", "autoscaling_enabled",
]


def recommend(hourly: DataFrame, catalog: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Summary advice per resource and direction (one row per matching catalog row)."""
    totals = resource_totals(hourly)
    advised = _with_settings(_advised(totals, catalog, config), catalog)
    return advised.select(
        "account_id", "region", "index_name", "base_table_name", "metric_name", "est_provisioned_cost",
        "current_provisioned_cost", "ondemand_cost", "recommended_mode", "current_mode", "status",
        "savings_pct", "current_cost", "recommended_cost",
        number_of_days(F.col("first_hour"), F.col("last_hour")).alias("number_of_days"),
        "current_min_capacity", F.col("min_capacity").alias("simulated_min_capacity"),
        "current_target_utilization", F.col("target_utilization").alias("simulated_target_utilization"),
        "autoscaling_enabled")
