"""Catalog of tables and indexes with billing mode and autoscaling settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_KEY = ["account_id", "region", "ResourceId", "ScalableDimension"]
TABLE_KEY = ["account_id", "region", "TableName"]


def latest_descriptors(descriptors: DataFrame, table_name: str | None = None) -> DataFrame:
    """The latest successful describe result per table, all fields kept.

    Failed describes are dropped before choosing, so a later failure never hides an earlier
    success.  Rows equal in table key and ``exported_at`` are copies, so ``max_by`` is exact.
    """
    ok = descriptors.where(F.col("describe_error").isNull())
    if table_name is not None:
        ok = ok.where(F.col("TableName") == F.lit(table_name))
    fields = [c for c in descriptors.columns if c not in TABLE_KEY]
    latest = ok.groupBy(*TABLE_KEY).agg(F.max_by(F.struct(*fields), F.col("exported_at")).alias("d"))
    return latest.select(*TABLE_KEY, "d.*")


def latest_table_descriptors(descriptors: DataFrame, table_name: str | None = None) -> DataFrame:
    """Current description per table: billing mode and index names in their order."""
    latest = latest_descriptors(descriptors, table_name)
    return latest.select(
        "account_id", "region", F.col("TableName").alias("table_name"),
        F.col("BillingModeSummary.BillingMode").alias("billing_mode"),
        F.coalesce(F.transform("GlobalSecondaryIndexes", lambda i: i["IndexName"]),
                   F.array().cast("array<string>")).alias("index_names"),
        "exported_at")


def throughput_mode(billing_mode):
    return F.when(billing_mode == F.lit("PAY_PER_REQUEST"), F.lit("Ondemand")).otherwise(F.lit("Provisioned"))


def expand_resources(descriptors: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row for each table and one for each of its global secondary indexes.

    ``name`` is ``T`` or ``T:I`` and ``resource_id`` is the autoscaling id ``table/T`` or
    ``table/T/index/I``; indexes inherit the table's billing mode.
    """
    tables = latest_table_descriptors(descriptors, table_name)
    entries = F.concat(F.array(F.lit(None).cast("string")), F.col("index_names"))
    rows = tables.select("account_id", "region", "table_name",
                         throughput_mode(F.col("billing_mode")).alias("throughput_mode"),
                         F.explode(entries).alias("index_name"))
    index = F.col("index_name")
    return rows.select(
        "account_id", "region", "table_name", "index_name",
        F.concat_ws(":", "table_name", "index_name").alias("name"),
        F.concat(F.lit("table/"), F.col("table_name"),
                 F.when(index.isNotNull(), F.concat(F.lit("/index/"), index)).otherwise(F.lit(""))).alias("resource_id"),
        "throughput_mode")


def _first_policy(policies: DataFrame) -> DataFrame:
    """Per target, the first policy's target value and why it is unusable, if it is."""
    first = F.get(F.col("ScalingPolicies"), 0)
    value = first["TargetTrackingScalingPolicyConfiguration"]["TargetValue"]
    return (policies.dropDuplicates(TARGET_KEY)
            .select(*TARGET_KEY, value.alias("target_value"),
                    F.when(F.size("ScalingPolicies") == 0, F.lit("empty"))
                    .when(value.isNull(), F.lit("first_not_target_tracking")).alias("gap"),
                    F.lit(True).alias("has_policy_row")))


def scaling_settings(targets: DataFrame, policies: DataFrame) -> DataFrame:
    """Per distinct autoscaling target: bounds and the first policy's target utilization.

    ``state`` is 'True' when the first policy has a target-tracking value, else
    'policy_missing'; ``gap`` says why (no policy row, empty list, first not target tracking).
    """
    distinct_targets = targets.dropDuplicates(TARGET_KEY).select(*TARGET_KEY, "MinCapacity", "MaxCapacity")
    joined = distinct_targets.join(_first_policy(policies), TARGET_KEY, "left")
    direction = F.regexp_extract("ScalableDimension", r"(Read|Write)CapacityUnits$", 1)
    metric = F.when(direction != "", F.concat(F.lit("Provisioned"), direction, F.lit("CapacityUnits")))
    value = F.col("target_value")
    return joined.select(
        "account_id", "region", F.col("ResourceId").alias("resource_id"),
        F.col("ScalableDimension").alias("scalable_dimension"), metric.alias("metric_name"),
        F.col("MinCapacity").alias("min_capacity"), F.col("MaxCapacity").alias("max_capacity"),
        value.alias("target_utilization"),
        F.when(value.isNotNull(), F.lit("True")).otherwise(F.lit("policy_missing")).alias("state"),
        F.when(value.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("has_policy_row").isNull(), F.lit("no_policy_row"))
        .otherwise(F.col("gap")).alias("gap"))


def policy_gaps(targets: DataFrame, policies: DataFrame) -> DataFrame:
    """Autoscaling targets without a usable target-tracking policy, with the reason."""
    settings = scaling_settings(targets, policies)
    return (settings.where(F.col("state") == "policy_missing")
            .select("account_id", "region", "resource_id", "scalable_dimension", F.col("gap").alias("reason")))


def build_catalog(descriptors: DataFrame, targets: DataFrame, policies: DataFrame,
                  table_name: str | None = None) -> DataFrame:
    """Every table and index with billing mode, autoscaling bounds, target and state.

    On-demand resources give one row with NULL settings.  Provisioned resources give one row per
    distinct target ('True' with its settings, or 'policy_missing' with NULL settings), or one
    'False' row when no target has their id.  Equal rows are kept.
    """
    resources = expand_resources(descriptors, table_name)
    settings = scaling_settings(targets, policies)
    provisioned = resources.where(F.col("throughput_mode") == "Provisioned")
    ondemand = resources.where(F.col("throughput_mode") != "Provisioned")
    matched = provisioned.join(settings, ["account_id", "region", "resource_id"], "left")
    has_target = F.col("state").isNotNull()
    usable = F.col("state") == "True"

    def when_usable(c):
        return F.when(usable, F.col(c))

    prov_rows = matched.select(
        "account_id", "region", F.col("table_name").alias("base_table_name"), F.col("name").alias("index_name"),
        when_usable("metric_name").alias("metric_name"),
        when_usable("min_capacity").alias("min_capacity"),
        when_usable("max_capacity").alias("max_capacity"),
        when_usable("target_utilization").alias("target_utilization"),
        F.when(~has_target, F.lit("False")).otherwise(F.col("state")).alias("autoscaling_enabled"),
        "throughput_mode")
    od_rows = ondemand.select(
        "account_id", "region", F.col("table_name").alias("base_table_name"), F.col("name").alias("index_name"),
        F.lit(None).cast("string").alias("metric_name"), F.lit(None).cast("long").alias("min_capacity"),
        F.lit(None).cast("long").alias("max_capacity"), F.lit(None).cast("double").alias("target_utilization"),
        F.lit(None).cast("string").alias("autoscaling_enabled"), "throughput_mode")
    return prov_rows.unionByName(od_rows)


def autoscaling_state(descriptors: DataFrame, targets: DataFrame, policies: DataFrame) -> DataFrame:
    """Autoscaling state per resource: NULL on-demand, 'False' without targets, 'True' when every
    target has a usable policy, else 'policy_missing'."""
    resources = expand_resources(descriptors)
    settings = scaling_settings(targets, policies)
    per_resource = (settings.groupBy("account_id", "region", "resource_id")
                    .agg(F.count("*").alias("targets"),
                         F.min(F.col("state") == "True").alias("all_usable")))
    joined = resources.join(per_resource, ["account_id", "region", "resource_id"], "left")
    ondemand = F.col("throughput_mode") == "Ondemand"
    state = (F.when(ondemand, F.lit(None).cast("string"))
             .when(F.col("targets").isNull(), F.lit("False"))
             .when(F.col("all_usable"), F.lit("True"))
             .otherwise(F.lit("policy_missing")))
    return joined.select("account_id", "region", "name", "throughput_mode", state.alias("state"),
                         F.when(ondemand, F.lit(0)).otherwise(F.coalesce("targets", F.lit(0)))
                         .cast("long").alias("targets"))


def orphan_scaling_targets(descriptors: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct targets on on-demand resources or on resources no current descriptor has."""
    resources = expand_resources(descriptors).select(
        "account_id", "region", F.col("resource_id").alias("ResourceId"), "throughput_mode")
    distinct_targets = targets.select(*TARGET_KEY).distinct()
    joined = distinct_targets.join(resources, ["account_id", "region", "ResourceId"], "left")
    reason = (F.when(F.col("throughput_mode").isNull(), F.lit("unknown_resource"))
              .when(F.col("throughput_mode") == "Ondemand", F.lit("ondemand")))
    return (joined.select("account_id", "region", F.col("ResourceId").alias("resource_id"),
                          F.col("ScalableDimension").alias("scalable_dimension"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())
