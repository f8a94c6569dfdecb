"""Fleet-level reports over the advice, the hourly costs and the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billwise.config import (
    AdvisorConfig,
    CONSUMED_READ,
    CONSUMED_WRITE,
    PROVISIONED_READ,
    PROVISIONED_WRITE,
)
from billwise.functions import base_table_name, consumed_to_provisioned, direction_of, floor_to_hour, hour_price, is_consumed, request_price, utc_day
from billwise.operators.catalog import latest_descriptors
from billwise.operators.samples import FAMILY, RESOURCE, SERIES, consumed_rows, in_window
from billwise.session import shared_dir

ACCOUNT = ["account_id", "region"]


def _saving() -> Column:
    return F.col("current_cost") - F.col("recommended_cost")


def fleet_savings_by_account(summary: DataFrame) -> DataFrame:
    """Per account and region: rows advised, rows not optimized, cost totals and the saving."""
    not_opt = F.col("status") == "Not Optimized"
    return summary.groupBy(*ACCOUNT).agg(
        F.count("*").alias("rows"),
        F.count(F.when(not_opt, 1)).alias("not_optimized"),
        F.sum("current_cost").alias("current_cost"),
        F.sum("recommended_cost").alias("recommended_cost"),
        (F.sum(F.when(not_opt, F.col("current_cost"))) - F.sum(F.when(not_opt, F.col("recommended_cost"))))
        .alias("saving"))


def top_savings_resources(summary: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` largest savings across the fleet, ties broken by key in byte order.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own ``limit`` best
    rows and only those reach the final merge.
    """
    rows = (summary.where((F.col("status") == "Not Optimized") & F.col("current_cost").isNotNull()
                          & F.col("recommended_cost").isNotNull())
            .select("account_id", "region", "index_name", "metric_name", _saving().alias("saving"),
                    "recommended_mode"))
    order = [F.col("saving").desc(), F.col("account_id").asc(), F.col("region").asc(),
             F.col("index_name").asc(), F.col("metric_name").asc()]
    top = rows.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _order_bucket(x: F.Column) -> tuple[F.Column, F.Column]:
    """An order-preserving coarse key of a double: sign class, then 1/256-octave step of |x|.

    x > y implies (class, step) of x >= that of y, and the number of steps is a constant of the
    double format, so a group's buckets stay bounded however many rows the group has.
    """
    klass = F.signum(x).cast("int")
    step = F.floor(F.log2(F.abs(x)) * F.lit(256.0))
    return klass, F.when(klass > 0, step).when(klass < 0, -step).otherwise(F.lit(0)).cast("long")


def rank_desc(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """Add ``rank``: 1 + the number of rows of the same group with a larger ``value``.

    No window spans a whole group, so one huge group (a hot account) is never sorted in a single
    task.  Values fall into buckets by an order-preserving key of two integers; the rank is the
    number of rows in higher buckets, joined by those integers, plus the rank inside the bucket.
    Zeros, of which a group can have very many, are a bucket of their own and all rank alike, so
    they need no window.  ``rows`` is read twice and must give the same values each time.
    """
    klass, step = _order_bucket(F.col(value))
    keyed = rows.withColumn("klass", klass).withColumn("step", step)
    buckets = keyed.groupBy(*group, "klass", "step").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.partitionBy(*group).orderBy(F.desc("klass"), F.desc("step"))
                             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = buckets.select(*group, "klass", "step", F.coalesce(higher, F.lit(0)).alias("higher"))
    placed = keyed.join(offsets, [*group, "klass", "step"])
    inside = F.rank().over(Window.partitionBy(*group, "klass", "step").orderBy(F.desc(value)))
    ranked = (placed.where("klass != 0").withColumn("inside", inside)
              .unionByName(placed.where("klass = 0").withColumn("inside", F.lit(1))))
    return ranked.select(*rows.columns, (F.col("higher") + F.col("inside")).cast("int").alias("rank"))


def savings_rank_within_account(summary: DataFrame) -> DataFrame:
    """Sports rank of each resource-direction's saving within its account and region, and its
    share of the account's positive savings.

    The savings are computed once and checkpointed: sums of doubles can differ in the last bit when
    they are computed again, and a row must not change its bucket between two reads.
    """
    shared_dir(summary.sparkSession)
    rows = (summary.where(F.col("current_cost").isNotNull() & F.col("recommended_cost").isNotNull())
            .select("account_id", "region", "index_name", "metric_name", _saving().alias("saving"))).checkpoint()
    positive = (rows.groupBy(*ACCOUNT)
                .agg(F.sum(F.when(F.col("saving") > 0, F.col("saving")).otherwise(F.lit(0.0))).alias("positive")))
    return (rank_desc(rows, ACCOUNT, "saving").join(positive, ACCOUNT, "left")
            .select("account_id", "region", "index_name", "metric_name", "saving", "rank",
                    F.try_divide(F.col("saving"), F.when(F.col("positive") != 0, F.col("positive"))).alias("share")))


def _cost_of(metrics: DataFrame, config: AdvisorConfig) -> tuple[Column, Column]:
    """Sums of the on-demand cost of consumed rows and the cost of provisioned rows, 0 without any."""
    family = F.col(FAMILY) if FAMILY in metrics.columns else is_consumed("metric_name")
    return tuple(F.coalesce(F.sum(F.when(rows, F.col("unit") * price("metric_name", config))), F.lit(0.0))
                 for rows, price in ((family, request_price), (~family, hour_price)))


def daily_cost_trend(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Per account, region, UTC day and direction: on-demand and provisioned cost of the day."""
    ondemand, provisioned = _cost_of(metrics, config)
    return (metrics.groupBy(*ACCOUNT, utc_day("timestamp").alias("day"), direction_of("metric_name").alias("direction"))
            .agg(ondemand.alias("ondemand_cost"), provisioned.alias("provisioned_cost")))


def hourly_cost_rollup(hourly: DataFrame) -> DataFrame:
    """Fleet dashboard: per account, region and hour, cost sums and resources with estimates."""
    return hourly.groupBy(*ACCOUNT, "timestamp").agg(
        F.sum("est_provisioned_cost").alias("est_provisioned_cost"),
        F.sum("current_provisioned_cost").alias("current_provisioned_cost"),
        F.sum("ondemand_cost").alias("ondemand_cost"),
        F.countDistinct("index_name").alias("resources"))


def projected_monthly_costs(summary: DataFrame, days_per_month: float = 30.0) -> DataFrame:
    """Window costs scaled to a month of ``days_per_month`` days."""
    factor = F.lit(days_per_month) / F.col("number_of_days")
    return summary.select("account_id", "region", "index_name", "metric_name",
                          (F.col("current_cost") * factor).alias("monthly_current"),
                          (F.col("recommended_cost") * factor).alias("monthly_recommended"),
                          (F.col("ondemand_cost") * factor).alias("monthly_ondemand"))


def table_level_advice(totals: DataFrame) -> DataFrame:
    """One billing mode per table: compare the table's whole cost, indexes and directions included."""
    agg = totals.groupBy(*ACCOUNT, "base_table_name").agg(
        F.sum("est_provisioned_cost").alias("provisioned_total"),
        F.sum("ondemand_cost").alias("ondemand_total"),
        F.sum("current_provisioned_cost").alias("current_total"),
        F.countDistinct("index_name").alias("resources"))
    mode = F.when(F.col("provisioned_total") < F.col("ondemand_total"), F.lit("Provisioned")).otherwise(F.lit("Ondemand"))
    return agg.select(*ACCOUNT, "base_table_name", "provisioned_total", "ondemand_total", "current_total",
                      mode.alias("mode"), "resources")


def conflicting_direction_advice(summary: DataFrame) -> DataFrame:
    """Resources whose read and write advice call for different billing modes."""
    def mode_of(metric):
        return F.max(F.when(F.col("metric_name") == metric, F.col("recommended_mode")))

    modes = summary.groupBy(*ACCOUNT, "index_name").agg(
        mode_of(PROVISIONED_READ).alias("read_mode"), mode_of(PROVISIONED_WRITE).alias("write_mode"))
    both = modes.where(F.col("read_mode").isNotNull() & F.col("write_mode").isNotNull())
    read_od = F.col("read_mode") == "Ondemand"
    write_od = F.col("write_mode") == "Ondemand"
    return both.where(read_od != write_od)


def idle_provisioned_resources(resources: DataFrame, metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Provisioned resources without consumed samples in one or both directions, which the simulation
    therefore cannot pair, with their consumed minutes and what their provisioned capacity cost."""
    def minutes(metric: str) -> Column:
        return F.count(F.when(F.col("metric_name") == metric, 1))

    used = metrics.groupBy(*RESOURCE).agg(minutes(CONSUMED_READ).alias("read_minutes"), minutes(CONSUMED_WRITE).alias("write_minutes"),
                                          _cost_of(metrics, config)[1].alias("provisioned_cost"))
    prov = resources.where(F.col("throughput_mode") == "Provisioned").select(*RESOURCE).distinct()
    return (prov.join(used, RESOURCE, "left")
            .select(*RESOURCE, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("read_minutes", "write_minutes")),
                    F.coalesce("provisioned_cost", F.lit(0.0)).alias("provisioned_cost"))
            .where((F.col("read_minutes") == 0) | (F.col("write_minutes") == 0)))


def unmonitored_resources(resources: DataFrame, series: DataFrame) -> DataFrame:
    """Catalogued resources with no admitted series, and admitted series missing from the catalog."""
    catalogued = resources.select(*RESOURCE).distinct()
    monitored = series.select(*RESOURCE).distinct()
    no_metrics = catalogued.join(monitored, RESOURCE, "left_anti").withColumn("side", F.lit("no_metrics"))
    missing = monitored.join(catalogued, RESOURCE, "left_anti").withColumn("side", F.lit("not_in_catalog"))
    return no_metrics.unionByName(missing)


def billing_mode_switches(descriptors: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Tables whose latest description says they switched to on-demand inside the window."""
    latest = latest_descriptors(descriptors).select(
        "account_id", "region", F.col("TableName").alias("table_name"),
        F.col("BillingModeSummary.LastUpdateToPayPerRequestDateTime").alias("switched_at"))
    return in_window(latest, config, "switched_at")


def peak_to_average(rates: DataFrame) -> DataFrame:
    """Peak minute rate over mean minute rate of each consumed series (missing minutes ignored)."""
    agg = rates.groupBy(*SERIES).agg(F.count("*").alias("minutes"), F.avg("unitps").alias("mean_rate"),
                                     F.max("unitps").alias("peak_rate"))
    return agg.withColumn("ratio", F.try_divide(F.col("peak_rate"), F.when(F.col("mean_rate") != 0, F.col("mean_rate"))))


def hourly_utilization(metrics: DataFrame) -> DataFrame:
    """Consumed rate over provisioned capacity for each hour that has both, per direction."""
    family = F.col(FAMILY) if FAMILY in metrics.columns else is_consumed("metric_name")
    hours = (metrics.groupBy(*RESOURCE, consumed_to_provisioned("metric_name").alias("metric_name"),
                             floor_to_hour("timestamp").alias("timestamp"))
             .agg(F.sum(F.when(family, F.col("unit"))).alias("consumed_units"),
                  F.avg(F.when(~family, F.col("unit"))).alias("provisioned_unit"))
             .where(F.col("consumed_units").isNotNull() & F.col("provisioned_unit").isNotNull()))
    rate = F.col("consumed_units") / F.lit(3600.0)
    return hours.select(*SERIES, "timestamp", rate.alias("consumed_rate"), "provisioned_unit",
                        F.try_divide(rate, F.when(F.col("provisioned_unit") != 0, F.col("provisioned_unit")))
                        .__mul__(F.lit(100.0)).alias("utilization"))


def throttle_risk_minutes(estimates: DataFrame) -> DataFrame:
    """Steps where the consumed rate was above the simulated capacity, per resource and direction."""
    ratio = F.try_divide(F.col("unitps"), F.when(F.col("estunit") != 0, F.col("estunit")))
    return estimates.groupBy(*SERIES).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("unitps") > F.col("estunit"), 1)).alias("over_minutes"),
        F.max(ratio).alias("worst_ratio"))


def scaling_events(estimates: DataFrame) -> DataFrame:
    """Simulated scale-outs and scale-ins per resource, direction and UTC day."""
    order = Window.partitionBy(*SERIES).orderBy("timestamp")
    prev = F.lag("estunit").over(order)
    steps = estimates.select(*SERIES, "timestamp", "estunit",
                             (F.col("estunit") > prev).alias("up"), (F.col("estunit") < prev).alias("down"))
    return (steps.groupBy(*SERIES, utc_day("timestamp").alias("day"))
            .agg(F.count(F.when(F.col("up"), 1)).alias("scale_outs"),
                 F.count(F.when(F.col("down"), 1)).alias("scale_ins"),
                 F.max("estunit").alias("max_capacity")))


def index_cost_share(ondemand_hours: DataFrame) -> DataFrame:
    """Each resource's share of its table's on-demand cost over the window."""
    per_resource = (ondemand_hours.groupBy(*RESOURCE).agg(F.sum("ondemand_cost").alias("ondemand_cost"))
                    .withColumn("base_table_name", base_table_name("name")))
    # A table has few indexes; a join to the tables' sums would read and clean all samples twice.
    table_cost = F.sum("ondemand_cost").over(Window.partitionBy(*ACCOUNT, "base_table_name"))
    return (per_resource.withColumn("table_cost", table_cost)
            .select(*RESOURCE, "base_table_name", "ondemand_cost",
                    F.try_divide(F.col("ondemand_cost"), F.when(F.col("table_cost") != 0, F.col("table_cost")))
                    .alias("share")))


def estimate_above_max_capacity(estimates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Steps whose simulated capacity exceeds the autoscaling target's maximum."""
    bounds = (catalog.where(F.col("max_capacity").isNotNull() & F.col("metric_name").isNotNull())
              .select("account_id", "region", F.col("index_name").alias("name"),
                      F.col("metric_name").alias("provisioned_metric"), "max_capacity")
              .distinct())
    est = estimates.select(*SERIES, consumed_to_provisioned("metric_name").alias("provisioned_metric"), "estunit")
    over = (est.join(bounds, RESOURCE + ["provisioned_metric"], "inner")
            .where(F.col("estunit") > F.col("max_capacity")))
    return over.groupBy(*SERIES, "max_capacity").agg(F.count("*").alias("steps"), F.max("estunit").alias("peak")) \
        .select(*SERIES, "max_capacity", "steps", "peak")


def overprovisioned_hours(hourly: DataFrame) -> DataFrame:
    """Hours whose actual provisioned cost exceeds the simulated cost, with the excess."""
    both = hourly.where(F.col("current_provisioned_cost").isNotNull() & F.col("est_provisioned_cost").isNotNull())
    over = F.col("current_provisioned_cost") > F.col("est_provisioned_cost")
    return both.groupBy("account_id", "region", "index_name", "metric_name").agg(
        F.count("*").alias("hours"),
        F.count(F.when(over, 1)).alias("over_hours"),
        F.coalesce(F.sum(F.when(over, F.col("current_provisioned_cost") - F.col("est_provisioned_cost"))),
                   F.lit(0.0)).alias("excess"))


def read_write_mix(metrics: DataFrame) -> DataFrame:
    """Read and write consumed units per resource over the window, and the write share."""
    consumed = consumed_rows(metrics)
    agg = consumed.groupBy(*RESOURCE).agg(
        F.coalesce(F.sum(F.when(F.col("metric_name") == CONSUMED_READ, F.col("unit"))), F.lit(0.0)).alias("read_units"),
        F.coalesce(F.sum(F.when(F.col("metric_name") == CONSUMED_WRITE, F.col("unit"))), F.lit(0.0)).alias("write_units"))
    total = F.col("read_units") + F.col("write_units")
    return agg.withColumn("write_share", F.try_divide(F.col("write_units"), F.when(total != 0, total)))


def resource_lifetime(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """First and last sample per resource, flagged when it starts or ends a day inside the window."""
    from billwise.functions import timestamp_lit
    from datetime import timedelta

    agg = metrics.groupBy(*RESOURCE).agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    partial = ((F.col("first_seen") > timestamp_lit(config.window_start + timedelta(days=1)))
               | (F.col("last_seen") < timestamp_lit(config.window_end - timedelta(days=1))))
    return agg.withColumn("partial", partial)


def configured_vs_observed_capacity(descriptors: DataFrame, provisioned_hours: DataFrame) -> DataFrame:
    """Each table's configured fixed capacity next to the mean provisioned capacity observed."""
    latest = latest_descriptors(descriptors).where(F.col("ProvisionedThroughput").isNotNull())
    sides = F.array(
        F.struct(F.lit("read").alias("direction"), F.col("ProvisionedThroughput.ReadCapacityUnits").alias("configured")),
        F.struct(F.lit("write").alias("direction"), F.col("ProvisionedThroughput.WriteCapacityUnits").alias("configured")))
    tables = latest.select("account_id", "region", F.col("TableName").alias("table_name"), F.inline(sides))
    observed = (provisioned_hours.select("account_id", "region", F.col("name").alias("table_name"),
                                         direction_of("metric_name").alias("direction"), "provisioned_unit")
                .groupBy("account_id", "region", "table_name", "direction")
                .agg(F.avg("provisioned_unit").alias("observed"), F.count("*").alias("hours")))
    return (tables.join(observed, ["account_id", "region", "table_name", "direction"], "left")
            .select("account_id", "region", "table_name", "direction", "configured", "observed",
                    F.coalesce("hours", F.lit(0)).cast("long").alias("hours")))


def account_consumption_daily(metrics: DataFrame) -> DataFrame:
    """Consumed read and write units and active resources per account, region and UTC day."""
    consumed = consumed_rows(metrics).withColumn("day", utc_day("timestamp"))
    return consumed.groupBy(*ACCOUNT, "day").agg(
        F.coalesce(F.sum(F.when(F.col("metric_name") == CONSUMED_READ, F.col("unit"))), F.lit(0.0)).alias("read_units"),
        F.coalesce(F.sum(F.when(F.col("metric_name") == CONSUMED_WRITE, F.col("unit"))), F.lit(0.0)).alias("write_units"),
        F.countDistinct("name").alias("resources"))


def sample_coverage(metrics: DataFrame) -> DataFrame:
    """Consumed minutes and provisioned hours present per resource and UTC day."""
    def count_of(metric):
        return F.count(F.when(F.col("metric_name") == metric, 1))

    return (metrics.groupBy(*RESOURCE, utc_day("timestamp").alias("day"))
            .agg(count_of(CONSUMED_READ).alias("read_minutes"), count_of(CONSUMED_WRITE).alias("write_minutes"),
                 count_of(PROVISIONED_READ).alias("read_hours"), count_of(PROVISIONED_WRITE).alias("write_hours")))


def approx_rate_percentiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the per-minute consumed rate per series.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges sketches across
    tasks, so a long series never has to be sorted in one place; ``accuracy`` bounds the rank
    error to ``rows / accuracy``.
    """
    q = F.percentile_approx("unitps", [0.5, 0.9, 0.99], accuracy)
    agg = rates.groupBy(*SERIES).agg(F.count("*").alias("rows"), q.alias("q"))
    return agg.select(*SERIES, "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_active_resources(metrics: DataFrame) -> DataFrame:
    """Distinct resources with consumption per account, region and UTC day.

    Exact, at little cost: the metrics are partitioned by resource, so each resource and day becomes
    one row before anything is shuffled, and those rows are counted in part before the shuffle too.
    """
    days = consumed_rows(metrics).select(*RESOURCE, utc_day("timestamp").alias("day")).distinct()
    return days.groupBy(*ACCOUNT, "day").agg(F.count("*").alias("active"))


def actual_capacity_changes(provisioned_hours: DataFrame) -> DataFrame:
    """How often the provisioned capacity actually changed, per resource, direction and UTC day.

    From hourly mean provisioned capacity: an increase (decrease) is an hour above (below) the hour
    right before it; after a gap there is nothing to compare.  ``fractional_hours`` counts hours whose
    mean is not a whole number, which must have changed inside the hour.
    Set next to ``scaling_events`` it shows how the real autoscaling behaved against the simulated.
    """
    order = Window.partitionBy(*SERIES).orderBy("timestamp")
    adjacent = F.lag("timestamp").over(order) == F.col("timestamp") - F.expr("INTERVAL 1 HOUR")
    prev = F.when(adjacent, F.lag("provisioned_unit").over(order))
    unit = F.col("provisioned_unit")
    hours = provisioned_hours.select(*SERIES, "timestamp", unit,
                                     (unit > prev).alias("up"), (unit < prev).alias("down"),
                                     (unit != F.floor(unit)).alias("inside"))
    return (hours.groupBy(*SERIES, utc_day("timestamp").alias("day"))
            .agg(F.count("*").alias("hours"),
                 F.count(F.when(F.col("up"), 1)).alias("increases"),
                 F.count(F.when(F.col("down"), 1)).alias("decreases"),
                 F.count(F.when(F.col("inside"), 1)).alias("fractional_hours"),
                 F.max(unit).alias("max_provisioned")))
