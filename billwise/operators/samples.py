"""From raw metric responses to clean capacity series.

Flow: flatten the parallel timestamp/value arrays → keep admitted series → window → one value per
sample key (latest collection wins) → 60 s sums of consumption and hourly means of provisioned
capacity.  Samples are hash-partitioned once by resource; every later aggregate, window and the
capacity simulation group by a superset of that key and reuse the partitioning.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import (
    AdvisorConfig,
    CAPACITY_METRICS,
    CONSUMED_METRICS,
    CONSUMED_READ,
    DYNAMODB_NAMESPACE,
    PROVISIONED_METRICS,
    PROVISIONED_WRITE,
    micros,
)
from billwise.functions import floor_to_hour, floor_to_minute, is_consumed, resource_name, timestamp_lit
from billwise.operators import series
from billwise.session import file_status

# Workers need not have this package installed: the functions for one resource travel with their caller.
cloudpickle.register_pickle_by_value(series)

RESOURCE = ["account_id", "region", "name"]
SERIES = RESOURCE + ["metric_name"]
SAMPLE_KEY = SERIES + ["timestamp"]
FAMILY = "consumed"

#: Bytes of response files whose samples one task holds as rows.
TASK_BYTES = 2 << 20
SERIES_OUT = "account_id string, region string, name string, metric_name string, time_us array<bigint>, unit array<double>"


def named_responses(responses: DataFrame) -> DataFrame:
    """Responses with their resource name; responses without a ``TableName`` dimension are dropped."""
    return (responses
            .select("response_id", "account_id", "region", resource_name("Dimensions").alias("name"),
                    "collected_at", "MetricDataResults")
            .where(F.col("name").isNotNull()))


def explode_samples(named: DataFrame) -> DataFrame:
    """One row per result and position of named responses (see ``flatten_samples``)."""
    results = named.select("response_id", "account_id", "region", "name", "collected_at",
                           F.explode("MetricDataResults").alias("result"))
    samples = results.select(
        "response_id", "account_id", "region", "name",
        F.col("result.Label").alias("metric_name"),
        F.col("result.Values").alias("values"), "collected_at",
        F.posexplode("result.Timestamps").alias("pos", "timestamp"))
    unit = F.get(F.col("values"), F.col("pos"))
    return (samples.withColumn("unit", unit)
            .where(F.col("unit").isNotNull() & ~F.isnan("unit"))
            .select("response_id", "account_id", "region", "name", "metric_name", "timestamp",
                    "unit", "collected_at"))


def flatten_samples(responses: DataFrame) -> DataFrame:
    """One row per sample: the k-th timestamp paired with the k-th value of each result.

    Positions beyond the shorter array, NULL and NaN values, and responses without a
    ``TableName`` dimension give no row.  Repeated responses repeat their samples.
    """
    return explode_samples(named_responses(responses))


def in_window(df: DataFrame, config: AdvisorConfig, column: str = "timestamp") -> DataFrame:
    """Rows whose ``column`` lies in ``[window_end - lookback_days, window_end)``."""
    ts = F.col(column)
    return df.where((ts >= timestamp_lit(config.window_start)) & (ts < timestamp_lit(config.window_end)))


def lookback_samples(responses: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Flattened samples inside the look-back window; repeats are kept."""
    return in_window(flatten_samples(responses), config)


def series_listing(listing: DataFrame, table_name: str | None = None) -> DataFrame:
    """Distinct capacity-namespace series per resource, optionally for one exact table name."""
    rows = (listing.where(F.col("Namespace") == DYNAMODB_NAMESPACE)
            .select("account_id", "region", resource_name("Dimensions").alias("name"),
                    F.col("MetricName").alias("metric_name"),
                    F.get(F.filter("Dimensions", lambda d: d["Name"] == F.lit("TableName")), 0)["Value"]
                    .alias("table_name"))
            .where(F.col("name").isNotNull()))
    if table_name is not None:
        rows = rows.where(F.col("table_name") == F.lit(table_name))
    return rows.select(*SERIES).distinct()


def select_series(listing: DataFrame, table_name: str | None = None) -> DataFrame:
    """Series to fetch: a listed anchor metric admits its whole metric family.

    ``ProvisionedWriteCapacityUnits`` admits both provisioned metrics and
    ``ConsumedReadCapacityUnits`` both consumed ones; other listings admit nothing.
    """
    anchors = series_listing(listing, table_name)
    family = (F.when(F.col("metric_name") == PROVISIONED_WRITE, F.array(*[F.lit(m) for m in PROVISIONED_METRICS]))
              .when(F.col("metric_name") == CONSUMED_READ, F.array(*[F.lit(m) for m in CONSUMED_METRICS])))
    return (anchors.where(family.isNotNull())
            .select(*RESOURCE, F.explode(family).alias("metric_name"))
            .distinct())


def resource_admission(listing: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per resource with a flag per metric family: the semi-join side of sample selection.

    Joining on the resource key alone (instead of resource and metric) lets the sample side keep
    the partitioning by resource that every later stage needs.
    """
    anchors = series_listing(listing, table_name)
    return (anchors.groupBy(*RESOURCE)
            .agg(F.max(F.col("metric_name") == CONSUMED_READ).alias("admit_consumed"),
                 F.max(F.col("metric_name") == PROVISIONED_WRITE).alias("admit_provisioned"))
            .where(F.col("admit_consumed") | F.col("admit_provisioned")))


def admitted(samples: DataFrame, admission: DataFrame) -> DataFrame:
    """Samples of admitted series with one of the four capacity metric names."""
    metric = F.col("metric_name")
    keep = (F.when(is_consumed(metric), F.col("admit_consumed"))
            .when(metric.isin(*PROVISIONED_METRICS), F.col("admit_provisioned"))
            .otherwise(F.lit(False)))
    return (samples.where(metric.isin(*CAPACITY_METRICS))
            .join(admission, RESOURCE, "inner")
            .where(keep)
            .drop("admit_consumed", "admit_provisioned"))


def by_resource(df: DataFrame) -> DataFrame:
    """Hash-partition by resource; later groupings on supersets of the key reuse it."""
    return df.repartition(*RESOURCE)


def latest_per_key(samples: DataFrame, key: list[str] = SAMPLE_KEY) -> DataFrame:
    """One sample per key: the latest ``collected_at``, ties to the larger ``response_id``.

    Written as ``max(struct(...))`` so the choice is deterministic and partially aggregated.
    """
    best = F.max(F.struct("collected_at", "response_id", "unit")).alias("best")
    return (samples.groupBy(*key).agg(best)
            .select(*key, F.col("best.unit").alias("unit"),
                    F.col("best.collected_at").alias("collected_at"),
                    F.col("best.response_id").alias("response_id")))


def _period(metric: Column) -> Column:
    return F.when(is_consumed(metric), floor_to_minute("timestamp")).otherwise(floor_to_hour("timestamp"))


def rollup_periods(clean: DataFrame) -> DataFrame:
    """60 s sums of consumed units and 3600 s means of provisioned capacity, with sample counts."""
    metric = F.col("metric_name")
    rolled = (clean.where(metric.isin(*CAPACITY_METRICS))
              .groupBy(*SERIES, _period(metric).alias("timestamp"))
              .agg(F.sum("unit").alias("total"), F.avg("unit").alias("mean"), F.count("*").alias("samples"),
                   F.max(is_consumed(metric)).alias(FAMILY)))
    return rolled.select(*SERIES, "timestamp",
                         F.when(F.col(FAMILY), F.col("total")).otherwise(F.col("mean")).alias("unit"),
                         "samples", FAMILY)


def consumed_rows(metrics: DataFrame) -> DataFrame:
    """Consumed rows of a metrics frame.

    Frames from ``clean_metrics`` carry the family flag computed by the rollup; filtering on it
    keeps the filter above the rollup, so the consumed and provisioned branches of one plan share
    a single scan and exchange instead of each pushing its own filter into the scan.
    """
    if FAMILY in metrics.columns:
        return metrics.where(F.col(FAMILY))
    return metrics.where(is_consumed("metric_name"))


def provisioned_rows(metrics: DataFrame) -> DataFrame:
    """Provisioned rows of a metrics frame (see ``consumed_rows``)."""
    if FAMILY in metrics.columns:
        return metrics.where(~F.col(FAMILY))
    return metrics.where(F.col("metric_name").isin(*PROVISIONED_METRICS))


def _keep_result(result: Column, config: AdvisorConfig | None) -> Column:
    """Whether a result is admitted and, given a config, has a timestamp in its window."""
    label = result["Label"]
    recent = F.lit(True) if config is None else F.coalesce(F.exists(
        result["Timestamps"], lambda t: (t >= timestamp_lit(config.window_start)) & (t < timestamp_lit(config.window_end))), F.lit(False))
    return recent & ((label.isin(*CONSUMED_METRICS) & F.col("admit_consumed"))
            | (label.isin(*PROVISIONED_METRICS) & F.col("admit_provisioned")))


def kept_responses(responses: DataFrame, listing: DataFrame, config: AdvisorConfig | None = None) -> DataFrame:
    """Named responses with their admitted results only, and given a config those with a sample in its window."""
    table = config.table_name if config is not None else None
    return (named_responses(responses)
            .join(resource_admission(listing, table), RESOURCE, "inner")
            .select("response_id", *RESOURCE, "collected_at",
                    F.filter("MetricDataResults", lambda r: _keep_result(r, config)).alias("MetricDataResults"))
            .where(F.size("MetricDataResults") > 0))


def clean_samples(responses: DataFrame, listing: DataFrame, config: AdvisorConfig | None = None) -> DataFrame:
    """Admitted, de-duplicated samples partitioned by resource; windowed when a config is given.

    Unadmitted results and those without a sample in the window are dropped from each response first,
    so that older exports cost a scan but no shuffle, and the responses (compact parallel
    arrays) are what is shuffled by resource; they are exploded into sample rows after the
    exchange, so the shuffle moves far fewer bytes than exploded rows would and the explode runs
    in every partition.
    """
    samples = explode_samples(by_resource(kept_responses(responses, listing, config)))
    if config is not None:
        samples = in_window(samples, config)
    return latest_per_key(samples)


def period_rollup(responses: DataFrame) -> DataFrame:
    """All-time rollup of de-duplicated samples of every listed or unlisted capacity series."""
    samples = explode_samples(by_resource(named_responses(responses)))
    clean = latest_per_key(samples.where(F.col("metric_name").isin(*CAPACITY_METRICS)))
    return rollup_periods(clean).select(*SERIES, "timestamp", "unit", "samples")


def tasks_for(frame: DataFrame) -> int:
    """How many tasks share the samples that ``frame`` reads.

    Spark sizes tasks by what it shuffles, here arrays that grow many times over once each sample is a
    row.  Files hold the same arrays, so their size tells how many tasks keep the rows in memory.
    """
    spark = frame.sparkSession
    files = [file_status(spark, path) for path in frame.inputFiles()]
    size = sum(f.getLen() for f in files if f is not None)
    return max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))


def unpacked(df: DataFrame, times: str, *values: str) -> DataFrame:
    """One row per element of a row's parallel arrays; ``times``, in microseconds, becomes ``timestamp``.

    Series are shuffled as arrays and unpacked after it, so groupings by resource or series need no
    exchange of samples.
    """
    kept = [c for c in df.columns if c not in (times, *values)]
    rows = df.select(*kept, *values, F.posexplode(times).alias("step", times))
    return rows.select(*kept, F.timestamp_micros(times).alias("timestamp"), *(F.get(F.col(c), F.col("step")).alias(c) for c in values))


def windowed_results(responses: DataFrame, listing: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Admitted results partitioned by resource, one row each with its samples in arrays.

    ``window_start`` and ``window_end`` say which samples count.  ``as_series`` cleans them.  So does a simulation,
    in the task that runs it: the series need no shuffle of their own.
    """
    times = F.transform("result.Timestamps", lambda t: F.coalesce(F.unix_micros(t), F.lit(micros(config.window_end))))
    return (by_resource(kept_responses(responses, listing, config))
            .select(*RESOURCE, "response_id", F.unix_micros("collected_at").alias("collected_at"), F.explode("MetricDataResults").alias("result"))
            .select(*RESOURCE, "response_id", "collected_at", F.col("result.Label").alias("metric_name"),
                    times.alias("timestamps"), F.col("result.Values").alias("values"),
                    F.lit(micros(config.window_start)).alias("window_start"), F.lit(micros(config.window_end)).alias("window_end")))


def clean_series(responses: DataFrame, listing: DataFrame, config: AdvisorConfig) -> DataFrame:
    """``prepare_metrics`` with one row per series: its periods in time order (``time_us``) and their ``unit``.

    The values are those of ``rollup_periods(clean_samples(...))``, but samples stay in their arrays: a
    task has those of one resource at a time.
    """
    return as_series(windowed_results(responses, listing, config))


def series_rows(series: DataFrame) -> DataFrame:
    """The metrics frame of ``clean_series``, partitioned by resource."""
    return unpacked(series.repartition(tasks_for(series), *RESOURCE), "time_us", "unit").select(
        "account_id", "region", "metric_name", "timestamp", "name", "unit", is_consumed("metric_name").alias(FAMILY))


def as_series(metrics: DataFrame) -> DataFrame:
    """One row per series of a metrics frame or of ``windowed_results``; the result of ``clean_series`` is returned as it is."""
    if "time_us" in metrics.columns:
        return metrics
    if "timestamps" in metrics.columns:
        return metrics.groupBy(*RESOURCE).applyInArrow(lambda key, results: series.roll_up(key, results, CONSUMED_METRICS), SERIES_OUT)
    points = F.sort_array(F.collect_list(F.struct(F.unix_micros("timestamp").alias("time_us"), "unit")))
    return metrics.groupBy(*SERIES).agg(points.alias("points")).select(*SERIES, "points.time_us", "points.unit")


def clean_metrics(responses: DataFrame, listing: DataFrame, config: AdvisorConfig) -> DataFrame:
    """``prepare_metrics`` plus the boolean family column ``consumed`` used by later stages."""
    return series_rows(clean_series(responses, listing, config))


def prepare_metrics(responses: DataFrame, listing: DataFrame, config: AdvisorConfig) -> DataFrame:
    """Clean capacity series of the window: per-minute consumed sums, hourly provisioned means."""
    return clean_metrics(responses, listing, config).drop(FAMILY)
