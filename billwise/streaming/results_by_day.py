"""A table of the results that a stream has taken in, kept as arrays and parted by the UTC day of their samples.

Each micro-batch adds its results in a folder of its own.  A sample is one element of an array here, so what
is stored and shuffled grows with the exports and not with rows made of single samples.  Repeated and later
collections are told apart when a day is read: the latest counts, so adding a batch twice changes nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_METRICS, micros
from billwise.operators import series
from billwise.operators.samples import RESOURCE, SERIES_OUT
from billwise.plans.sample_table import batch_dir

_RESULT_DDL = ("account_id string, region string, name string, response_id bigint, collected_at bigint, metric_name string, "
               "timestamps array<bigint>, values array<double>")
_TABLE_DDL = f"{_RESULT_DDL}, batch string, day date"
_ALL_TIMES = -(1 << 63), (1 << 63) - 1


def add_results(responses: DataFrame, table_dir: str, batch_id: str) -> None:
    """Add the results of ``kept_responses`` to the table, split at midnights."""
    results = (responses.select(*RESOURCE, "response_id", F.unix_micros("collected_at").alias("collected_at"), F.explode("MetricDataResults").alias("result"))
               .select(*RESOURCE, "response_id", "collected_at", F.col("result.Label").alias("metric_name"),
                       F.transform("result.Timestamps", F.unix_micros).alias("timestamps"), F.col("result.Values").alias("values")))
    by_day = results.mapInArrow(series.by_day, f"{_RESULT_DDL}, day date")
    by_day.write.mode("append").partitionBy("day").parquet(batch_dir(table_dir, batch_id))


def touched_days(spark: SparkSession, table_dir: str, batch_id: str) -> DataFrame:
    """The resources and days of which a batch has samples."""
    return spark.read.schema(_TABLE_DDL).parquet(batch_dir(table_dir, batch_id)).select(*RESOURCE, "day").distinct()


def touched_series(spark: SparkSession, table_dir: str, batch_id: str, days: list[date], config: AdvisorConfig | None = None) -> DataFrame:
    """``clean_series`` of the resource-days that a batch touched, from the results of all batches.

    ``days`` are those of the batch.  Without a config samples of all times count.
    """
    start, end = _ALL_TIMES if config is None else (micros(config.window_start), micros(config.window_end))
    stored = spark.read.schema(_TABLE_DDL).parquet(table_dir).where(F.col("day").isin(days))
    results = stored.withColumns({"is_new": F.col("batch") == batch_id, "window_start": F.lit(start), "window_end": F.lit(end)}).drop("batch")
    return results.groupBy(*RESOURCE).applyInArrow(lambda key, found: series.roll_up(key, series.on_new_days(found), CONSUMED_METRICS), SERIES_OUT)
