"""Tables that were renamed: one vanished, and a new one carries on its traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig
from billwise.functions import is_consumed, timestamp_lit
from billwise.functions.timebuckets import DAY_US, HOUR_US
from billwise.operators.samples import RESOURCE
from billwise.session import shared_dir

ACCOUNT = ["account_id", "region"]


def _candidates(metrics: DataFrame, config: AdvisorConfig, most_days: int, least_likeness: float) -> DataFrame:
    """Pairs that can match, found by equal buckets of time and of the rate's magnitude."""
    seen = metrics.where(~F.col("name").contains(":")).groupBy(*RESOURCE).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.sum(F.when(is_consumed("metric_name"), F.col("unit"))).alias("units"))
    hours = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / HOUR_US + 1
    tables = seen.withColumn("rate", F.col("units") / hours).where("rate > 0")

    def buckets(moment: str):
        return F.floor(F.unix_micros(moment) / (most_days * DAY_US)), F.floor(F.log("rate") / -F.log(F.lit(least_likeness)))

    def around(bucket):
        return F.explode(F.array(bucket - 1, bucket, bucket + 1))

    when, size = buckets("last_seen")
    old = (tables.where(F.col("last_seen") < timestamp_lit(config.window_end - timedelta(days=1)))
           .select(*ACCOUNT, F.col("name").alias("old_name"), F.col("first_seen").alias("old_first_seen"), F.col("last_seen").alias("old_last_seen"),
                   F.col("rate").alias("old_rate"), around(when).alias("when"), size.alias("size")).withColumn("size", around(F.col("size"))))
    when, size = buckets("first_seen")
    new = (tables.where(F.col("first_seen") > timestamp_lit(config.window_start + timedelta(days=1)))
           .select(*ACCOUNT, F.col("name").alias("new_name"), F.col("first_seen").alias("new_first_seen"), F.col("last_seen").alias("new_last_seen"),
                   "rate", when.alias("when"), size.alias("size")))
    apart = F.abs(F.unix_micros("new_first_seen") - F.unix_micros("old_last_seen"))
    pairs = old.join(new, [*ACCOUNT, "when", "size"]).select(
        *ACCOUNT, "old_name", "new_name", "old_last_seen", "new_first_seen", "old_first_seen", "new_last_seen",
        (F.least("rate", "old_rate") / F.greatest("rate", "old_rate")).alias("likeness"), apart.alias("apart"))
    return pairs.where((F.col("new_first_seen") > F.col("old_first_seen")) & (F.col("new_last_seen") > F.col("old_last_seen"))
                       & (F.col("apart") <= most_days * DAY_US) & (F.col("likeness") >= least_likeness)).drop("old_first_seen", "new_last_seen")


def renamed_resources(metrics: DataFrame, config: AdvisorConfig, most_days: int = 3, least_likeness: float = 0.5) -> DataFrame:
    """Matches vanished tables to new ones of the same account and region, the most alike first.

    Likeness is the lower mean rate over the higher.  A table is taken at most once as old and once as
    new; ties go to the shorter time between the two, then to the names in their order.

    Taking the best pair again and again gives the same matches as taking, in each round, every pair that is
    the best of both its tables.  So all accounts are matched at once, in a few rounds.
    """
    shared_dir(metrics.sparkSession)
    left = _candidates(metrics, config, most_days, least_likeness).checkpoint()
    order = F.struct((-F.col("likeness")).alias("unlike"), "apart", "old_name", "new_name")
    matched = left.limit(0)
    while not left.isEmpty():
        best = [left.groupBy(*ACCOUNT, side).agg(F.min(order).alias("best")).select(*ACCOUNT, "best.old_name", "best.new_name")
                for side in ("old_name", "new_name")]
        taken = left.join(best[0].intersect(best[1]), [*ACCOUNT, "old_name", "new_name"]).select(left.columns).checkpoint()
        matched = matched.unionByName(taken)
        left = (left.join(taken, [*ACCOUNT, "old_name"], "left_anti").join(taken, [*ACCOUNT, "new_name"], "left_anti")
                .select(left.columns).checkpoint())
    return matched.select(*ACCOUNT, "old_name", "new_name", "old_last_seen", "new_first_seen", "likeness")
