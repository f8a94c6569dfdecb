"""Plans over time: billing mode by day, minimum capacity by time of day, and lasting changes of traffic.

Each table or series is first summed to days or hours, so that it fits one short array whatever its
traffic; the optimal cut is then searched for batches of such arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, micros
from billwise.functions import utc_day
from billwise.functions.timebuckets import HOUR_US
from billwise.operators import searches
from billwise.operators.samples import SERIES, consumed_rows

# Workers need not have this package installed: the searches travel with the function.
cloudpickle.register_pickle_by_value(searches)

TABLE = ["account_id", "region", "base_table_name"]
MODES = ("Ondemand", "Provisioned")
DAY_HOURS = 24


def _each(search: Callable[[list], list], result: pa.DataType, ddl: str, column: str) -> Column:
    """``search`` applied to the array that each row has in ``column``."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield pa.array([search(x) for x in arrays.to_pylist()], result)

    return F.arrow_udf(run, ddl)(column)


def mode_schedule(hourly: DataFrame, most_switches: int = 2) -> DataFrame:
    """The cheapest billing mode of each table on each day, if it may switch only so often.

    ``hourly`` is ``hourly_costs``.  Indexes and both directions count together, as the mode is set for
    the whole table.  Days without rows are skipped; switching is free.
    """
    days = hourly.groupBy(*TABLE, utc_day("timestamp").alias("day")).agg(
        F.sum("ondemand_cost").alias("ondemand_cost"), F.sum("est_provisioned_cost").alias("provisioned_cost"))
    tables = days.groupBy(*TABLE).agg(F.sort_array(F.collect_list(F.struct("day", "provisioned_cost", "ondemand_cost"))).alias("days"))
    names, cheapest = MODES, searches.cheapest_modes

    def search(costs: list) -> list:
        return [names[m] for m in cheapest([(c["ondemand_cost"], c["provisioned_cost"]) for c in costs], most_switches)]

    modes = _each(search, pa.list_(pa.string()), "array<string>", "days")
    return (tables.withColumn("modes", modes).select(*TABLE, F.posexplode("days").alias("at", "d"), "modes")
            .select(*TABLE, "d.*", F.get("modes", F.col("at")).alias("mode")))


def scheduled_minimums(metrics: DataFrame, most_steps: int = 4, utilization: float = 70.0, lowest: int = 1) -> DataFrame:
    """Minimum capacity by time of day, in at most ``most_steps`` steps of whole hours.

    A step covers the highest demand that any day of the window had in each of its hours, at the given
    utilization.  The steps are those with the smallest sum over the day.
    """
    hour = F.floor(F.unix_micros("timestamp") / HOUR_US)
    hours = consumed_rows(metrics).groupBy(*SERIES, hour.alias("hour")).agg(F.sum("unit").alias("units"))
    peaks = hours.groupBy(*SERIES, F.pmod("hour", F.lit(DAY_HOURS)).alias("hour")).agg(F.max("units").alias("units"))
    days = peaks.groupBy(*SERIES).agg(F.collect_list(F.struct("hour", "units")).alias("hours"))
    a_unit, cheapest = 36 * utilization, searches.cheapest_steps

    def search(hours: list) -> list:
        needs = [lowest] * DAY_HOURS
        for h in hours:
            needs[h["hour"]] = max(lowest, int(np.ceil(h["units"] / a_unit)))
        return [dict(zip(("start_hour", "end_hour", "min_capacity"), step)) for step in cheapest(needs, most_steps)]

    step = pa.struct([("start_hour", pa.int32()), ("end_hour", pa.int32()), ("min_capacity", pa.int64())])
    found = _each(search, pa.list_(step), "array<struct<start_hour:int,end_hour:int,min_capacity:bigint>>", "hours")
    return days.select(*SERIES, found.alias("steps")).select(*SERIES, F.inline("steps"))


def traffic_change_points(metrics: DataFrame, config: AdvisorConfig) -> DataFrame:
    """When the traffic of a series moved to a new level that lasted a day or more, and both levels.

    Levels are mean units an hour.  The daily profile is taken out first, and the noise of a series
    sets how clear its shifts must be, so that its scale does not matter.
    """
    first, n = micros(config.window_start), DAY_HOURS * config.lookback_days
    hour = F.floor((F.unix_micros("timestamp") - first) / HOUR_US)
    hours = consumed_rows(metrics).groupBy(*SERIES, hour.alias("hour")).agg(F.sum("unit").alias("units"))
    series = hours.groupBy(*SERIES).agg(F.collect_list(F.struct("hour", "units")).alias("hours"))
    shifts = searches.level_shifts

    def search(hours: list) -> list:
        units = np.zeros(n)
        units[[h["hour"] for h in hours]] = [h["units"] for h in hours]
        return [dict(zip(("at", "level_before", "level_after"), shift)) for shift in shifts(units)]

    shift = pa.struct([("at", pa.int64()), ("level_before", pa.float64()), ("level_after", pa.float64())])
    found = _each(search, pa.list_(shift), "array<struct<at:bigint,level_before:double,level_after:double>>", "hours")
    return (series.select(*SERIES, found.alias("shifts")).select(*SERIES, F.inline("shifts"))
            .select(*SERIES, F.timestamp_micros(F.col("at") * HOUR_US + first).alias("changed_at"), "level_before", "level_after"))
