"""Resource keys and metric-name mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.config import CONSUMED_METRICS, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_READ, PROVISIONED_WRITE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resource_name(dimensions: Column | str) -> Column:
    """``T`` or ``T:I`` from a metric's dimension list.

    The ``TableName`` dimension gives the table wherever it stands in the list; the first other
    dimension, if any, is appended after a colon.  NULL when there is no ``TableName`` dimension.
    """
    dims = _col(dimensions)
    table = F.get(F.filter(dims, lambda d: d["Name"] == F.lit("TableName")), 0)["Value"]
    other = F.get(F.filter(dims, lambda d: d["Name"] != F.lit("TableName")), 0)["Value"]
    return F.when(table.isNotNull(), F.concat_ws(":", table, other))


def base_table_name(name: Column | str) -> Column:
    """Text before the first ``:`` of a resource key."""
    return F.substring_index(_col(name), ":", 1)


def is_consumed(metric: Column | str) -> Column:
    return _col(metric).isin(*CONSUMED_METRICS)


def direction_of(metric: Column | str) -> Column:
    """'read' or 'write' for any of the four capacity metric names."""
    m = _col(metric)
    return (F.when(m.isin(CONSUMED_READ, PROVISIONED_READ), F.lit("read"))
            .when(m.isin(CONSUMED_WRITE, PROVISIONED_WRITE), F.lit("write")))


def consumed_to_provisioned(metric: Column | str) -> Column:
    """The provisioned metric name of a consumed metric's direction; other names pass through."""
    m = _col(metric)
    return (F.when(m == CONSUMED_READ, F.lit(PROVISIONED_READ))
            .when(m == CONSUMED_WRITE, F.lit(PROVISIONED_WRITE))
            .otherwise(m))
