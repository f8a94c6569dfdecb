"""Rate-card lookups as column expressions (constant-folded by the optimizer)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_READ, PROVISIONED_READ


def _is_read(metric: Column | str) -> Column:
    m = F.col(metric) if isinstance(metric, str) else metric
    return m.isin(CONSUMED_READ, PROVISIONED_READ)


def hour_price(metric: Column | str, config: AdvisorConfig) -> Column:
    """Provisioned price per capacity-unit-hour for the metric's direction."""
    return F.when(_is_read(metric), F.lit(config.read_unit_hour_price)).otherwise(
        F.lit(config.write_unit_hour_price))


def request_price(metric: Column | str, config: AdvisorConfig) -> Column:
    """On-demand price per consumed unit for the metric's direction."""
    return F.when(_is_read(metric), F.lit(config.read_request_price)).otherwise(
        F.lit(config.write_request_price))
