"""Capacity and cost advisor for key-value database fleets, built on Spark DataFrames.

From exported table descriptions, autoscaling settings and capacity metrics, it estimates the
capacity target-tracking autoscaling would provision, prices every hour under provisioned and
on-demand billing, and recommends a billing mode per table, index and direction.
"""

from billwise.config import AdvisorConfig, InvalidConfig

__all__ = ["AdvisorConfig", "InvalidConfig"]
