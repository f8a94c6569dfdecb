"""Column expressions shared by the operators: time bucketing, resource keys, prices and digests."""
from billwise.functions.keys import (
    base_table_name,
    consumed_to_provisioned,
    direction_of,
    is_consumed,
    resource_name,
)
from billwise.functions.prices import hour_price, request_price
from billwise.functions.timebuckets import floor_to_day, floor_to_hour, floor_to_minute, on_day, timestamp_lit, utc_day

__all__ = [
    "base_table_name", "consumed_to_provisioned", "direction_of", "is_consumed", "resource_name",
     "hour_price", "request_price",
    "floor_to_day", "floor_to_hour", "floor_to_minute", "on_day", "timestamp_lit", "utc_day",
]
