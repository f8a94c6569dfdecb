"""Run parameters of the advisor: look-back window, simulated autoscaling settings and prices."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

UTC = timezone.utc

# Capacity metric names as the metrics service labels them.
CONSUMED_READ = "ConsumedReadCapacityUnits"
CONSUMED_WRITE = "ConsumedWriteCapacityUnits"
PROVISIONED_READ = "ProvisionedReadCapacityUnits"
PROVISIONED_WRITE = "ProvisionedWriteCapacityUnits"
CONSUMED_METRICS = (CONSUMED_READ, CONSUMED_WRITE)
PROVISIONED_METRICS = (PROVISIONED_READ, PROVISIONED_WRITE)
CAPACITY_METRICS = CONSUMED_METRICS + PROVISIONED_METRICS

# Namespace of the key-value database's metrics.
DYNAMODB_NAMESPACE = "AWS/DynamoDB"

MAX_LOOKBACK_DAYS = 14


class InvalidConfig(ValueError):
    """Raised before any work when a run parameter is out of range."""


@dataclass(frozen=True)
class AdvisorConfig:
    """Parameters of one advisor run.

    The window is ``[window_end - lookback_days, window_end)``; ``window_end`` must be a UTC
    midnight.  Utilizations are target-tracking percentages in (0, 100]; minimum capacities are
    the floors of the simulated autoscaling.  Prices are per capacity-unit-hour (provisioned) and
    per request unit (on-demand).
    """

    window_end: datetime = datetime(2026, 11, 15, tzinfo=UTC)
    lookback_days: int = MAX_LOOKBACK_DAYS
    read_utilization: float = 70.0
    write_utilization: float = 70.0
    read_min_capacity: int = 1
    write_min_capacity: int = 1
    table_name: str | None = None
    read_unit_hour_price: float = 1.3e-4
    write_unit_hour_price: float = 6.5e-4
    read_request_price: float = 2.5e-7
    write_request_price: float = 1.25e-6
    modify_threshold: float = 0.15

    def __post_init__(self) -> None:
        end = self.window_end
        if end.tzinfo is None:
            object.__setattr__(self, "window_end", end.replace(tzinfo=UTC))
            end = self.window_end
        end = end.astimezone(UTC)
        object.__setattr__(self, "window_end", end)
        if (end.hour, end.minute, end.second, end.microsecond) != (0, 0, 0, 0):
            raise InvalidConfig(f"window_end must be a UTC midnight, got {end.isoformat()}")
        if not isinstance(self.lookback_days, int) or not 1 <= self.lookback_days <= MAX_LOOKBACK_DAYS:
            raise InvalidConfig(f"lookback_days must be 1 to {MAX_LOOKBACK_DAYS}, got {self.lookback_days}")
        for name in ("read_utilization", "write_utilization"):
            value = getattr(self, name)
            if not 0 < value <= 100:
                raise InvalidConfig(f"{name} must be in (0, 100], got {value}")
        for name in ("read_min_capacity", "write_min_capacity"):
            if getattr(self, name) < 0:
                raise InvalidConfig(f"{name} must be at least 0, got {getattr(self, name)}")
        for name in ("read_unit_hour_price", "write_unit_hour_price", "read_request_price",
                     "write_request_price", "modify_threshold"):
            if getattr(self, name) < 0:
                raise InvalidConfig(f"{name} must not be negative")

    @classmethod
    def ending_today(cls, **kwargs) -> "AdvisorConfig":
        """A run whose window ends at today's UTC midnight, as a scheduled run would use."""
        now = datetime.now(UTC)
        return cls(window_end=now.replace(hour=0, minute=0, second=0, microsecond=0), **kwargs)

    @property
    def window_start(self) -> datetime:
        return self.window_end - timedelta(days=self.lookback_days)

    def with_settings(self, utilization: float, min_capacity: int) -> "AdvisorConfig":
        """The same run with one utilization and one minimum for both directions."""
        fields = dict(self.__dict__)
        fields.update(read_utilization=float(utilization), write_utilization=float(utilization),
                      read_min_capacity=int(min_capacity), write_min_capacity=int(min_capacity))
        return AdvisorConfig(**fields)


def micros(ts: datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    delta = ts.astimezone(UTC) - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


@dataclass(frozen=True)
class Price:
    """What a unit of one metric costs from ``valid_from`` on (UTC if it has no time zone): a consumed
    unit, or a provisioned unit for an hour."""

    metric_name: str
    valid_from: datetime
    price: float

    def __post_init__(self) -> None:
        if self.valid_from.tzinfo is None:
            object.__setattr__(self, "valid_from", self.valid_from.replace(tzinfo=UTC))


def price_list(config: AdvisorConfig, valid_from: datetime) -> list[Price]:
    """The prices of a run as a list that holds from ``valid_from`` on."""
    prices = (config.read_request_price, config.write_request_price, config.read_unit_hour_price, config.write_unit_hour_price)
    return [Price(metric, valid_from, price) for metric, price in zip(CAPACITY_METRICS, prices)]


def check_prices(prices: Sequence[Price], config: AdvisorConfig) -> None:
    """Every capacity metric needs exactly one price at any time from the window's start on."""
    twice = [key for key, n in Counter((p.metric_name, p.valid_from) for p in prices).items() if n > 1]
    if twice:
        raise InvalidConfig(f"more than one price of {twice[0][0]} from {twice[0][1].isoformat()}")
    for metric in CAPACITY_METRICS:
        if not any(p.metric_name == metric and p.valid_from <= config.window_start for p in prices):
            raise InvalidConfig(f"{metric} has no price at {config.window_start.isoformat()}")
    for p in prices:
        if not 0 <= p.price < float("inf"):
            raise InvalidConfig(f"the price of {p.metric_name} from {p.valid_from.isoformat()} is {p.price}")
