"""Builders of small input frames for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from billwise.schemas import METRICS_DDL

UTC = timezone.utc
START = datetime(2026, 11, 2, 1, 0, tzinfo=UTC)


def metric_rows(name: str, metric: str, units, start: datetime = START, account: str = "111111111111",
                region: str = "us-east-1", step: timedelta = timedelta(minutes=1)):
    return [(account, region, metric, start + i * step, name, float(u)) for i, u in enumerate(units)]


def metrics_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, METRICS_DDL)


def piecewise(spec: dict[int, float], n: int) -> list[float]:
    """Expand ``{step: value}`` (value from that step on) to ``n`` values."""
    out, current = [], None
    for i in range(n):
        current = spec.get(i, current)
        out.append(current)
    return out


ACCOUNT = "111111111111"
REGION = "us-east-1"
EXPORTED = datetime(2026, 11, 15, 1, 0, tzinfo=UTC)


def descriptor(table, mode="PROVISIONED", indexes=(), exported=EXPORTED, error=None, summary=True,
               account=ACCOUNT, region=REGION, read_units=5, write_units=5):
    billing = (mode, None) if summary else None
    gsis = [(i, "ACTIVE", (read_units, write_units)) for i in indexes] or None
    if error:
        return (account, region, table, None, None, None, None, None, error, exported)
    return (account, region, table, "ACTIVE", datetime(2025, 1, 1, tzinfo=UTC), billing,
            (read_units, write_units), gsis, None, exported)


def target(resource_id, dimension, lo=1, hi=100, account=ACCOUNT, region=REGION):
    return (account, region, "dynamodb", resource_id, dimension, lo, hi, datetime(2025, 1, 1, tzinfo=UTC))


def policy(resource_id, dimension, values, account=ACCOUNT, region=REGION):
    """A policy row whose policies have the given target values (None: step scaling)."""
    policies = [(f"p{i}", "TargetTrackingScaling" if v is not None else "StepScaling",
                 (v, 60, 60, False) if v is not None else None) for i, v in enumerate(values)]
    return (account, region, resource_id, dimension, policies)


def frames_of(spark, descriptors=(), targets=(), policies=()):
    from billwise.schemas import SCALING_POLICIES, SCALING_TARGETS, TABLE_DESCRIPTORS

    return (spark.createDataFrame(list(descriptors), TABLE_DESCRIPTORS),
            spark.createDataFrame(list(targets), SCALING_TARGETS),
            spark.createDataFrame(list(policies), SCALING_POLICIES))


def response(response_id, dims, results, collected=datetime(2026, 11, 3, 2, 0, tzinfo=UTC),
             account=ACCOUNT, region=REGION):
    """``dims`` as [(name, value)], ``results`` as [(label, timestamps, values, status)]."""
    return (response_id, account, region, [tuple(d) for d in dims],
            [(label.lower(), label, list(ts), list(vals), status) for label, ts, vals, status in results],
            collected)


def listing_row(metric, dims, namespace="AWS/DynamoDB", account=ACCOUNT, region=REGION):
    return (account, region, namespace, metric, [tuple(d) for d in dims])


def responses_frame(spark, rows):
    from billwise.schemas import METRIC_RESPONSES

    return spark.createDataFrame(list(rows), METRIC_RESPONSES)


def listing_frame(spark, rows):
    from billwise.schemas import METRIC_LISTING

    return spark.createDataFrame(list(rows), METRIC_LISTING)
