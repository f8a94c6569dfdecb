"""Each operator against an independent DuckDB statement of what it returns, over a whole fleet."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from billwise import jobs
from billwise.operators import reference_sql as ref

CASES = {
    "flatten_metric_samples": ref.FLATTEN_METRIC_SAMPLES,
    "metric_series_listing": ref.METRIC_SERIES_LISTING,
    "select_series": ref.SELECT_SERIES,
    "lookback_samples": ref.LOOKBACK_SAMPLES,
    "period_rollup": ref.PERIOD_ROLLUP,
    "prepare_metrics": ref.PREPARE_METRICS,
    "consumed_rates": ref.CONSUMED_RATES,
    "trailing_2_demand": ref.TRAILING_2_DEMAND,
    "trailing_15_peak": ref.TRAILING_15_PEAK,
    "hourly_provisioned": ref.HOURLY_PROVISIONED,
    "hourly_ondemand_cost": ref.HOURLY_ONDEMAND_COST,
    "hourly_provisioned_cost": ref.HOURLY_PROVISIONED_COST,
    "read_write_mix": ref.READ_WRITE_MIX,
    "account_consumption_daily": ref.ACCOUNT_CONSUMPTION_DAILY,
    "sample_coverage": ref.SAMPLE_COVERAGE,
    "peak_to_average": ref.PEAK_TO_AVERAGE,
    "collection_health": ref.COLLECTION_HEALTH,
    "overlapping_samples": ref.OVERLAPPING_SAMPLES,
    "latest_table_descriptors": ref.LATEST_TABLE_DESCRIPTORS,
    "expand_resources": ref.EXPAND_RESOURCES,
    "scaling_settings": ref.SCALING_SETTINGS,
    "build_catalog": ref.BUILD_CATALOG,
    "quarantine_bad_responses": ref.QUARANTINE_BAD_RESPONSES,
}

TABLES = ["table_descriptors", "scaling_targets", "scaling_policies", "metric_listing", "metric_responses"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fleet(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} fleet under the test data folder")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_reference_sql(spark, fleet, name):
    folder, con = fleet
    df = getattr(jobs, name)(spark, folder)
    expected = con.execute(CASES[name]).fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected)
    assert _bag(actual) == _bag(expected)
