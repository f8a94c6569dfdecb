"""Persistent sample table, streams, incremental advice and report files on a small fleet."""

import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pytest

from billwise.config import AdvisorConfig, InvalidConfig
from billwise.sources import load_exports


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def fleet(spark, data_dir):
    return load_exports(spark, os.path.join(data_dir, "sf0.001"))


def _move_day(folder, i, target):
    """Publish day ``i``'s file into the watched folder, as an exporter would."""
    staging = os.path.join(folder, f"staging-{i}")
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(target, exist_ok=True)
    os.link(os.path.join(staging, part), os.path.join(target, f"day-{i:03d}.parquet"))


@pytest.mark.parametrize("kwargs", [dict(read_utilization=0), dict(write_utilization=101), dict(lookback_days=15),
                                    dict(lookback_days=0), dict(read_min_capacity=-1)])
def test_invalid_parameters_fail_before_running(kwargs):
    with pytest.raises(InvalidConfig):
        AdvisorConfig(**kwargs)
