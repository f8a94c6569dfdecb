"""Metric ingest cases: resource names, series selection, flattening, de-duplication, rollups."""

from datetime import datetime, timedelta

import math

from pyspark.sql import functions as F

from billwise.config import AdvisorConfig, CONSUMED_READ, CONSUMED_WRITE, PROVISIONED_READ, PROVISIONED_WRITE
from billwise.operators import samples
from frames import UTC, listing_frame, listing_row, response, responses_frame

T0 = datetime(2026, 11, 3, 5, 0, tzinfo=UTC)


def ts(*minutes):
    return [T0 + timedelta(minutes=m) for m in minutes]


def test_resource_names_put_the_table_first(spark):
    rows = [response(1, [("TableName", "a")], [(CONSUMED_READ, ts(0), [1.0], "Complete")]),
            response(2, [("TableName", "a"), ("GlobalSecondaryIndexName", "i")],
                     [(CONSUMED_READ, ts(0), [1.0], "Complete")]),
            response(3, [("GlobalSecondaryIndexName", "j"), ("TableName", "a")],
                     [(CONSUMED_READ, ts(0), [1.0], "Complete")]),
            response(4, [("GlobalSecondaryIndexName", "j")], [(CONSUMED_READ, ts(0), [1.0], "Complete")])]
    names = {r.response_id: r.name for r in samples.flatten_samples(responses_frame(spark, rows)).collect()}
    assert names == {1: "a", 2: "a:i", 3: "a:j"}


def test_flatten_pairs_by_position_and_drops_bad_values(spark):
    rows = [response(1, [("TableName", "a")],
                     [(CONSUMED_READ, ts(0, 1, 2), [1.0, 2.0], "Complete"),
                      (CONSUMED_WRITE, ts(0, 1, 2), [1.0, None, float("nan")], "Complete")]),
            response(1, [("TableName", "a")], [(CONSUMED_READ, ts(0), [1.0], "Complete")])]
    flat = samples.flatten_samples(responses_frame(spark, rows))
    got = sorted((r.metric_name, r.timestamp, r.unit) for r in flat.collect())
    naive = [t.replace(tzinfo=None) for t in ts(0, 1)]
    assert got == sorted([(CONSUMED_READ, naive[0], 1.0), (CONSUMED_READ, naive[1], 2.0),
                          (CONSUMED_WRITE, naive[0], 1.0), (CONSUMED_READ, naive[0], 1.0)])


def test_anchors_admit_families(spark):
    listing = listing_frame(spark, [
        listing_row(CONSUMED_READ, [("TableName", "a")]),
        listing_row(PROVISIONED_WRITE, [("TableName", "a")]),
        listing_row(CONSUMED_WRITE, [("TableName", "b")]),
        listing_row(CONSUMED_READ, [("TableName", "c")], namespace="AWS/Lambda"),
        listing_row(CONSUMED_READ, [("TableName", "d"), ("Operation", "GetItem")]),
        listing_row(CONSUMED_READ, [("TableName", "d"), ("Operation", "GetItem")]),
    ])
    got = sorted((r.name, r.metric_name) for r in samples.select_series(listing).collect())
    assert got == sorted([("a", CONSUMED_READ), ("a", CONSUMED_WRITE), ("a", PROVISIONED_READ),
                          ("a", PROVISIONED_WRITE), ("d:GetItem", CONSUMED_READ), ("d:GetItem", CONSUMED_WRITE)])
    assert samples.select_series(listing, "a").select("name").distinct().collect()[0].name == "a"


def test_latest_collection_wins_and_rollup(spark):
    later = datetime(2026, 11, 4, 2, 0, tzinfo=UTC)
    rows = [response(1, [("TableName", "a")], [(CONSUMED_READ, ts(0, 1), [1.0, 2.0], "PartialData"),
                                               (CONSUMED_WRITE, ts(0), [4.0], "Complete")]),
            response(2, [("TableName", "a")], [(CONSUMED_READ, ts(1, 2), [5.0, 6.0], "Complete")], collected=later),
            response(3, [("TableName", "a")], [(PROVISIONED_READ, ts(0, 30), [10.0, 20.0], "Complete")]),
            response(4, [("TableName", "a")], [(CONSUMED_READ, [T0 + timedelta(seconds=30)], [0.5], "Complete")])]
    listing = listing_frame(spark, [listing_row(CONSUMED_READ, [("TableName", "a")]),
                                    listing_row(PROVISIONED_WRITE, [("TableName", "a")])])
    config = AdvisorConfig()
    metrics = samples.prepare_metrics(responses_frame(spark, rows), listing, config)
    got = {(r.metric_name, r.timestamp.minute): r.unit for r in metrics.collect()}
    assert got == {(CONSUMED_READ, 0): 1.5, (CONSUMED_READ, 1): 5.0, (CONSUMED_READ, 2): 6.0,
                   (CONSUMED_WRITE, 0): 4.0, (PROVISIONED_READ, 0): 15.0}


def test_empty_input_gives_empty_frames(spark):
    rows = [response(1, [("TableName", "a")], [(CONSUMED_READ, [], [], "Complete")])]
    listing = listing_frame(spark, [listing_row(CONSUMED_READ, [("TableName", "a")])])
    metrics = samples.prepare_metrics(responses_frame(spark, rows), listing, AdvisorConfig())
    assert metrics.count() == 0
    assert metrics.columns == ["account_id", "region", "metric_name", "timestamp", "name", "unit"]
