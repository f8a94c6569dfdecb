"""Exports as JSON Lines, with lines that cannot be used, and how export files are found."""

import tempfile

import pytest

from billwise.config import CONSUMED_READ
from billwise.sources import find_export, load_exports
from billwise.sources.json_lines import good_rows, import_json_exports, rejected_lines

GOOD = ('{"account_id":"1","region":"r","TableName":"t\\"\\n","TableStatus":"ACTIVE","exported_at":"2026-11-15T01:00:00.123456Z",'
        '"ProvisionedThroughput":{"ReadCapacityUnits":5,"WriteCapacityUnits":6}}')
# Damaged on purpose.
BAD = [GOOD[:60], "", "null", "[]", '{"account_id":"1","region":"r","TableName":"t"}', '{"account_id":"1","region":"r","TableName":"t","exported_at":7.5}x']


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_good_lines_load_and_bad_ones_are_set_aside(spark):
    found = lines(spark, GOOD, *BAD, GOOD)
    rows = good_rows(found, "table_descriptors").collect()
    assert [(r.TableName, r.ProvisionedThroughput.WriteCapacityUnits, r.exported_at.microsecond) for r in rows] == [('t"\n', 6, 123456)] * 2
    rejected = {r.line: r.reason for r in rejected_lines(found, "table_descriptors").collect()}
    assert set(rejected) == set(BAD)
    assert rejected[BAD[4]] == "exported_at is missing" and rejected[BAD[0]].startswith("no complete JSON object")


def test_import_writes_tables_and_counts(spark):
    out = tempfile.mkdtemp()
    series = '{"account_id":"%s","region":"r","Namespace":"AWS/DynamoDB","MetricName":"' + CONSUMED_READ + '","Dimensions":[]}'
    counts = import_json_exports(spark, {"table_descriptors": lines(spark, GOOD, *BAD),
                                         "metric_listing": lines(spark, series % 1, series % 2, series % 2)}, out)
    assert sorted(map(tuple, counts.collect())) == [("metric_listing", 3, 3, 0, 2), ("table_descriptors", 7, 1, 6, 1)]
    assert spark.read.parquet(f"{out}/rejected").count() == 6


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_exports_are_found_by_suffix(spark, scheme):
    folder = tempfile.mkdtemp()
    for name in ("table_descriptors", "scaling_targets", "scaling_policies", "metric_listing"):
        lines(spark, GOOD, BAD[0]).write.text(f"{folder}/{name}.jsonl")
    with pytest.raises(FileNotFoundError):
        load_exports(spark, scheme + folder)
    lines(spark, BAD[0]).write.text(f"{folder}/metric_responses.json")
    assert find_export(spark, scheme + folder, "metric_responses") == (f"{scheme}{folder}/metric_responses.json", "json")
    exports = load_exports(spark, scheme + folder)
    assert exports.table_descriptors.count() == 1 and exports.metric_responses.count() == 0
