"""Reference SQL (DuckDB dialect) stating what some queries return, over the five exports
registered as views under their own names.  The tests run each statement and compare it with the
DataFrame operator; the statements are written independently of the operators' code.

All time bucketing is epoch arithmetic, so the statements do not depend on the database's time
zone.  The window is the default one: 14 days ending 2026-11-15 00:00 UTC.
"""

from __future__ import annotations

WINDOW_START = "TIMESTAMPTZ '2026-11-01 00:00:00+00'"
WINDOW_END = "TIMESTAMPTZ '2026-11-15 00:00:00+00'"

# One row per flattened sample (see flatten_metric_samples).
_FLAT = """
flat_results AS (
  SELECT response_id, account_id, region, collected_at,
         list_filter(Dimensions, lambda d: d.Name = 'TableName')[1].Value AS tbl,
         list_filter(Dimensions, lambda d: d.Name <> 'TableName')[1].Value AS other,
         unnest(MetricDataResults) AS res
  FROM metric_responses),
flat_positions AS (
  SELECT response_id, account_id, region, collected_at, tbl, other, res,
         unnest(range(least(len(res.Timestamps), len(res.Values)))) AS k
  FROM flat_results WHERE tbl IS NOT NULL),
flat AS (
  SELECT response_id, account_id, region,
         CASE WHEN other IS NULL THEN tbl ELSE tbl || ':' || other END AS name,
         res.Label AS metric_name, res.Timestamps[k + 1] AS timestamp, res.Values[k + 1] AS unit,
         collected_at
  FROM flat_positions
  WHERE res.Values[k + 1] IS NOT NULL AND NOT isnan(res.Values[k + 1]))"""

_LISTING = """
listed AS (
  SELECT DISTINCT account_id, region, CASE WHEN other IS NULL THEN tbl ELSE tbl || ':' || other END AS name,
         MetricName AS metric_name
  FROM (SELECT account_id, region, MetricName,
               list_filter(Dimensions, lambda d: d.Name = 'TableName')[1].Value AS tbl,
               list_filter(Dimensions, lambda d: d.Name <> 'TableName')[1].Value AS other
        FROM metric_listing WHERE Namespace = 'AWS/DynamoDB')
  WHERE tbl IS NOT NULL)"""

_SELECTED = _LISTING + """,
selected AS (
  SELECT DISTINCT account_id, region, name, 'ProvisionedReadCapacityUnits' AS metric_name
  FROM listed WHERE metric_name = 'ProvisionedWriteCapacityUnits'
  UNION SELECT DISTINCT account_id, region, name, 'ProvisionedWriteCapacityUnits'
  FROM listed WHERE metric_name = 'ProvisionedWriteCapacityUnits'
  UNION SELECT DISTINCT account_id, region, name, 'ConsumedReadCapacityUnits'
  FROM listed WHERE metric_name = 'ConsumedReadCapacityUnits'
  UNION SELECT DISTINCT account_id, region, name, 'ConsumedWriteCapacityUnits'
  FROM listed WHERE metric_name = 'ConsumedReadCapacityUnits')"""

_PREPARED = _FLAT + "," + _SELECTED + f""",
windowed AS (
  SELECT f.* FROM flat f JOIN selected s USING (account_id, region, name, metric_name)
  WHERE f.timestamp >= {WINDOW_START} AND f.timestamp < {WINDOW_END}),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, region, name, metric_name, timestamp
                                 ORDER BY collected_at DESC, response_id DESC, unit DESC) AS rn
    FROM windowed) WHERE rn = 1),
prepared AS (
  SELECT account_id, region, metric_name, period AS timestamp, name,
         CASE WHEN metric_name LIKE 'Consumed%' THEN sum(unit) ELSE avg(unit) END AS unit
  FROM (SELECT *, to_timestamp(CASE WHEN metric_name LIKE 'Consumed%'
                                    THEN epoch_us(timestamp) // 60000000 * 60
                                    ELSE epoch_us(timestamp) // 3600000000 * 3600 END) AS period
        FROM newest)
  GROUP BY account_id, region, metric_name, period, name)"""

_HOUR = "to_timestamp(epoch_us(timestamp) // 3600000000 * 3600)"
_DAY = "(DATE '1970-01-01' + CAST(epoch_us(timestamp) // 86400000000 AS INTEGER))"

FLATTEN_METRIC_SAMPLES = "WITH " + _FLAT + """
SELECT response_id, account_id, region, name, metric_name, timestamp, unit, collected_at FROM flat"""

METRIC_SERIES_LISTING = "WITH " + _LISTING + """
SELECT account_id, region, name, metric_name FROM listed"""

SELECT_SERIES = "WITH " + _SELECTED + """
SELECT account_id, region, name, metric_name FROM selected"""

LOOKBACK_SAMPLES = "WITH " + _FLAT + f"""
SELECT response_id, account_id, region, name, metric_name, timestamp, unit, collected_at FROM flat
WHERE timestamp >= {WINDOW_START} AND timestamp < {WINDOW_END}"""

PERIOD_ROLLUP = "WITH " + _FLAT + """,
capacity AS (
  SELECT * FROM flat WHERE metric_name IN ('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits',
                                           'ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, region, name, metric_name, timestamp
                                 ORDER BY collected_at DESC, response_id DESC, unit DESC) AS rn
    FROM capacity) WHERE rn = 1)
SELECT account_id, region, name, metric_name, period AS timestamp,
       CASE WHEN metric_name LIKE 'Consumed%' THEN sum(unit) ELSE avg(unit) END AS unit,
       count(*) AS samples
FROM (SELECT *, to_timestamp(CASE WHEN metric_name LIKE 'Consumed%'
                                  THEN epoch_us(timestamp) // 60000000 * 60
                                  ELSE epoch_us(timestamp) // 3600000000 * 3600 END) AS period
      FROM newest)
GROUP BY account_id, region, name, metric_name, period"""

PREPARE_METRICS = "WITH " + _PREPARED + """
SELECT account_id, region, metric_name, timestamp, name, unit FROM prepared"""

CONSUMED_RATES = "WITH " + _PREPARED + """
SELECT account_id, region, name, metric_name, timestamp,
       row_number() OVER (PARTITION BY account_id, region, name, metric_name ORDER BY timestamp) - 1 AS step,
       unit, unit / 60.0 AS unitps
FROM prepared WHERE metric_name LIKE 'Consumed%'"""

TRAILING_2_DEMAND = "WITH " + _PREPARED + """,
rates AS (
  SELECT account_id, region, name, metric_name, timestamp, unit / 60.0 AS unitps FROM prepared
  WHERE metric_name LIKE 'Consumed%')
SELECT account_id, region, name, metric_name,
       row_number() OVER w - 1 AS step, unitps,
       min(unitps) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS min2,
       max(unitps) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS max2
FROM rates WINDOW w AS (PARTITION BY account_id, region, name, metric_name ORDER BY timestamp)"""

TRAILING_15_PEAK = "WITH " + _PREPARED + """,
rates AS (
  SELECT account_id, region, name, metric_name, timestamp, unit / 60.0 AS unitps FROM prepared
  WHERE metric_name LIKE 'Consumed%')
SELECT account_id, region, name, metric_name,
       row_number() OVER w - 1 AS step, unitps,
       max(unitps) OVER (w ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS max15
FROM rates WINDOW w AS (PARTITION BY account_id, region, name, metric_name ORDER BY timestamp)"""

HOURLY_PROVISIONED = "WITH " + _PREPARED + f"""
SELECT account_id, region, name, metric_name, {_HOUR} AS timestamp, avg(unit) AS provisioned_unit
FROM prepared WHERE metric_name LIKE 'Provisioned%'
GROUP BY ALL"""

HOURLY_ONDEMAND_COST = "WITH " + _PREPARED + f"""
SELECT account_id, region, name, metric_name, timestamp, ondemand_unit,
       ondemand_unit * CASE WHEN metric_name = 'ConsumedReadCapacityUnits' THEN 2.5e-7 ELSE 1.25e-6 END
         AS ondemand_cost
FROM (SELECT account_id, region, name, metric_name, {_HOUR} AS timestamp, sum(unit) AS ondemand_unit
      FROM prepared WHERE metric_name LIKE 'Consumed%' GROUP BY ALL)"""

HOURLY_PROVISIONED_COST = "WITH " + _PREPARED + f"""
SELECT account_id, region, name, metric_name, timestamp, provisioned_unit,
       provisioned_unit * CASE WHEN metric_name = 'ProvisionedReadCapacityUnits' THEN 1.3e-4 ELSE 6.5e-4 END
         AS current_provisioned_cost
FROM (SELECT account_id, region, name, metric_name, {_HOUR} AS timestamp, avg(unit) AS provisioned_unit
      FROM prepared WHERE metric_name LIKE 'Provisioned%' GROUP BY ALL)"""

READ_WRITE_MIX = "WITH " + _PREPARED + """
SELECT account_id, region, name, read_units, write_units,
       CASE WHEN read_units + write_units = 0 THEN NULL ELSE write_units / (read_units + write_units) END
         AS write_share
FROM (SELECT account_id, region, name,
             coalesce(sum(unit) FILTER (WHERE metric_name = 'ConsumedReadCapacityUnits'), 0.0) AS read_units,
             coalesce(sum(unit) FILTER (WHERE metric_name = 'ConsumedWriteCapacityUnits'), 0.0) AS write_units
      FROM prepared WHERE metric_name LIKE 'Consumed%' GROUP BY ALL)"""

ACCOUNT_CONSUMPTION_DAILY = "WITH " + _PREPARED + f"""
SELECT account_id, region, {_DAY} AS day,
       coalesce(sum(unit) FILTER (WHERE metric_name = 'ConsumedReadCapacityUnits'), 0.0) AS read_units,
       coalesce(sum(unit) FILTER (WHERE metric_name = 'ConsumedWriteCapacityUnits'), 0.0) AS write_units,
       count(DISTINCT name) AS resources
FROM prepared WHERE metric_name LIKE 'Consumed%'
GROUP BY ALL"""

SAMPLE_COVERAGE = "WITH " + _PREPARED + f"""
SELECT account_id, region, name, {_DAY} AS day,
       count(*) FILTER (WHERE metric_name = 'ConsumedReadCapacityUnits') AS read_minutes,
       count(*) FILTER (WHERE metric_name = 'ConsumedWriteCapacityUnits') AS write_minutes,
       count(*) FILTER (WHERE metric_name = 'ProvisionedReadCapacityUnits') AS read_hours,
       count(*) FILTER (WHERE metric_name = 'ProvisionedWriteCapacityUnits') AS write_hours
FROM prepared GROUP BY ALL"""

PEAK_TO_AVERAGE = "WITH " + _PREPARED + """
SELECT account_id, region, name, metric_name, minutes, mean_rate, peak_rate,
       CASE WHEN mean_rate = 0 THEN NULL ELSE peak_rate / mean_rate END AS ratio
FROM (SELECT account_id, region, name, metric_name, count(*) AS minutes, avg(unit / 60.0) AS mean_rate,
             max(unit / 60.0) AS peak_rate
      FROM prepared WHERE metric_name LIKE 'Consumed%' GROUP BY ALL)"""

COLLECTION_HEALTH = """
WITH per_row AS (
  SELECT account_id, region, response_id, collected_at,
         coalesce(list_bool_or(list_transform(MetricDataResults,
                  lambda r: NOT coalesce(r.StatusCode = 'Complete', false))), false) AS partial,
         list_max(flatten(list_transform(MetricDataResults, lambda r: coalesce(r.Timestamps, [])))) AS newest
  FROM metric_responses)
SELECT account_id, region, count(DISTINCT response_id) AS responses,
       count(*) - count(DISTINCT response_id) AS repeated,
       count(DISTINCT CASE WHEN partial THEN response_id END) AS partial,
       max(collected_at) AS last_collected,
       max((epoch_us(collected_at) - epoch_us(newest)) / 3600000000.0) AS max_delay_hours
FROM per_row GROUP BY account_id, region"""

OVERLAPPING_SAMPLES = "WITH " + _FLAT + """
SELECT account_id, region, sum(n) AS samples, count(*) AS distinct_keys,
       count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT account_id, region, name, metric_name, timestamp, count(*) AS n, count(DISTINCT unit) AS v
      FROM flat GROUP BY ALL)
GROUP BY account_id, region"""

LATEST_TABLE_DESCRIPTORS = """
SELECT account_id, region, TableName AS table_name, BillingModeSummary.BillingMode AS billing_mode,
       coalesce(list_transform(GlobalSecondaryIndexes, lambda g: g.IndexName), []::VARCHAR[]) AS index_names,
       exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, region, TableName ORDER BY exported_at DESC) AS rn
      FROM table_descriptors WHERE describe_error IS NULL)
WHERE rn = 1"""

EXPAND_RESOURCES = "WITH latest AS (" + LATEST_TABLE_DESCRIPTORS + """)
SELECT account_id, region, table_name, index_name,
       CASE WHEN index_name IS NULL THEN table_name ELSE table_name || ':' || index_name END AS name,
       'table/' || table_name || CASE WHEN index_name IS NULL THEN '' ELSE '/index/' || index_name END
         AS resource_id,
       CASE WHEN billing_mode = 'PAY_PER_REQUEST' THEN 'Ondemand' ELSE 'Provisioned' END AS throughput_mode
FROM (SELECT *, unnest([NULL::VARCHAR] || index_names) AS index_name FROM latest)"""

SCALING_SETTINGS = """
WITH targets AS (SELECT DISTINCT account_id, region, ResourceId, ScalableDimension, MinCapacity, MaxCapacity
                 FROM scaling_targets),
policies AS (SELECT DISTINCT ON (account_id, region, ResourceId, ScalableDimension)
                    account_id, region, ResourceId, ScalableDimension,
                    ScalingPolicies[1].TargetTrackingScalingPolicyConfiguration.TargetValue AS tv
             FROM scaling_policies)
SELECT t.account_id, t.region, t.ResourceId AS resource_id, t.ScalableDimension AS scalable_dimension,
       'Provisioned' || regexp_extract(t.ScalableDimension, '(Read|Write)CapacityUnits$', 1) || 'CapacityUnits'
         AS metric_name,
       t.MinCapacity AS min_capacity, t.MaxCapacity AS max_capacity, p.tv AS target_utilization,
       CASE WHEN p.tv IS NOT NULL THEN 'True' ELSE 'policy_missing' END AS state
FROM targets t LEFT JOIN policies p USING (account_id, region, ResourceId, ScalableDimension)"""

BUILD_CATALOG = "WITH resources AS (" + EXPAND_RESOURCES + "), settings AS (" + SCALING_SETTINGS + """)
SELECT r.account_id, r.region, r.table_name AS base_table_name, r.name AS index_name,
       CASE WHEN s.state = 'True' THEN s.metric_name END AS metric_name,
       CASE WHEN s.state = 'True' THEN s.min_capacity END AS min_capacity,
       CASE WHEN s.state = 'True' THEN s.max_capacity END AS max_capacity,
       CASE WHEN s.state = 'True' THEN s.target_utilization END AS target_utilization,
       CASE WHEN r.throughput_mode = 'Ondemand' THEN NULL WHEN s.state IS NULL THEN 'False' ELSE s.state END
         AS autoscaling_enabled,
       r.throughput_mode
FROM resources r LEFT JOIN settings s
  ON r.throughput_mode = 'Provisioned' AND s.account_id = r.account_id AND s.region = r.region
 AND s.resource_id = r.resource_id"""

QUARANTINE_BAD_RESPONSES = """
WITH results AS (
  SELECT response_id, account_id, region, collected_at,
         list_contains(list_transform(Dimensions, lambda d: d.Name), 'TableName') AS has_table,
         unnest(MetricDataResults) AS r, unnest(range(len(MetricDataResults))) AS pos
  FROM metric_responses)
SELECT response_id, account_id, region, CAST(pos AS INTEGER) AS pos, r.Label AS label,
       CASE WHEN NOT coalesce(has_table, false) THEN 'no_table_dimension'
            WHEN r.Label IS NULL OR r.Label NOT IN ('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits',
                 'ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits') THEN 'unknown_label'
            WHEN coalesce(len(r.Timestamps), -1) <> coalesce(len(r.Values), -1) THEN 'length_mismatch'
            WHEN coalesce(list_bool_or(list_transform(r.Values, lambda v: v IS NULL OR isnan(v))), false)
              THEN 'null_value'
            WHEN NOT coalesce(r.StatusCode = 'Complete', false) THEN 'partial' END AS reason,
       collected_at
FROM results
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, account_id, region, NULL, NULL, 'empty', collected_at
FROM metric_responses WHERE coalesce(len(MetricDataResults), 0) = 0"""
