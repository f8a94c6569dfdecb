"""Declared schemas of the five raw exports.  Inputs are never read with inferred schemas."""

from __future__ import annotations

from pyspark.sql import types as T

_THROUGHPUT = T.StructType([
    T.StructField("ReadCapacityUnits", T.LongType()),
    T.StructField("WriteCapacityUnits", T.LongType()),
])

_DIMENSIONS = T.ArrayType(T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Value", T.StringType()),
]))

TABLE_DESCRIPTORS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("TableName", T.StringType()),
    T.StructField("TableStatus", T.StringType()),
    T.StructField("CreationDateTime", T.TimestampType()),
    T.StructField("BillingModeSummary", T.StructType([
        T.StructField("BillingMode", T.StringType()),
        T.StructField("LastUpdateToPayPerRequestDateTime", T.TimestampType()),
    ])),
    T.StructField("ProvisionedThroughput", _THROUGHPUT),
    T.StructField("GlobalSecondaryIndexes", T.ArrayType(T.StructType([
        T.StructField("IndexName", T.StringType()),
        T.StructField("IndexStatus", T.StringType()),
        T.StructField("ProvisionedThroughput", _THROUGHPUT),
    ]))),
    T.StructField("describe_error", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

SCALING_TARGETS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ServiceNamespace", T.StringType()),
    T.StructField("ResourceId", T.StringType()),
    T.StructField("ScalableDimension", T.StringType()),
    T.StructField("MinCapacity", T.LongType()),
    T.StructField("MaxCapacity", T.LongType()),
    T.StructField("CreationTime", T.TimestampType()),
])

SCALING_POLICIES = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ResourceId", T.StringType()),
    T.StructField("ScalableDimension", T.StringType()),
    T.StructField("ScalingPolicies", T.ArrayType(T.StructType([
        T.StructField("PolicyName", T.StringType()),
        T.StructField("PolicyType", T.StringType()),
        T.StructField("TargetTrackingScalingPolicyConfiguration", T.StructType([
            T.StructField("TargetValue", T.DoubleType()),
            T.StructField("ScaleInCooldown", T.LongType()),
            T.StructField("ScaleOutCooldown", T.LongType()),
            T.StructField("DisableScaleIn", T.BooleanType()),
        ])),
    ]))),
])

METRIC_LISTING = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("Namespace", T.StringType()),
    T.StructField("MetricName", T.StringType()),
    T.StructField("Dimensions", _DIMENSIONS),
])

METRIC_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("Dimensions", _DIMENSIONS),
    T.StructField("MetricDataResults", T.ArrayType(T.StructType([
        T.StructField("Id", T.StringType()),
        T.StructField("Label", T.StringType()),
        T.StructField("Timestamps", T.ArrayType(T.TimestampType())),
        T.StructField("Values", T.ArrayType(T.DoubleType())),
        T.StructField("StatusCode", T.StringType()),
    ]))),
    T.StructField("collected_at", T.TimestampType()),
])

EXPORT_SCHEMAS = {
    "table_descriptors": TABLE_DESCRIPTORS,
    "scaling_targets": SCALING_TARGETS,
    "scaling_policies": SCALING_POLICIES,
    "metric_listing": METRIC_LISTING,
    "metric_responses": METRIC_RESPONSES,
}

#: Fields without which a row cannot be used.
REQUIRED_FIELDS = {
    "table_descriptors": ("account_id", "region", "TableName", "exported_at"),
    "scaling_targets": ("account_id", "region", "ServiceNamespace", "ResourceId", "ScalableDimension", "MinCapacity",
                        "MaxCapacity", "CreationTime"),
    "scaling_policies": ("account_id", "region", "ResourceId", "ScalableDimension", "ScalingPolicies"),
    "metric_listing": ("account_id", "region", "Namespace", "MetricName", "Dimensions"),
    "metric_responses": ("response_id", "account_id", "region", "Dimensions", "MetricDataResults", "collected_at"),
}

# Flat relations produced by the pipeline, as DDL strings.
SAMPLES_DDL = ("response_id bigint, account_id string, region string, name string, "
               "metric_name string, timestamp timestamp, unit double, collected_at timestamp")
METRICS_DDL = ("account_id string, region string, metric_name string, timestamp timestamp, "
               "name string, unit double")
ESTIMATES_DDL = ("account_id string, region string, metric_name string, timestamp timestamp, "
                 "name string, unit double, unitps double, estunit double")
