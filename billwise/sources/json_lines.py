"""Exports as JSON Lines: good lines become typed rows, the others are set aside with a reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billwise.schemas import EXPORT_SCHEMAS, REQUIRED_FIELDS

_BROKEN = "_broken_line"


def _parsed(lines: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """Each line with its ``row``, and why it is rejected (null: it is good)."""
    schema = T.StructType([*EXPORT_SCHEMAS[name].fields, T.StructField(_BROKEN, T.StringType())])
    row = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})
    text = F.trim("value")
    whole = text.startswith("{") & text.endswith("}") & F.col("row").isNotNull() & F.col(f"row.{_BROKEN}").isNull()
    reason = F.when(~whole, F.lit("no complete JSON object of the declared types"))
    for field in REQUIRED_FIELDS[name]:
        reason = reason.when(F.col(f"row.{field}").isNull(), F.lit(f"{field} is missing"))
    return lines.select("value", row.alias("row")), reason


def good_rows(lines: DataFrame, name: str) -> DataFrame:
    """The rows of export ``name`` from a frame (or stream) of text lines."""
    parsed, reason = _parsed(lines, name)
    return parsed.where(reason.isNull()).select(*(F.col(f"row.{c}") for c in EXPORT_SCHEMAS[name].fieldNames()))


def rejected_lines(lines: DataFrame, name: str) -> DataFrame:
    """``export, line, reason`` of every line that is no row of export ``name``."""
    parsed, reason = _parsed(lines, name)
    return parsed.select(F.lit(name).alias("export"), F.col("value").alias("line"), reason.alias("reason")).where("reason IS NOT NULL")


def import_json_exports(spark: SparkSession, lines: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Writes the rows of each export to ``out_dir/<export>.parquet`` and all rejected lines to
    ``out_dir/rejected``, and counts both.

    ``lines`` has the text lines of each export.  Returns ``export, lines, loaded, rejected, accounts``.
    """
    for name, text in lines.items():
        good_rows(text, name).write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    (reduce(DataFrame.unionByName, (rejected_lines(text, name) for name, text in lines.items()))
     .write.mode("overwrite").parquet(f"{out_dir}/rejected"))
    counts = [spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{out_dir}/{name}.parquet")
              .agg(F.count("*").alias("loaded"), F.countDistinct("account_id").alias("accounts"))
              .select(F.lit(name).alias("export"), "loaded", "accounts") for name in lines]
    rejected = (spark.read.schema("export string").parquet(f"{out_dir}/rejected")
                .groupBy("export").agg(F.count("*").alias("rejected")))
    joined = reduce(DataFrame.unionByName, counts).join(rejected, "export", "left").withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("long"))
    return joined.select("export", (F.col("loaded") + F.col("rejected")).alias("lines"), "loaded", "rejected", "accounts")
