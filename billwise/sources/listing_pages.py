"""The metric listing as the pages it was exported in: one JSON document for each table.

Pages lie in folders ``account_id=/region=/name_head=/name_tail=``, where the table's name is cut after
``HEAD`` characters, as names can be longer than a folder's may be.  So a filter on the table decides by
the paths alone which pages are opened.  A damaged page gives no rows and does not disturb the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from billwise.schemas import METRIC_LISTING

HEAD = 120
PAGE_FOLDERS = ["account_id", "region", "name_head", "name_tail"]
_PAGES_DDL = "value string, " + ", ".join(f"{c} string" for c in PAGE_FOLDERS)


def read_pages(spark: SparkSession, folder: str, table_name: str | None = None) -> DataFrame:
    """``account_id, region, table_name, page, rows`` of the pages of one table, or of all.

    ``rows`` holds the listing rows of a page; it is null if the page is no complete JSON document.  Pages of
    series without a table have a null ``table_name``.
    """
    try:
        pages = spark.read.schema(_PAGES_DDL).option("wholetext", True).text(folder)
    except AnalysisException:
        pages = spark.createDataFrame([], _PAGES_DDL)
    if table_name is not None:
        tail = F.col("name_tail") == table_name[HEAD:] if table_name[HEAD:] else F.col("name_tail").isNull()
        pages = pages.where((F.col("name_head") == table_name[:HEAD]) & tail)
    rows = F.when(F.try_parse_json("value").isNotNull(), F.from_json("value", T.ArrayType(METRIC_LISTING)))
    return pages.select("account_id", "region", F.concat("name_head", F.coalesce("name_tail", F.lit(""))).alias("table_name"),
                        F.col("value").alias("page"), rows.alias("rows"))


def listing_rows(pages: DataFrame) -> DataFrame:
    """The metric listing, with its declared types, from all readable pages."""
    return pages.select(F.inline("rows"))


def page_report(pages: DataFrame) -> DataFrame:
    """Whether each page could be read, and how many series and different metrics it lists."""
    damaged = F.col("rows").isNull()
    metrics = F.size(F.array_distinct(F.transform("rows", lambda r: r["MetricName"])))
    return pages.select("account_id", "region", "table_name", F.when(damaged, F.lit("damaged")).otherwise(F.lit("read")).alias("status"),
                        F.when(damaged, 0).otherwise(F.size("rows")).cast("long").alias("series"),
                        F.when(damaged, 0).otherwise(metrics).cast("long").alias("metrics"))
