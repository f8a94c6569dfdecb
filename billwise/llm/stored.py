"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billwise.session import job_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written as Parquet to a new folder in the cluster's shared one and read again.

    Like a checkpoint it cuts the lineage and survives lost executors, but it is compressed and later
    steps read only the columns that they need.  The folder stays, as results are computed later.
    """
    path = f"{job_dir(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
