"""Column names that an operator needs for itself beside a caller's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores appended until ``frame`` has no such column in any case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
