"""Distributed scans of the five exports the advisor receives.

Each export is a Parquet or JSON Lines dataset (a file or a folder of part files).  The schema is
always declared, so column pruning and filter pushdown reach a Parquet scan.  Lines of JSON that
cannot be used are left out; ``json_lines.rejected_lines`` tells which and why.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from billwise.schemas import EXPORT_SCHEMAS
from billwise.session import file_status
from billwise.sources.json_lines import good_rows

EXPORT_NAMES = tuple(EXPORT_SCHEMAS)
FORMATS = {".parquet": "parquet", ".jsonl": "json", ".json": "json", "": "parquet"}


def find_export(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Path and format of export ``name`` in ``folder``, on whatever file system that is."""
    for suffix, fmt in FORMATS.items():
        path = f"{folder.rstrip('/')}/{name}{suffix}"
        if file_status(spark, path) is not None:
            return path, fmt
    raise FileNotFoundError(f"no export {name} in {folder}")


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one export with its declared schema."""
    if fmt == "json":
        return good_rows(spark.read.text(path), name)
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Exports:
    """The five raw exports of one fleet."""

    table_descriptors: DataFrame
    scaling_targets: DataFrame
    scaling_policies: DataFrame
    metric_listing: DataFrame
    metric_responses: DataFrame

    def replace(self, **frames: DataFrame) -> "Exports":
        fields = dict(self.__dict__)
        fields.update(frames)
        return Exports(**fields)


def load_exports(spark: SparkSession, folder: str) -> Exports:
    """Scan all five exports found under ``folder``."""
    frames = {}
    for name in EXPORT_NAMES:
        path, fmt = find_export(spark, folder, name)
        frames[name] = read_export(spark, path, name, fmt)
    return Exports(**frames)
