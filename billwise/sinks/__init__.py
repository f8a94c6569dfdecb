"""CSV and Parquet writers for the advisor's outputs."""

__all__ = []
