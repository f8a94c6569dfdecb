"""Readers of the raw exports, always with declared schemas."""

from billwise.sources.exports import Exports, find_export, load_exports, read_export

__all__ = ["Exports", "find_export", "load_exports", "read_export"]
