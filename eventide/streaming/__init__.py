"""Incremental refresh of the console tables with Structured Streaming."""

from eventide.streaming.incremental import BATCH_BYTES, ConsoleStore, run_incremental_refresh

__all__ = ["BATCH_BYTES", "ConsoleStore", "run_incremental_refresh"]
