"""Structured Streaming jobs: closed bars, candles, deduplication, validation and the
per-symbol stateful indicator preset.

Row-ordered indicators cannot run as window functions on a stream, so the feature
job is two queries: trades -> watermark -> closed bars appended to a bar table, and
that table read as a stream -> ``groupBy(symbol).applyInPandasWithState``. Each
query has its own checkpoint, so both resume after a restart.
"""
