"""Incremental scoring, monitoring and model refitting with Structured Streaming.

These jobs accept arbitrarily late data, so they set no watermark and keep their state in RocksDB.
Their results do not depend on arrival order, micro-batch boundaries or restarts.
"""
