"""Structured Streaming jobs that accept out-of-order data and resume exactly where they stopped.

Each job stores its tables and checkpoint under one root folder. Late rows are never dropped, so no
watermark could evict entries from Spark's state store. State is therefore kept in persisted tables,
and each micro-batch reads and writes only the partitions that it affects.
"""
