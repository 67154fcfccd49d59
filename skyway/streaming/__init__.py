"""Incremental loads driven by Structured Streaming.

Each stream reads landed files with ``readStream``, keeps its progress in a
checkpoint folder on shared storage and writes every micro-batch with
``foreachBatch`` into per-batch partitions, so a batch that is run again after
a failure replaces its own output instead of adding to it.
"""
