"""Structured Streaming jobs over the transactions topic, landed files and market snapshots.

Every job takes a checkpoint folder, so a restart resumes from the last
committed offsets, and writes through a sink that is idempotent per epoch:
either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` writer that overwrites exactly the partitions of the epoch
it replays.
"""
