"""Structured Streaming versions of the loads and counters.

Sources are folders that raw files land in; every job runs with a checkpoint
folder on shared storage, so a stopped job restarts where it left off without
losing or repeating a file. Sinks are either Spark's file sink (exactly-once
through its own log) or ``foreachBatch`` writes keyed by batch id, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""
