"""Structured Streaming versions of the rankings, counts, upserts and landing ingest.

Every stream keeps its running state in Spark's checkpointed state store
and publishes results through ``foreachBatch`` into folders named by batch
id, so a batch replayed after a failure rewrites exactly the same output.
"""
