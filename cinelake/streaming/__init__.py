"""Structured Streaming jobs over the critic-review feed.

Each live report is a streaming aggregation kept in Spark's state store and checkpointed,
so a restart resumes from the last committed offsets without losing or double-counting a
message. Snapshots leave the stream through ``foreachBatch`` into report tables.
"""
