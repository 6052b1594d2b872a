"""Structured Streaming jobs over the event log.

Each job reads the raw log as a file stream with its declared schema,
applies the batch cleaning rules to every micro-batch and records progress
in a checkpoint folder, so that it can be stopped and restarted without
losing or doubling rows.  Sinks are either Spark's exactly-once file sink
or ``foreachBatch`` writes keyed by the micro-batch id, which a replayed
batch overwrites instead of appending to.
"""
