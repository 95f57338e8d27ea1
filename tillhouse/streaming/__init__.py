"""Structured Streaming jobs that incrementally update stored tables from incoming files.

No job sets a watermark, because late sales must never be dropped. Each job commits a micro-batch
in one transaction and is idempotent if Spark replays that micro-batch after a restart.
"""
