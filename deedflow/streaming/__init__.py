"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because rows can arrive weeks or months late and none may be dropped. Each
job stores its checkpoint alongside its tables and labels writes with the stream's batch id, so
replaying a batch after a restart is idempotent. All state is stored in those tables rather than on
the executors. ``aliases`` and ``dayfirst`` are the same as in the batch pipeline.
"""
