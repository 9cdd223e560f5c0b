"""Structured Streaming jobs that incrementally update stored tables.

Corrections can arrive months late and must still be applied, so no job uses a watermark. Each micro-batch is
committed to versioned tables with its batch ID as the version. A batch retried after a restart therefore skips its
completed commits and reads the same earlier snapshots as the first attempt, so no data is lost or duplicated.
"""
