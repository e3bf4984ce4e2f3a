"""Structured Streaming jobs that update tables incrementally as ratings arrive.

Each ``start_*`` function takes a streaming DataFrame from any replayable source and a warehouse,
which stores both its outputs and its checkpoint. Restarting on the same warehouse resumes the job.
The tables record the checkpoint's batch IDs, so keep or delete tables and checkpoint together.
Without an ``interval`` a job processes the available data and stops; with one it keeps running.

Results never depend on arrival order, so no job uses a watermark to drop late rows.
"""
