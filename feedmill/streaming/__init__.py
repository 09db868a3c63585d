"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a folder for its outputs and checkpoint, and returns the
running query. When restarted on the same folder, it resumes from the checkpoint. Spark then
replays the last micro-batch with the same batch ID, so all writes are keyed by batch ID and are
either overwritten or skipped on replay.
"""
