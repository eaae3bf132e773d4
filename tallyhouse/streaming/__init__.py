"""Structured Streaming jobs.

Each job takes streaming DataFrames and returns a configured ``DataStreamWriter``. Start it with
any trigger, or pass it to :func:`tallyhouse.streaming.running.process_available_data`. All sinks
are idempotent, so restarting a job from its checkpoint neither loses nor duplicates data.
"""
