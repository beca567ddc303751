"""Structured Streaming jobs that incrementally update warehouse tables.

Each `keep_*` function takes streaming DataFrames and returns a stream writer; the caller sets the
trigger and starts it. The matching `run_*` entry point backfills the same stream from stored
tables. No job uses a watermark: a return can arrive years after its loan, and late data must never
be dropped.
"""
