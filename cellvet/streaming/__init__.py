"""Structured Streaming jobs: result ingestion, windowed failure counts, live audits.

All three keep their progress and state in a checkpoint folder and write through
``foreachBatch`` sinks that are idempotent per batch id (each batch overwrites its own folder),
so a restart after a stop replays at most the unfinished batch without loss or duplicates.
"""
