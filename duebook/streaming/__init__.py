"""Structured Streaming jobs that read from a landing zone with one subdirectory per feed.

Each job stores its checkpoints and tables in a lakehouse, and can be stopped and restarted at
any point without losing or duplicating rows.
"""
