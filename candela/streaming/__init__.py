"""Structured Streaming jobs: pages and trades read as streams into tables, restartable.

Every job takes a streaming DataFrame, a target path and a checkpoint path,
and runs with ``trigger(availableNow=True)`` by default; pass a processing
time to poll instead. Progress lives in the checkpoint; sinks are written so
that replaying a micro-batch after a crash changes nothing.
"""
