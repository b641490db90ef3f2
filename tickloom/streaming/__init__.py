"""Structured Streaming jobs over landed tables that grow: keyed upserts of
bars, hourly bars of the 24/7 pair, recurrence indicators and signal state.

Every job keeps its progress in a streaming checkpoint and writes through an
idempotent keyed merge, so a restarted job neither loses nor repeats rows:
re-running a batch after a failure produces the same target table.
"""
