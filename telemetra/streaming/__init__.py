"""Micro-batch jobs that keep the fleet tables current.

Each job drains what has arrived and stops (``availableNow``), keeps its
offsets in its own checkpoint and resumes from the last committed batch.
State lives in the target tables, not in a state store, so every write is
built to be safe to repeat for the same batch.
"""
