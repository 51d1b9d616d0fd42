"""Structured Streaming jobs over sources that land as files in arrival order.

Each job reads a landing folder with a declared schema, keeps its progress and state
in a checkpoint folder on shared storage, and writes its output so that a stop and
restart neither loses nor repeats rows.
"""
from paylens.streaming.monitors import read_stalled, read_unconfirmed, watch_confirmations, watch_statuses

__all__ = [
    "read_stalled",
    "read_unconfirmed",
    "watch_confirmations",
    "watch_statuses",
]
