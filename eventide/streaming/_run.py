"""Trigger helpers shared by the streaming jobs."""

from __future__ import annotations


def start(writer, checkpoint: str, trigger_seconds: float | None = None, available_now: bool = False):
    """Start ``writer`` with its checkpoint; ``available_now`` processes what exists, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
