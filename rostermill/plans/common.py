"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostermill.operators.frames import attach_row

__all__ = ["attach_row", "run_time"]


def run_time(now: Column | None) -> Column:
    """The run's timestamp: given by the caller (tests, replays) or the current time."""
    return now if now is not None else F.current_timestamp()
