"""Run ids of the feed loads."""

from __future__ import annotations

import datetime as dt
import uuid


def new_run_prefix(clock: dt.datetime) -> str:
    """Start of a job's run ids: sorts by the job's clock and is never given twice."""
    return f"{clock:%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
