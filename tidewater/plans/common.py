"""Shared defaults of the batch jobs."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

# Collection time stamped on Silver rows when a caller gives none.
DEFAULT_RUN_TS = datetime(2025, 7, 1, 0, 10, tzinfo=timezone.utc)

log = logging.getLogger("tidewater")


def run_date_of(run_ts: datetime):
    """The version a run writes: the UTC date of its timestamp."""
    return run_ts.astimezone(timezone.utc).date()
