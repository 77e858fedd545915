"""Run settings shared by the packaged jobs.

Every job takes these as arguments; the defaults below are pinned so that a packaged
job run twice over the same tables returns the same result (the report window and the
ingest's processing time would otherwise move with the wall clock).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunSettings:
    # End of the report window; the window covers the preceding calendar months.
    as_of: dt.datetime = dt.datetime(2026, 7, 1, 0, 0, 0)
    # Length of the report window, in calendar months, both bounds inclusive.
    window_months: int = 12
    # Volume gate: a completed snapshot with fewer loaded reviews is disabled.
    min_reviews: int = 5124
    # Processing time written to the ledger by an ingest run.
    run_time: dt.datetime = dt.datetime(2026, 7, 1, 6, 0, 0)
    # Longest school name the dimension accepts.
    max_name_length: int = 100
    # Rating blurb (cell 5) is cut to this many characters when staged.
    blurb_length: int = 200
    # Cells of a preview are cut to this many characters (the HTML is kept whole).
    preview_length: int = 200


DEFAULT = RunSettings()
