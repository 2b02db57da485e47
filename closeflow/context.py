"""Run context shared by the closing, migration and publishing jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RUN_TS = "2024-01-31 12:00:00"


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one run.

    The clock is fixed by the caller so that a rerun produces identical rows; nothing
    reads the wall clock inside a job.
    """

    run_id: str = "run-1"
    run_ts: str = DEFAULT_RUN_TS
    user: str = "tester"

    def ts(self) -> Column:
        """The run time as a TIMESTAMP_NTZ literal."""
        return F.lit(self.run_ts).cast("timestamp_ntz")
