"""The result type returned by every job."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

_log = logging.getLogger("placefill")


@dataclass(frozen=True)
class JobResult:
    """A job's main output, its metrics, and an error message if it partially failed."""

    rows: DataFrame
    report: dict[str, Any]
    error: str | None = None


def finish_job(
    job: str, rows: DataFrame, error: str | None = None, /, **report: Any
) -> JobResult:
    """Log a job's metrics and any error, and return its result."""
    _log.info("%s finished: %s", job, report)
    if error:
        _log.error("%s: %s", job, error)
    return JobResult(rows, report, error)
