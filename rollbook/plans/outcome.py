"""The result type that jobs return, and cleanup of their intermediate data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame

from rollbook.schema import Tables
from rollbook.scratch import scratch_scope
from rollbook.sources.store import Snapshot

P = ParamSpec("P")


@dataclass(frozen=True)
class JobResult:
    """A job's summary, the resulting tables (simulated in a dry run) and any additional reports."""

    summary: DataFrame
    tables: Tables
    reports: Tables = field(default_factory=dict)


def frees_scratch(job: Callable[P, JobResult]) -> Callable[P, JobResult]:
    """Decorate a job so that a run with ``commit`` set deletes the intermediate data its result does not depend on."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> JobResult:
        if not kwargs.get("commit"):
            return job(*args, **kwargs)
        with scratch_scope() as retained:
            result = job(*args, **kwargs)
            retained += [result.summary, *result.reports.values()]
            # Within a larger dry run, the job commits to a dry-run store whose tables are not written yet.
            if not isinstance(result.tables, Snapshot):
                retained += result.tables.values()
        return result

    return wrapper
