"""Job results and metric reporting."""

import json
import logging
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row

log = logging.getLogger("cartsift")


class JobResult(NamedTuple):
    """A job's main output table, read back from storage, and its metrics as built-in Python types."""

    table: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, table: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's metrics and return them with its output table."""
    report = _to_builtin(metrics)
    log.info("%s: %s", job_name, json.dumps(report, ensure_ascii=False, default=str))
    return JobResult(table, report)


def observe_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes ``aggregates`` as the returned DataFrame is written, with no extra scan.

    Call this after the last shuffle: only in the final stage does Spark count each task once, even if it is retried.
    """
    observation = Observation()
    return df.observe(observation, *aggregates), observation


def _to_builtin(value: Any) -> Any:
    if isinstance(value, Row):
        return value.asDict(recursive=True)
    if isinstance(value, dict):
        return {key: _to_builtin(entry) for key, entry in value.items()}
    if isinstance(value, list):
        return [_to_builtin(entry) for entry in value]
    return value
