"""Job run history: the start time, duration and any error of each run.

Each record is a one-line JSON file. Writing it needs no Spark job, so it is written even when the
cluster fails. A failed run is also recorded as an incident, if Spark is still available.
Jobs write the same start time to their file logs, so the two can be joined on it.
"""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_literal, utc_now
from tiffin.jobs.incidents import RUN_FAILED, upsert_incidents
from tiffin.model.tables import RUNS
from tiffin.operators.frames import empty_frame
from tiffin.storage.files import Folder
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, since Spark errors can be very long."""
    return str(error).strip().partition("\n")[0] or type(error).__name__


@contextmanager
def recorded_run(warehouse: Warehouse, job: str) -> Iterator[Column]:
    """Time the enclosed block and record it as a run. Yield the start time for timestamping the run's rows."""
    started_at = utc_now()
    timer_start = time.monotonic()
    error_message = None
    try:
        yield timestamp_literal(started_at)
    except Exception as error:
        error_message = summarize_error(error)
        raise
    finally:
        elapsed_seconds = time.monotonic() - timer_start
        record = {
            "job": job,
            "started_at": started_at.isoformat(),
            "seconds": elapsed_seconds,
            "error": error_message,
        }
        Folder(warehouse.spark, warehouse.location(RUNS)).create_text(
            f"{uuid.uuid4().hex}.json", json.dumps(record)
        )
        log.info(
            "The %s run %s after %.1f seconds",
            job,
            "failed" if error_message else "ended",
            elapsed_seconds,
        )
        if error_message:
            _record_failure_incident(warehouse, job, started_at, error_message)


def _record_failure_incident(
    warehouse: Warehouse, job: str, started_at: datetime, error_message: str
) -> None:
    incident_columns = {
        "job": F.lit(job),
        "folder_time": timestamp_literal(started_at),
        "detail": F.lit(error_message),
    }
    try:
        upsert_incidents(
            warehouse,
            warehouse.spark.range(1).withColumns(
                {**incident_columns, "incident": F.lit(RUN_FAILED)}
            ),
        )
    except Exception:
        # Don't mask the run's original exception. The run record has already been written.
        log.exception("Could not raise an incident for the failed %s run", job)


def read_run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per run, with the RUNS schema."""
    folder = Folder(warehouse.spark, warehouse.location(RUNS))
    schema = RUNS.schema_in()
    if folder.last_match("*.json") is None:
        return empty_frame(warehouse.spark, schema)
    return warehouse.spark.read.schema(schema).json(folder.path)
