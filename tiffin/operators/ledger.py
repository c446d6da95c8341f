"""Derive the processing status of daily folders from the ledger of load attempts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE

COMPLETE = "complete"
FAILED = "failed"


def folder_states(ledger_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each folder's latest status and reason, and its number of failed attempts."""
    return ledger_df.groupBy(*scope, BATCH_DATE).agg(
        F.max_by("status", "seq_no").alias("last_status"),
        F.max_by("reason", "seq_no").alias("last_reason"),
        F.count_if(F.col("status") == FAILED).alias("failed_attempts"),
    )


def pending_folders(
    folders_df: DataFrame, ledger_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the folders whose latest status is missing or not `COMPLETE`, with their state."""
    states_df = folders_df.join(
        folder_states(ledger_df, scope), [*scope, BATCH_DATE], "left"
    )
    return states_df.filter(~F.col("last_status").eqNullSafe(COMPLETE)).fillna(
        0, ["failed_attempts"]
    )


def complete_folders(ledger_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the folders whose latest status is `COMPLETE`."""
    return (
        folder_states(ledger_df, scope)
        .filter(F.col("last_status") == COMPLETE)
        .select(*scope, BATCH_DATE)
    )


def distinct_dates(df: DataFrame) -> list[date]:
    """Return the distinct batch dates, oldest first. Collecting is safe, as there is at most one row per day."""
    return sorted(row[BATCH_DATE] for row in df.select(BATCH_DATE).distinct().collect())


def complete_dates(ledger_df: DataFrame, scope: Sequence[str] = ()) -> list[date]:
    return distinct_dates(complete_folders(ledger_df, scope))
