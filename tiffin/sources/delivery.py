"""Format-independent interfaces between source readers and jobs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cache
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import hours_interval, start_of_day, timestamp_literal
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.operators.frames import union_all
from tiffin.operators.ledger import distinct_dates
from tiffin.session import materialize

# File processing outcomes.
OK = "OK"
NOT_FOUND = "NOT_FOUND"
BAD_PATH = "BAD_PATH"
SCHEMA_NOT_FOUND = "SCHEMA_NOT_FOUND"
FAILED_TO_READ = "FAILED_TO_READ"
EMPTY_FILE = "EMPTY_FILE"
MISSING_COLUMNS = "MISSING_COLUMNS"

# Filters a folder or file listing so that a reader can prune unneeded entries early.
FolderSelector = Callable[[DataFrame], DataFrame]


def all_of_them(listing: DataFrame) -> DataFrame:
    return listing


@dataclass(frozen=True)
class Delivery:
    """A set of input files from one or more folders. A file is never split across deliveries.

    Attributes:
        sources: The sources that have usable files.
        rows: Returns a source's raw rows, with their folder and seq_no.
        unusable: One row per missing or rejected file, with its folder, `source`, `outcome`
            and `rows_in`.
        bad_files: The rejected files, as rows for the file quarantine table.
        has_whole_files: False if the rows are a subset of their files, such as rows released from quarantine.
    """

    sources: Sequence[Source]
    rows: Callable[[Source], DataFrame]
    unusable: DataFrame | None = None
    bad_files: DataFrame | None = None
    has_whole_files: bool = True

    def on_date(self, run_date: date, hour: int | None = None) -> "Delivery":
        """Filter to the hour folders for `run_date`, or to a single hour of that date if `hour` is given."""
        start = start_of_day(F.lit(run_date)) + hours_interval(hour or 0)
        duration = hours_interval(24 if hour is None else 1)
        return self._where(
            (F.col(FOLDER_HOUR) >= start) & (F.col(FOLDER_HOUR) < start + duration)
        )

    def between(self, start: datetime, end: datetime) -> "Delivery":
        """Filter to the hour folders from `start` to `end`, inclusive."""
        return self._where(
            F.col(FOLDER_HOUR).between(timestamp_literal(start), timestamp_literal(end))
        )

    def read_once(self) -> "Delivery":
        """Return a copy that checkpoints each source's rows on first access and reuses the result."""
        return replace(self, rows=cache(lambda source: materialize(self.rows(source))))

    def rows_per_hour(self) -> list[tuple[datetime, int]]:
        """Return row counts per folder hour, oldest first. The collect is bounded at one row per hour."""
        dfs = [
            *map(self.rows, self.sources),
            *([] if self.unusable is None else [self.unusable]),
        ]
        if not dfs:
            return []
        folder_hours_df = union_all(df.select(FOLDER_HOUR) for df in dfs)
        return sorted(
            map(tuple, folder_hours_df.groupBy(FOLDER_HOUR).count().collect())
        )

    def _where(self, condition: Column) -> "Delivery":
        file_dfs = (
            None if df is None else df.filter(condition)
            for df in (self.unusable, self.bad_files)
        )
        return Delivery(
            self.sources,
            lambda source: self.rows(source).filter(condition),
            *file_dfs,
            self.has_whole_files
        )


@dataclass(frozen=True)
class BatchFolders:
    """Daily batch folders: one row per folder (with its site for multi-site feeds), plus their sorted dates."""

    rows: DataFrame
    dates: Sequence[date]

    @classmethod
    def of(cls, folders_df: DataFrame) -> "BatchFolders":
        """Materialize the current folder listing. Folders that arrive later are left for the next run."""
        materialized_df = materialize(folders_df)
        return cls(materialized_df, distinct_dates(materialized_df))

    def in_passes(self, dates_per_pass: int | None) -> Iterator["BatchFolders"]:
        """Yield folders in chunks of `dates_per_pass` dates, oldest first, or in one chunk if it is None."""
        chunk_size = dates_per_pass or max(len(self.dates), 1)
        for start in range(0, len(self.dates), chunk_size):
            dates = self.dates[start : start + chunk_size]
            yield BatchFolders(
                self.rows.filter(F.col(BATCH_DATE).between(dates[0], dates[-1])), dates
            )


class SnapshotFeed(Protocol):
    """Interface for listing and reading the daily job's source snapshots."""

    def batch_folders(
        self, sources: Sequence[Source], selector: FolderSelector = all_of_them
    ) -> DataFrame:
        """Return one row per available folder matching `selector`, with its batch_date and, if multi-site, its site."""

    def open_batches(
        self, folders: BatchFolders, sources: Sequence[Source]
    ) -> Delivery:
        """Return the files in the given folders as a `Delivery`."""
