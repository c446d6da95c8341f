"""Daily job that loads snapshots into the dimensions and the PII vault, and extends the date dimension."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.jobs import dimensions
from tiffin.jobs.incidents import DAILY_RUN
from tiffin.jobs.quarantine import add_bad_files, add_bad_rows, build_quarantine_rows
from tiffin.jobs.retry import OrphanRetry
from tiffin.jobs.runs import summarize_error, recorded_run
from tiffin.model.fields import BATCH_DATE, Source
from tiffin.model.registry import DAILY_SOURCES, get_source
from tiffin.model.tables import (
    DAILY_LOG,
    LEDGER,
    MERGED_SNAPSHOTS,
    dimension_table,
    versions,
)
from tiffin.operators.casting import to_stored_types
from tiffin.operators.frames import union_all
from tiffin.operators.joins import broadcast_if_small
from tiffin.operators.ledger import (
    COMPLETE,
    FAILED,
    distinct_dates,
    folder_states,
    pending_folders,
)
from tiffin.operators.parents import reject_unknown_parents
from tiffin.operators.repeats import prefilter_by_keys
from tiffin.operators.rules import STRICT_RULES, RuleSet
from tiffin.operators.validation import find_duplicate_keys, is_clean, split, validate
from tiffin.session import map_concurrently, materialize, iter_concurrent_results
from tiffin.sources.delivery import (
    NOT_FOUND,
    OK,
    BatchFolders,
    FolderSelector,
    Delivery,
    SnapshotFeed,
)
from tiffin.storage.warehouse import TableChange, Snapshot, Warehouse, StagedChange

log = logging.getLogger(__name__)


class DailyRunResult(NamedTuple):
    """The completed and failed batch dates of a run."""

    complete: list[date]
    failed: list[date]


@dataclass(frozen=True)
class DailyJob:
    """Applies the batch folders not yet marked complete in the ledger, oldest first.

    For each source it validates the rows, quarantines the rejected ones, stores the PII columns in the vault and
    merges the dimension. Then it retries orphaned facts, extends the date dimension and updates the ledger.

    A backlog of dates is merged in one pass, with the same result as one run per date. Every step
    is idempotent, so a partially loaded date can simply be rerun. A batch that arrives after later
    batches of the same site have been applied triggers a repair of that site's history.

    Attributes:
        sources: Sources to load. The ledger tracks dates, so use the same sources on every run of a warehouse.
        overwrite: Upsert unversioned dimensions (SCD Type 1), rather than only inserting new keys.
        enforce_parents: Quarantine rows whose segment, category or team is not loaded yet.
        keep_going: Continue with later dates after a failure, rather than raising the error.
        replay: Retry orphans as part of a historical replay; see `OrphanRetry`.
    """

    warehouse: Warehouse
    feed: SnapshotFeed
    sources: Sequence[Source] = DAILY_SOURCES
    rules: RuleSet = STRICT_RULES
    overwrite: bool = False
    enforce_parents: bool = False
    keep_going: bool = False
    replay: bool = False

    def run(
        self, until: date | None = None, dates_per_pass: int | None = None
    ) -> DailyRunResult:
        """Apply the pending folders up to `until`, `dates_per_pass` dates at a time (all at once by default)."""
        ledger = self.warehouse.read(LEDGER)

        def select_pending(available: DataFrame) -> DataFrame:
            eligible = (
                available
                if until is None
                else available.filter(F.col(BATCH_DATE) <= until)
            )
            return pending_folders(eligible, ledger, self.warehouse.scope).select(
                available.columns
            )

        return self._run(select_pending, dates_per_pass)

    def redo(self, batch_date: date) -> DailyRunResult:
        """Reprocess a date even if it is complete, for example after a missing file arrives late."""
        return self._run(
            lambda available: available.filter(F.col(BATCH_DATE) == batch_date)
        )

    def load(
        self, delivery: Delivery, repair_from: date | None = None
    ) -> dict[Source, DataFrame]:
        """Load a delivery into the quarantine, vault and dimensions, and return its validated rows.

        The ledger is ignored. Sources are staged concurrently and committed sequentially, versioned ones last.
        Sources with enforced foreign keys are processed after all the others.
        """
        ordered = sorted(delivery.sources, key=lambda source: source.is_versioned)
        deferred = [
            source
            for source in ordered
            if self.enforce_parents and source.enforced_keys
        ]
        validated = {}
        for source_group in (
            [source for source in ordered if source not in deferred],
            deferred,
        ):
            prepare = partial(
                self._prepare, self.warehouse.snapshot(), delivery, repair_from
            )
            prepared = iter_concurrent_results(
                self.warehouse.spark,
                (partial(prepare, source) for source in source_group),
            )
            for (df, staged_changes), source in zip(prepared, source_group):
                self.warehouse.commit(staged_changes)
                validated[source] = df
        return validated

    def _run(
        self, selector: FolderSelector, dates_per_pass: int | None = None
    ) -> DailyRunResult:
        backlog = BatchFolders.of(self.feed.batch_folders(self.sources, selector))
        complete = [
            day
            for folders in backlog.in_passes(dates_per_pass)
            for day in self._attempt(folders)
        ]
        return DailyRunResult(complete, sorted(set(backlog.dates) - set(complete)))

    def _attempt(self, folders: BatchFolders) -> Sequence[date]:
        """Apply the dates in one pass, falling back to one at a time on failure, and return the completed dates."""
        first_date = folders.dates[0]
        last_date = folders.dates[-1]
        try:
            with recorded_run(self.warehouse, DAILY_RUN) as started_at:
                self._apply(folders, started_at)
        except Exception as error:
            if first_date != last_date:
                log.warning(
                    "The batches from %s to %s failed together, trying them singly",
                    first_date,
                    last_date,
                )
                return [
                    day
                    for day_folders in folders.in_passes(1)
                    for day in self._attempt(day_folders)
                ]
            log.error("The batch of %s failed: %s", first_date, summarize_error(error))
            self.warehouse.publish(
                _build_ledger_entries(
                    self.warehouse.snapshot(), folders, FAILED, summarize_error(error)
                )
            )
            if not self.keep_going:
                raise
            return []
        log.info("The batches from %s to %s are complete", first_date, last_date)
        return folders.dates

    def _apply(self, folders: BatchFolders, started_at: Column) -> None:
        warehouse = self.warehouse
        snapshot = self.warehouse.snapshot()
        max_attempted_date = (
            date.min
            if snapshot.is_empty(LEDGER)
            else distinct_dates(snapshot.read(LEDGER))[-1]
        )
        later_folders = self._overtaking(snapshot, folders)
        all_folders = (
            BatchFolders.of(folders.rows.unionByName(later_folders).distinct())
            if later_folders is not None
            else folders
        )
        delivery = self.feed.open_batches(all_folders, self.sources)
        validated = self.load(
            delivery, repair_from=None if later_folders is None else folders.dates[0]
        )

        # For a late batch, retry orphans against the current dimensions rather than those as of its batch date.
        OrphanRetry(
            warehouse,
            sorted({max(day, max_attempted_date) for day in folders.dates}),
            self.replay,
        ).run()

        snapshot = warehouse.snapshot()
        entries = _build_file_log(
            snapshot, all_folders, validated, delivery
        ).withColumn("started_at", started_at)
        changes = [
            *dimensions.extend_calendar(snapshot, folders.dates),
            TableChange(DAILY_LOG, entries),
        ]
        if delivery.bad_files is not None:
            changes.append(add_bad_files(snapshot, delivery.bad_files))
        warehouse.publish(*changes, _build_ledger_entries(snapshot, folders, COMPLETE))

    @staticmethod
    def _overtaking(snapshot: Snapshot, folders: BatchFolders) -> DataFrame | None:
        """Return the later, completed folders to re-merge for sites with a late batch, or None if none is late."""
        if snapshot.is_empty(LEDGER, MERGED_SNAPSHOTS):
            return None
        attempted = [
            folder_states(snapshot.read(LEDGER), snapshot.scope),
            snapshot.read(MERGED_SNAPSHOTS),
        ]
        by_site = union_all(
            [*attempted, folders.rows.withColumnRenamed(BATCH_DATE, "due")]
        ).groupBy(*snapshot.scope)
        # The collected set stays small: its size per site is bounded by the number of calendar days.
        dates = by_site.agg(
            F.min("due").alias("due"),
            F.collect_set(F.struct(BATCH_DATE, "last_status")).alias("tried"),
        )
        later = materialize(
            dates.select(*snapshot.scope, "due", F.inline("tried")).filter(
                f"{BATCH_DATE} > due"
            )
        )
        return (
            None
            if later.isEmpty()
            else later.filter(F.col("last_status") == COMPLETE).select(
                folders.rows.columns
            )
        )

    def _prepare(
        self,
        snapshot: Snapshot,
        delivery: Delivery,
        repair_from: date | None,
        source: Source,
    ) -> tuple[DataFrame, list[StagedChange]]:
        """Validate one source and stage its quarantine, vault and dimension changes.

        Validation results are materialized in the shared folder without the PII columns. The few rows that need
        PII, for the quarantine or the vault, are joined back to the delivery.
        """
        raw_df = delivery.rows(source)
        pii_cols = source.personal_columns
        validated = materialize(self._check(snapshot, source, raw_df).drop(*pii_cols))
        clean, rejected = split(validated)
        typed = to_stored_types(clean, source)

        def with_pii(df: DataFrame) -> DataFrame:
            if not pii_cols:
                return df
            df = materialize(df)
            join_keys = [*snapshot.scope, *source.arrival_order]
            return prefilter_by_keys(
                raw_df.select(*join_keys, *pii_cols), df, join_keys
            ).join(df, join_keys)

        steps = [
            lambda: [
                add_bad_rows(
                    snapshot,
                    build_quarantine_rows(with_pii(rejected), source, snapshot.scope),
                )
            ],
            lambda: dimensions.store_pii_in_vault(
                snapshot, source, typed, raw_df, repair_from
            ),
            lambda: dimensions.merge_dimension(
                snapshot, source, typed, self.overwrite, repair_from
            ),
        ]
        staged_changes = map_concurrently(
            self.warehouse.spark, lambda step: self.warehouse.write(*step()), steps
        )
        return validated, list(chain.from_iterable(staged_changes))

    def _check(self, snapshot: Snapshot, source: Source, df: DataFrame) -> DataFrame:
        file_keys = [*snapshot.scope, BATCH_DATE]
        validated = validate(
            df,
            source,
            self.rules,
            file_keys,
            broadcast_if_small(find_duplicate_keys(df, source, file_keys)),
        )
        for field in source.enforced_keys if self.enforce_parents else ():
            parents = snapshot.read(dimension_table(get_source(field.parent)))
            known_parents = parents.withColumnRenamed("inserted_on", "known_from")
            validated = reject_unknown_parents(
                validated, field, known_parents, snapshot.scope
            )
        return validated


def _build_ledger_entries(
    snapshot: Snapshot, folders: BatchFolders, status: str, reason: str | None = None
) -> TableChange:
    ledger_cols = {
        "seq_no": F.lit(snapshot.version + 1),
        "status": F.lit(status),
        "reason": F.lit(reason),
    }
    return TableChange(LEDGER, folders.rows.withColumns(ledger_cols))


def _get_dimension_inserts(snapshot: Snapshot, source: Source) -> DataFrame:
    """Return one row per stored member or version, with the batch that inserted it and whether its key `is_new`."""
    if source.is_versioned:
        existing = snapshot.read(*versions(source)).withColumnRenamed(
            "start_date", BATCH_DATE
        )
    else:
        existing = snapshot.read(dimension_table(source)).withColumn(
            BATCH_DATE, F.col("inserted_on")
        )
    return existing.select(
        *snapshot.scope,
        BATCH_DATE,
        (F.col(BATCH_DATE) == F.col("inserted_on")).alias("is_new"),
    )


def _build_file_log(
    snapshot: Snapshot,
    folders: BatchFolders,
    validated: dict[Source, DataFrame],
    delivery: Delivery,
) -> DataFrame:
    """Build log entries with the outcome and load metrics of each file, including missing files.

    Keys and versions are counted from the stored dimensions, so the counts are also correct for a date
    that was partially loaded by an earlier failed attempt.
    """
    folder_keys = [*snapshot.scope, BATCH_DATE]

    def build_metric_rows(source: Source) -> DataFrame:
        clean_flags = validated[source].select(
            *folder_keys, is_clean().alias("is_clean")
        )
        inserts = _get_dimension_inserts(snapshot, source).filter(
            F.col(BATCH_DATE) >= folders.dates[0]
        )
        # If the feed does not report unusable files, treat files with no rows as missing.
        expected = folders.rows.withColumn(
            "is_expected", F.lit(delivery.unusable is None)
        )
        return union_all([clean_flags, inserts, expected]).withColumn(
            "source", F.lit(source.name)
        )

    entries = []
    if validated:
        by_file = union_all(map(build_metric_rows, validated)).groupBy(
            *folder_keys, "source"
        )
        totals = by_file.agg(
            F.when(F.count("is_clean") > 0, OK)
            .when(F.bool_or("is_expected"), NOT_FOUND)
            .alias("outcome"),
            F.count("is_clean").alias("rows_read"),
            F.count_if("is_clean").alias("rows_clean"),
            F.count_if("is_new").alias("keys_added"),
            F.count_if(~F.col("is_new")).alias("versions_closed"),
        )
        entries.append(totals.dropna(subset="outcome"))
    if delivery.unusable is not None:
        zero_counts = dict.fromkeys(
            ("rows_clean", "keys_added", "versions_closed"), F.lit(0)
        )
        entries.append(
            delivery.unusable.withColumnRenamed("rows_in", "rows_read").withColumns(
                zero_counts
            )
        )
    return union_all(entries).withColumn(
        "rows_quarantined", F.col("rows_read") - F.col("rows_clean")
    )
