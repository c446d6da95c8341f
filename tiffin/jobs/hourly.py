"""Hourly job that loads orders and tickets into the fact tables, orphan tables and quarantine."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import effective_batch_date
from tiffin.jobs.incidents import HOURLY_RUN
from tiffin.jobs.quarantine import (
    add_bad_files,
    add_bad_rows,
    build_quarantine_rows,
    with_payload,
)
from tiffin.jobs.retry import OrphanRetry, build_promotion_changes
from tiffin.jobs.routing import (
    ParentDimensions,
    attach_order,
    route_orders,
    route_tickets,
)
from tiffin.jobs.runs import recorded_run
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import ORDERS, TICKETS
from tiffin.model.tables import (
    FACT_TABLES,
    HOURLY_LOG,
    LEDGER,
    ORPHAN_TABLES,
    ORPHAN_TICKETS,
    SEEN_KEYS,
    Table,
)
from tiffin.operators.casting import to_stored_types
from tiffin.operators.facts import is_orphan, build_order_facts, build_ticket_facts
from tiffin.operators.frames import union_all
from tiffin.operators.ledger import complete_dates
from tiffin.operators.repeats import (
    REPEATED,
    reject_redelivered_rows,
    split_duplicate_candidates,
)
from tiffin.operators.rules import STRICT_RULES, RuleSet
from tiffin.operators.validation import find_duplicate_keys, is_clean, validate
from tiffin.session import materialize, run_concurrently
from tiffin.sources.delivery import NOT_FOUND, OK, Delivery
from tiffin.storage.warehouse import TableChange, Progress, Snapshot, Warehouse

# Row statuses for the `fate` column, in addition to REPEATED.
REJECTED = "rejected"
LOADED = "loaded"
PARKED = "parked"
RECORDED = "noted"  # Only the key is stored, to detect redelivered rows.
SKIPPED = "passed_over"  # The row is already stored, or its source is validation-only.
_NEW_ROW_STATUSES = (LOADED, PARKED, RECORDED)

# Columns that the quarantine and the hourly log require on every row.
_VALIDATION_COLUMNS = (FOLDER_HOUR, "seq_no", "first_rule", "reasons", "payload")

# Sources up to this row count are shuffled by key in full, because pre-filtering costs several extra Spark jobs.
MOST_SHUFFLED_ROWS = 200_000


class VisibilityPolicy(Enum):
    """Controls which orders and dimension versions are visible to the rows of a multi-hour delivery."""

    # Backfill: tickets join to all orders, and every row joins to the current dimensions.
    ALL_AT_ONCE = auto()
    # Equivalent to one run per folder: a ticket joins to orders from its own and earlier folders.
    FOLDER_BY_FOLDER = auto()
    # Replay against dimensions that already contain later batches: parents are also looked up as of each
    # row's hour, and the orphan retries of the intervening batches are replayed.
    AS_IT_HAPPENED = auto()


@dataclass(frozen=True)
class HourlyJob:
    """Loads any number of hourly folders, orders before tickets.

    Every order and ticket goes to exactly one of the fact table, orphan table or quarantine, and these
    writes are idempotent. Rows from other sources are only validated. Per-file row counts are written
    to the hourly log.

    Attributes:
        dimensions: The warehouse holding the dimensions that the facts reference, if not `warehouse`.
        drop_repeats: Whether to quarantine keys seen in an earlier folder instead of loading them again.
    """

    warehouse: Warehouse
    timing: VisibilityPolicy = VisibilityPolicy.FOLDER_BY_FOLDER
    rules: RuleSet = STRICT_RULES
    dimensions: Warehouse | None = None
    drop_repeats: bool = True

    def load(self, delivery: Delivery, progress: Progress | None = None) -> None:
        """Load a delivery. If `progress` is given, skip the steps that the stream has already published."""
        snapshot = self.warehouse.snapshot()
        pending_sources = [
            source
            for source in delivery.sources
            if not snapshot.has_reached(_step(progress, source.name))
        ]

        def validate_source(source: Source) -> DataFrame:
            return self._screen(snapshot, source, delivery.rows(source))

        def validate_tickets() -> DataFrame | None:
            return (
                materialize(validate_source(TICKETS))
                if TICKETS in pending_sources
                else None
            )

        with recorded_run(self.warehouse, HOURLY_RUN) as started_at:
            audit_columns = {
                "started_at": started_at,
                "is_whole_file": F.lit(delivery.has_whole_files),
            }

            def validate_and_store(source: Source) -> None:
                self._store(source, validate_source(source), progress, audit_columns)

            # Tickets are validated concurrently with the other tasks, but must be stored after the orders.
            other_tasks = [
                partial(validate_and_store, source)
                for source in pending_sources
                if source != TICKETS
            ]
            other_tasks.append(
                partial(self._set_aside, delivery, progress, audit_columns)
            )
            tickets_df, *_ = run_concurrently(
                self.warehouse.spark, validate_tickets, *other_tasks
            )
            self._make_up_for_retries(ORDERS)
            if tickets_df is not None:
                self._store(TICKETS, tickets_df, progress, audit_columns)
            self._make_up_for_retries(TICKETS)

    def rerun(self, delivery: Delivery) -> None:
        """Reload folders after a file correction, then promote orphan tickets that were only missing its orders.

        The tables and the log end up as if the file had been correct from the start.
        """
        self.load(delivery)
        snapshot = self.warehouse.snapshot()
        if snapshot.is_empty(ORPHAN_TICKETS):
            return
        orphans_df = snapshot.read(ORPHAN_TICKETS).withColumn(
            "promoted_on", F.lit(None).cast("date")
        )
        routed_df = materialize(self._route(snapshot, TICKETS, orphans_df))
        if (promoted_df := routed_df.filter(~is_orphan())).isEmpty():
            return
        counts_df = promoted_df.groupBy(
            *snapshot.scope, FOLDER_HOUR, F.lit(TICKETS.name).alias("source")
        ).count()
        adjustments = {
            "rows_loaded": F.col("count"),
            "rows_parked": -F.col("count"),
            "is_whole_file": F.lit(False),
        }
        log_df = union_all(
            [snapshot.read(HOURLY_LOG).limit(0), counts_df.withColumns(adjustments)]
        )
        self.warehouse.publish(
            *build_promotion_changes(snapshot, TICKETS, routed_df),
            TableChange(HOURLY_LOG, log_df),
        )

    def _screen(self, snapshot: Snapshot, source: Source, rows: DataFrame) -> DataFrame:
        """Validate a source's rows and, if its keys are tracked, check them against the full key history.

        Most keys occur only once. Those rows cannot be duplicates or redeliveries, so validating them needs no shuffle.
        """
        file_keys = [*snapshot.scope, FOLDER_HOUR]
        key_columns = [*snapshot.scope, source.key]
        if source not in SEEN_KEYS:
            return with_payload(validate(rows, source, self.rules, file_keys), source)
        dedup_keys = key_columns if self.drop_repeats else [*key_columns, FOLDER_HOUR]

        def validate_against_history(
            df: DataFrame, seen_keys_df: DataFrame
        ) -> DataFrame:
            validated_df = validate(df, source, self.rules, file_keys)
            return reject_redelivered_rows(
                validated_df, seen_keys_df, dedup_keys, f"{REPEATED}:{source.key}"
            )

        seen_keys_df = snapshot.matching(SEEN_KEYS[source], rows).select(
            *key_columns, FOLDER_HOUR
        )
        if rows.count() <= MOST_SHUFFLED_ROWS:
            return with_payload(validate_against_history(rows, seen_keys_df), source)
        seen_keys_df = materialize(seen_keys_df)
        unique_df, candidates_df = split_duplicate_candidates(
            rows, seen_keys_df, key_columns
        )
        unique_df = validate(
            unique_df,
            source,
            self.rules,
            file_keys,
            find_duplicate_keys(unique_df.limit(0), source, file_keys),
        )
        return with_payload(
            unique_df.withColumn("is_new", is_clean()).unionByName(
                validate_against_history(candidates_df, seen_keys_df)
            ),
            source,
        )

    def _store(
        self,
        source: Source,
        validated_df: DataFrame,
        progress: Progress | None,
        audit_columns: dict[str, Column],
    ) -> None:
        """Publish one source's facts, orphans, keys, quarantine rows and log entries in a single commit."""
        snapshot = self.warehouse.snapshot()
        started_at = audit_columns["started_at"]
        classified_df = materialize(self._decide_fates(snapshot, source, validated_df))
        output_df = classified_df.withColumns(
            {
                "promoted_on": F.lit(None),
                "is_loaded": F.col("fate") == LOADED,
                "row_timestamp": started_at,
                "rejected_at": started_at,
            }
        )
        self.warehouse.publish(
            *(
                TableChange(table, output_df.filter(F.col("fate").isin(*statuses)))
                for table, statuses in _get_target_tables(source)
            ),
            add_bad_rows(
                snapshot,
                build_quarantine_rows(
                    classified_df, source, snapshot.scope, FOLDER_HOUR
                ),
            ),
            TableChange(
                HOURLY_LOG,
                _build_file_log(classified_df, source, snapshot.scope).withColumns(
                    audit_columns
                ),
            ),
            progress=_step(progress, source.name),
        )

    def _decide_fates(
        self, snapshot: Snapshot, source: Source, validated_df: DataFrame
    ) -> DataFrame:
        """Add each row's status as `fate` and keep only the columns that the target tables need."""
        df = validated_df
        status = F.when(F.col("first_rule") == REPEATED, REPEATED).when(
            ~is_clean(), REJECTED
        )
        if source in FACT_TABLES:
            typed_df = to_stored_types(validated_df, source)
            facts_df = (
                build_order_facts(typed_df, self.rules.promise_minutes)
                if source == ORDERS
                else build_ticket_facts(typed_df)
            )
            df = self._route(snapshot, source, facts_df)
            status = status.when(
                F.col("is_new"), F.when(is_orphan(), PARKED).otherwise(LOADED)
            )
        elif source in SEEN_KEYS:
            status = status.when(F.col("is_new"), RECORDED)
        target_columns = (table.columns for table, _ in _get_target_tables(source))
        required_columns = {*snapshot.scope, source.key, *_VALIDATION_COLUMNS}.union(
            *target_columns
        )
        selected_columns = [name for name in df.columns if name in required_columns]
        return df.select(*selected_columns, status.otherwise(SKIPPED).alias("fate"))

    def _route(
        self, snapshot: Snapshot, source: Source, facts_df: DataFrame
    ) -> DataFrame:
        """Add the surrogate keys and the orphan flags."""
        parents = ParentDimensions(
            self.dimensions.snapshot() if self.dimensions else snapshot
        )
        as_of = (
            effective_batch_date(FOLDER_HOUR)
            if self.timing == VisibilityPolicy.AS_IT_HAPPENED
            else None
        )
        if source == ORDERS:
            return route_orders(facts_df, parents, as_of)
        order_is_loaded = {
            VisibilityPolicy.ALL_AT_ONCE: F.isnotnull("order_folder_hour"),
            VisibilityPolicy.FOLDER_BY_FOLDER: F.col("order_folder_hour")
            <= F.col(FOLDER_HOUR),
            VisibilityPolicy.AS_IT_HAPPENED: F.col("order_loaded_at")
            <= F.col(FOLDER_HOUR),
        }
        return route_tickets(
            attach_order(facts_df, snapshot),
            parents,
            order_is_loaded[self.timing],
            as_of,
        )

    def _make_up_for_retries(self, source: Source) -> None:
        """During a replay, run the orphan retries of the daily batches that were already applied."""
        snapshot = self.warehouse.snapshot()
        if self.timing == VisibilityPolicy.AS_IT_HAPPENED and not snapshot.is_empty(
            LEDGER
        ):
            batch_dates = complete_dates(snapshot.read(LEDGER), snapshot.scope)
            OrphanRetry(self.warehouse, batch_dates, replay=True).retry(source)

    def _set_aside(
        self,
        delivery: Delivery,
        progress: Progress | None,
        audit_columns: dict[str, Column],
    ) -> None:
        """Quarantine and log bad files. Also log missing files, unless they already have a log entry."""
        snapshot = self.warehouse.snapshot()
        progress = _step(progress, "files")
        if delivery.unusable is None or snapshot.has_reached(progress):
            return
        logged_df = snapshot.read(HOURLY_LOG).select(
            *snapshot.scope, FOLDER_HOUR, "source"
        )
        exclusions_df = logged_df.withColumn("outcome", F.lit(NOT_FOUND))
        zero_counts = dict.fromkeys(
            ("rows_clean", "rows_repeated", "rows_loaded", "rows_parked", "rows_new"),
            F.lit(0),
        )
        new_entries_df = delivery.unusable.join(
            exclusions_df, exclusions_df.columns, "left_anti"
        ).withColumns(
            {**zero_counts, **audit_columns, "rows_rejected": F.col("rows_in")}
        )
        changes = add_bad_files(snapshot, delivery.bad_files), TableChange(
            HOURLY_LOG, new_entries_df
        )
        self.warehouse.publish(*changes, progress=progress)


def _get_target_tables(source: Source) -> list[tuple[Table, tuple[str, ...]]]:
    """Return the target tables for a source's new rows, each paired with the row statuses it receives."""
    targets = (
        (FACT_TABLES, (LOADED,)),
        (ORPHAN_TABLES, (PARKED,)),
        (SEEN_KEYS, _NEW_ROW_STATUSES),
    )
    return [
        (tables[source], statuses) for tables, statuses in targets if source in tables
    ]


def _step(progress: Progress | None, name: str) -> Progress | None:
    return progress.of(name) if progress else None


def _build_file_log(rows: DataFrame, source: Source, scope: Sequence[str]) -> DataFrame:
    """Aggregate row counts per file. Redelivered rows are quarantined but count as clean, since their data is valid."""
    return rows.groupBy(*scope, FOLDER_HOUR).agg(
        F.lit(source.name).alias("source"),
        F.lit(OK).alias("outcome"),
        F.count("*").alias("rows_in"),
        F.count_if(F.col("fate") != REJECTED).alias("rows_clean"),
        *(
            F.count_if(F.col("fate") == status).alias(f"rows_{status}")
            for status in (REJECTED, REPEATED, LOADED, PARKED)
        ),
        F.count_if(F.col("fate").isin(*_NEW_ROW_STATUSES)).alias("rows_new"),
    )
