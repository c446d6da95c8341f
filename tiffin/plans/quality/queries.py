"""Queries that validate raw rows, quarantine invalid ones and measure data quality per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs.quarantine import add_bad_rows, build_quarantine_rows
from tiffin.jobs.staging import cast_and_report_type_errors, quarantine_orphans
from tiffin.marts import complaints, loading, quality
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import (
    AGENTS,
    CUSTOMERS,
    DRIVERS,
    ENTITIES,
    HOURLY_SOURCES,
    ORDERS,
    RESTAURANTS,
    SOURCES,
    TICKET_EVENTS,
    TICKETS,
    get_source,
)
from tiffin.model.tables import BAD_ROWS
from tiffin.operators.frames import union_all
from tiffin.operators.parents import known_keys
from tiffin.operators.rules import Settings
from tiffin.operators.validation import count_rows_per_file, stage
from tiffin.session import map_concurrently
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import Warehouse

LARGE_SOURCES = (*HOURLY_SOURCES, *ENTITIES)

# Proposed changes: lowercase emails, a fifth phone carrier prefix, wider bounds and a tighter delivery SLA.
PROPOSED_SETTINGS = Settings(
    email_form=r"[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9.-]+",
    phone_form=r"0(10|11|12|13|15)[0-9]{8}",
    agent_phone_form=r"(10|11|12|15)[0-9]{8}",
    min_rating=1.0,
    max_rating=5.5,
    max_rate=1.25,
    min_amount=-5.0,
    promise_minutes=40,
)


def _validate_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Return every source row with the validation stage it failed, if any, and the rejection reasons."""
    return (
        RawTables(spark, data_dir)
        .checked(source)
        .select("seq_no", source.key, stage().alias("stage"), "reasons")
    )


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every order for nulls, duplicates, unparseable timestamps and negative amounts."""
    return _validate_source(spark, data_dir, ORDERS)


def validate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every ticket for nulls, duplicates, unparseable timestamps and negative refunds."""
    return _validate_source(spark, data_dir, TICKETS)


def validate_ticket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every ticket event for nulls, duplicates and unparseable timestamps."""
    return _validate_source(spark, data_dir, TICKET_EVENTS)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every customer row for nulls, duplicates, malformed contact data and invalid dates."""
    return _validate_source(spark, data_dir, CUSTOMERS)


def validate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every driver row for nulls, duplicates, and invalid flags, phone numbers, ratings, rates and dates."""
    return _validate_source(spark, data_dir, DRIVERS)


def validate_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every agent row for nulls, duplicates, and invalid numbers, flags, contact data, rates and dates."""
    return _validate_source(spark, data_dir, AGENTS)


def validate_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every restaurant row for nulls, duplicates, and invalid numbers, flags, ratings and dates."""
    return _validate_source(spark, data_dir, RESTAURANTS)


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write rejected rows from the large sources to one quarantine table, with payloads and rejection reasons."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)
    snapshot = warehouse.snapshot()
    changes = (
        add_bad_rows(snapshot, build_quarantine_rows(raw.checked(source), source))
        for source in LARGE_SOURCES
    )
    quarantined_df = warehouse.publish(*changes).read(BAD_ROWS)
    return quarantined_df.select(
        "source",
        "seq_no",
        "run_date",
        "record_key",
        "first_rule",
        "rejection_reason",
        "payload",
    )


def quality_metrics_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per source, day, rule and column."""
    raw = RawTables(spark, data_dir)
    return quality.failures_by_rule(
        {source: raw.rows(source) for source in LARGE_SOURCES}
    )


def settings_change_impact(
    spark: SparkSession,
    data_dir: str,
    proposed: Settings = PROPOSED_SETTINGS,
    current: Settings = Settings(),
) -> DataFrame:
    """Dry-run the proposed patterns, bounds and delivery SLA, and list the rows they would affect."""
    raw = RawTables(spark, data_dir)
    rule_sets = (current.rule_set(), proposed.rule_set())
    sources = (ORDERS, TICKETS, *ENTITIES)
    return union_all(
        quality.rule_change_impact(raw.rows(source), source, *rule_sets)
        for source in sources
    )


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly files by day, counting received, valid and loadable rows."""
    raw = RawTables(spark, data_dir)
    row_counts_df = union_all(
        count_rows_per_file(raw.rows(source), source) for source in HOURLY_SOURCES
    )
    agent_keys_df = known_keys(raw.rows(AGENTS), AGENTS)
    return loading.daily_summary(
        row_counts_df,
        raw.accepted(ORDERS),
        raw.accepted(TICKETS),
        raw.parent_histories(),
        agent_keys_df,
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure referential integrity for each declared foreign key, whether or not it is enforced on load."""
    raw = RawTables(spark, data_dir)
    return quality.foreign_key_audit({source: raw.clean(source) for source in SOURCES})


def enforce_dimension_references(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return rows whose segment, category or team is not loaded yet, and stage the rest."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)

    def quarantine_source_orphans(source: Source) -> DataFrame:
        (foreign_key,) = source.enforced_keys
        parent = get_source(foreign_key.parent)
        clean_df = raw.clean(source, as_delivered=True)
        parent_keys_df = known_keys(raw.rows(parent), parent)
        return quarantine_orphans(
            warehouse, source, clean_df, foreign_key, parent_keys_df
        ).select(
            F.lit(source.name).alias("source"),
            "seq_no",
            BATCH_DATE,
            F.col(source.key).alias("record_key"),
            F.col(foreign_key.name).alias("parent_id"),
            "parent_known_from",
        )

    return union_all(
        map_concurrently(
            spark,
            quarantine_source_orphans,
            [source for source in ENTITIES if source.enforced_keys],
        )
    )


def target_type_violations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List valid values that exceed their target type's length or range, and cast and stage the remaining rows."""
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, root)

    def stage_and_report_violations(source: Source) -> DataFrame:
        violations_df = cast_and_report_type_errors(
            warehouse, source, raw.clean(source, as_delivered=True)
        )
        return violations_df.select(F.lit(source.name).alias("source"), "*")

    return union_all(
        map_concurrently(
            spark,
            stage_and_report_violations,
            (CUSTOMERS, RESTAURANTS, AGENTS, ORDERS, TICKETS),
        )
    )


def release_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rejected rows that pass under relaxed rules: undelivered orders and ticket-opening events."""
    raw = RawTables(spark, data_dir)
    return union_all(
        quality.released_rows(raw.rows(source), source).select(
            F.lit(source.name).alias("source"),
            "seq_no",
            F.col(source.key).alias("record_key"),
            FOLDER_HOUR,
            F.col(status_col).alias("status"),
            "is_new",
        )
        for source, status_col in (
            (ORDERS, "order_status"),
            (TICKET_EVENTS, "new_status"),
        )
    )


def find_redelivered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order, ticket and event records that were resent in a later hour, and report what changed."""
    raw = RawTables(spark, data_dir)
    return union_all(
        quality.redelivered_keys(raw.rows(source), source) for source in HOURLY_SOURCES
    )


def ticket_order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that are inconsistent with their order, or whose order has refunds exceeding its cost."""
    raw = RawTables(spark, data_dir)
    return complaints.find_ticket_order_mismatches(
        raw.accepted(ORDERS), raw.accepted(TICKETS)
    )


def reconcile_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order row counts and amounts by outcome: rejected, duplicate, orphaned or loaded."""
    raw = RawTables(spark, data_dir)
    return loading.order_reconciliation(raw.rows(ORDERS), raw.parent_histories())


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row arrival lag in hours, to determine how long a period must stay open for late data."""
    raw = RawTables(spark, data_dir)
    return quality.arrival_lags(
        {source: raw.accepted(source) for source in HOURLY_SOURCES}
    )


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the hourly sources per day: missing values and approximate distinct counts."""
    raw = RawTables(spark, data_dir)
    return union_all(
        quality.column_profile(raw.rows(source), source) for source in HOURLY_SOURCES
    )
