"""Operational monitoring reports built from the tables that the jobs write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_counts, sum_money, safe_divide
from tiffin.functions.times import as_date
from tiffin.model import tables
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import CUSTOMERS, ORDERS, TICKETS
from tiffin.operators.facts import loaded_at
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.ledger import FAILED, folder_states
from tiffin.operators.ordering import last_per_key
from tiffin.sources.delivery import OK
from tiffin.storage.warehouse import Snapshot


def fact_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the outcome (`direct`, `retried` or `parked`) and load time of each ingested order and ticket."""
    outcomes = []
    for source in (ORDERS, TICKETS):
        fact_cols = [
            F.lit(source.name).alias("source"),
            F.col(source.key).alias("fact_id"),
            FOLDER_HOUR,
        ]
        outcome = (
            F.when(F.isnull("promoted_on"), "direct")
            .otherwise("retried")
            .alias("outcome")
        )
        outcomes.append(
            snapshot.read(tables.FACT_TABLES[source]).select(
                *fact_cols, outcome, loaded_at().alias("loaded_at")
            )
        )
        outcomes.append(
            snapshot.read(tables.ORPHAN_TABLES[source]).select(
                *fact_cols, F.lit("parked").alias("outcome")
            )
        )
    return union_all(outcomes)


def order_stores_by_date(snapshot: Snapshot) -> DataFrame:
    """Count order rows in the fact, orphan and quarantine tables by arrival date."""
    run_date = as_date(FOLDER_HOUR).alias("run_date")
    store = F.col("store")
    dfs_by_store = {
        "fact": snapshot.read(tables.FACT_ORDERS).select(run_date, "order_amount"),
        "orphan": snapshot.read(tables.ORPHAN_ORDERS).select(run_date),
        "quarantine": snapshot.read(tables.BAD_ROWS)
        .filter(F.col("source") == ORDERS.name)
        .select("run_date"),
    }
    combined = union_all(
        df.withColumn("store", F.lit(name)) for name, df in dfs_by_store.items()
    )
    counts = (F.count_if(store == name).alias(f"{name}_rows") for name in dfs_by_store)
    return combined.groupBy("run_date").agg(
        *counts, sum_money("order_amount").alias("fact_amount")
    )


def versions_by_start(snapshot: Snapshot, sources: Sequence[Source]) -> DataFrame:
    """Summarize SCD Type 2 versions and PII vault inserts by source and start date."""
    dfs = []
    for source in sources:
        source_col = F.lit(source.name).alias("source")
        versions = snapshot.read(*tables.versions(source))
        vault_records = snapshot.read(tables.vault(source))
        dfs.append(versions.select(source_col, "start_date", "end_date", "is_current"))
        dfs.append(
            vault_records.select(
                source_col, F.col("stored_on").alias("start_date"), "pii_sk"
            )
        )
    return (
        union_all(dfs)
        .groupBy("source", "start_date")
        .agg(
            F.count("is_current").alias("versions"),
            F.count_if("is_current").alias("current_versions"),
            sum_counts(F.datediff("end_date", "start_date") + 1).alias("closed_days"),
            F.count("pii_sk").alias("vault_rows"),
        )
    )


def _retry_outcomes(
    before: Snapshot, after: Snapshot, source: Source, *fact_cols: str
) -> DataFrame:
    """Return the orphan rows of the `before` snapshot with their status in the `after` snapshot."""
    orphans = before.read(tables.ORPHAN_TABLES[source]).drop("unmatched_fk_count")
    promoted = after.read(tables.FACT_TABLES[source]).filter(F.isnotnull("promoted_on"))
    promoted = promoted.select(source.key, "promoted_on", *fact_cols)
    remaining = after.read(tables.ORPHAN_TABLES[source]).select(
        source.key, "rejection_reason", "unmatched_fk_count"
    )
    outcomes = union_all([promoted, remaining]).withColumnRenamed(
        "rejection_reason", "reason_after"
    )
    compared = orphans.withColumnRenamed("rejection_reason", "reason_before").join(
        outcomes, source.key
    )
    return compared.withColumn("promoted", F.isnotnull("promoted_on")).fillna(
        0, ["unmatched_fk_count"]
    )


def retried_orders(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each orphan order's retry outcome, looking up the segment by its assigned customer surrogate key."""
    segments = after.read(tables.member_table(CUSTOMERS)).select(
        "customer_sk", "segment_id"
    )
    return lookup(
        _retry_outcomes(before, after, ORDERS, "customer_sk"), segments, "customer_sk"
    ).select(
        "order_id",
        "promoted",
        "reason_before",
        "reason_after",
        "unmatched_fk_count",
        "order_amount",
        "segment_id",
    )


def retried_tickets(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each orphan ticket's retry outcome."""
    return _retry_outcomes(before, after, TICKETS, "region_id").select(
        "ticket_id",
        "order_id",
        "promoted",
        "reason_before",
        "reason_after",
        "region_id",
        "refund_amount",
    )


def orders_added(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the orders ingested into the fact or orphan table between two snapshots."""
    order_tables = (tables.FACT_ORDERS, tables.ORPHAN_ORDERS)
    added = after.read(*order_tables).join(
        before.read(*order_tables), [*after.scope, "order_id"], "left_anti"
    )
    is_parked = F.isnotnull("rejected_at").alias("is_parked")
    return added.select(
        *after.scope, "order_id", FOLDER_HOUR, "status", "order_amount", is_parked
    )


def daily_files(snapshot: Snapshot) -> DataFrame:
    """Return the log record of the latest load attempt for each daily file."""
    file_keys = [*snapshot.scope, BATCH_DATE, "source"]
    return last_per_key(
        snapshot.read(tables.DAILY_LOG), file_keys, ["started_at"]
    ).drop("started_at")


def hourly_files(snapshot: Snapshot) -> DataFrame:
    """Return one row per hourly file, with its latest read metrics and write counts summed over all attempts.

    Reruns therefore leave the result unchanged, and a row released from quarantine moves from rejected to clean.
    """
    read_metrics = F.struct("outcome", "rows_in", "rows_clean", "rows_repeated")
    attempts_by_file = snapshot.read(tables.HOURLY_LOG).groupBy(
        *snapshot.scope, FOLDER_HOUR, "source"
    )
    totals = attempts_by_file.agg(
        F.max_by(read_metrics, F.struct("is_whole_file", "started_at")).alias("last"),
        *(
            F.sum(name).alias(name)
            for name in ("rows_new", "rows_loaded", "rows_parked")
        ),
    )
    rows_clean = F.greatest(
        "last.rows_clean", F.col("rows_new") + F.col("last.rows_repeated")
    )
    rows_in = F.greatest("last.rows_in", rows_clean)
    return totals.select(
        *snapshot.scope,
        FOLDER_HOUR,
        "source",
        "last.outcome",
        rows_in.alias("rows_in"),
        rows_clean.alias("rows_clean"),
        (rows_in - rows_clean).alias("rows_rejected"),
        "last.rows_repeated",
        "rows_loaded",
        "rows_parked",
    )


def fact_counts_by_folder(snapshot: Snapshot) -> DataFrame:
    """Count the currently loaded and orphaned orders and tickets for each processed hourly folder."""
    folder_keys = [*snapshot.scope, FOLDER_HOUR]
    tables_by_store = {
        f"{source.name}_{status}": tables_by_source[source]
        for source in (ORDERS, TICKETS)
        for status, tables_by_source in (
            ("loaded", tables.FACT_TABLES),
            ("parked", tables.ORPHAN_TABLES),
        )
    }
    dfs = (
        snapshot.read(table).select(*folder_keys, F.lit(name).alias("store"))
        for name, table in tables_by_store.items()
    )
    combined = union_all([*dfs, snapshot.read(tables.HOURLY_LOG).select(*folder_keys)])
    return combined.groupBy(*folder_keys).agg(
        *(F.count_if(F.col("store") == name).alias(name) for name in tables_by_store)
    )


def incidents(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    """Return alerts for failed runs, batches whose latest attempt failed and files whose latest outcome is not OK."""
    scope = snapshot.scope

    def to_incidents(
        df: DataFrame,
        incident_type: Column,
        time_col: str,
        detail_col: str,
        *scope_cols: str,
    ) -> DataFrame:
        incident_cols = {
            "incident": incident_type,
            "moment": F.col(time_col).cast("timestamp_ntz"),
            "detail": F.col(detail_col),
        }
        return df.withColumns(incident_cols).select(*incident_cols, *scope_cols)

    failed_batches = folder_states(snapshot.read(tables.LEDGER), scope).filter(
        F.col("last_status") == FAILED
    )
    incident_dfs = [
        to_incidents(
            runs.filter(F.isnotnull("error")),
            F.lit("RUN_FAILED"),
            "started_at",
            "error",
        ),
        to_incidents(
            failed_batches, F.lit("BATCH_FAILED"), BATCH_DATE, "last_reason", *scope
        ),
    ]
    for files, folder_col in (
        (daily_files(snapshot), BATCH_DATE),
        (hourly_files(snapshot), FOLDER_HOUR),
    ):
        incident_dfs.append(
            to_incidents(
                files.filter(F.col("outcome") != OK),
                F.col("outcome"),
                folder_col,
                "source",
                *scope,
            )
        )
    return union_all(incident_dfs)


def throughput(
    snapshot: Snapshot, runs: DataFrame, budget_seconds: Mapping[str, float]
) -> DataFrame:
    """Return volume and throughput per run, including failed runs, and flag those over their job's time budget."""

    def read_file_log(
        table: tables.Table, folder_col: str, row_count_col: str
    ) -> DataFrame:
        log_cols = [
            F.col(folder_col).cast("timestamp_ntz").alias("folder"),
            F.col(row_count_col).alias("rows_in"),
            "rows_clean",
        ]
        return snapshot.read(table).select("started_at", *log_cols)

    file_logs = read_file_log(tables.HOURLY_LOG, FOLDER_HOUR, "rows_in").union(
        read_file_log(tables.DAILY_LOG, BATCH_DATE, "rows_read")
    )
    volumes = file_logs.groupBy("started_at").agg(
        F.min("folder").alias("first_folder"),
        F.max("folder").alias("last_folder"),
        F.count_if(F.col("rows_in") > 0).alias("files"),
        F.sum("rows_in").alias("rows_in"),
        safe_divide(F.sum("rows_clean") * 100, F.sum("rows_in")).alias(
            "acceptance_pct"
        ),
    )
    budget = F.coalesce(
        *(
            F.when(F.col("job") == job, float(seconds))
            for job, seconds in budget_seconds.items()
        )
    )
    throughput_cols = {
        "rows_per_second": safe_divide("rows_in", "seconds"),
        "budget_seconds": budget,
        "is_behind": F.col("seconds") > budget,
    }
    return (
        runs.join(volumes, "started_at", "left")
        .fillna(0, ["files", "rows_in"])
        .withColumns(throughput_cols)
    )
