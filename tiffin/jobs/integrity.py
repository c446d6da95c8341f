"""Data integrity checks for a warehouse snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_counts
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import (
    AGENTS,
    CUSTOMERS,
    DRIVERS,
    ORDERS,
    RESTAURANTS,
    TICKETS,
)
from tiffin.model.tables import (
    FACT_ORDERS,
    FACT_TABLES,
    FACT_TICKETS,
    HOURLY_LOG,
    ORPHAN_TABLES,
    dimension_table,
    versions,
)
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.repeats import prefilter_by_keys
from tiffin.storage.warehouse import Snapshot

VIOLATION_COLUMNS = ("doubled_rows", "lost_rows", "dangling_rows")


def audit(snapshot: Snapshot, drop_repeats: bool = True) -> DataFrame:
    """Return one row each for orders and tickets, with `fact_rows`, `parked_rows` and three counts that must be 0.

    `doubled_rows` counts duplicates, `lost_rows` counts rows logged as ingested but missing from both the fact
    and orphan tables, and `dangling_rows` counts facts with a foreign key that has no match in the snapshot.
    If the hourly job runs with `drop_repeats` disabled, a key may be stored once per folder.
    """

    def read_surrogate_keys(source: Source) -> DataFrame:
        return snapshot.read(*versions(source)).select(source.surrogate_key)

    restaurants_df = snapshot.read(dimension_table(RESTAURANTS)).select(
        *snapshot.scope, RESTAURANTS.key
    )
    order_keys = [*snapshot.scope, ORDERS.key]
    orders_df = prefilter_by_keys(
        snapshot.read(FACT_ORDERS).select(*order_keys),
        snapshot.read(FACT_TICKETS),
        order_keys,
    ).distinct()
    dedup_scope = [*snapshot.scope, *([] if drop_repeats else [FOLDER_HOUR])]
    order_audit_df = _audit_source(
        snapshot,
        ORDERS,
        dedup_scope,
        read_surrogate_keys(CUSTOMERS),
        read_surrogate_keys(DRIVERS),
        restaurants_df,
    )
    return order_audit_df.union(
        _audit_source(
            snapshot, TICKETS, dedup_scope, read_surrogate_keys(AGENTS), orders_df
        )
    )


def _audit_source(
    snapshot: Snapshot, source: Source, dedup_scope: list[str], *parent_dfs: DataFrame
) -> DataFrame:
    dedup_keys = [*dedup_scope, source.key]
    facts_df = snapshot.read(FACT_TABLES[source]).withColumn("dangles", F.lit(False))
    for parent_df in parent_dfs:
        facts_df = lookup(
            facts_df, parent_df.withColumn("exists", F.lit(True)), parent_df.columns
        )
        facts_df = facts_df.withColumn(
            "dangles", F.col("dangles") | F.isnull("exists")
        ).drop("exists")
    stored_df = union_all(
        [
            facts_df.select(*dedup_keys, "dangles"),
            snapshot.read(ORPHAN_TABLES[source]).select(*dedup_keys),
        ]
    )
    key_counts_df = stored_df.groupBy(*dedup_keys).agg(
        F.count("*").alias("copies"),
        F.count("dangles").alias("facts"),
        F.count_if("dangles").alias("dangling"),
    )
    log_df = snapshot.read(HOURLY_LOG).filter(F.col("source") == source.name)
    ingested_counts_df = log_df.select(
        (F.col("rows_loaded") + F.col("rows_parked")).alias("taken_in")
    )
    return union_all([key_counts_df, ingested_counts_df]).agg(
        F.lit(source.name).alias("source"),
        sum_counts("facts").alias("fact_rows"),
        sum_counts(F.col("copies") - F.col("facts")).alias("parked_rows"),
        sum_counts(F.col("copies") - 1).alias("doubled_rows"),
        (sum_counts("taken_in") - F.count("copies")).alias("lost_rows"),
        sum_counts("dangling").alias("dangling_rows"),
    )
