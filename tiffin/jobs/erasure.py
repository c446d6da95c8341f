"""Erase the PII of departed people. Their history remains in the dimensions, which contain no PII."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_counts
from tiffin.model.fields import BATCH_DATE, Source
from tiffin.model.tables import BAD_ROWS, ERASURES, member_table, vault
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.session import materialize
from tiffin.storage.warehouse import TableChange, Snapshot, Warehouse

ABSENT_DAYS = 3

log = logging.getLogger(__name__)


def detect_departures(
    df: DataFrame, source: Source, absent_days: int = ABSENT_DAYS
) -> DataFrame:
    """Return `last_seen_date` and a `departed` flag for each `person_id` in a source's rows, valid or not.

    A person has departed if they were last seen at least `absent_days` before the source's latest batch.
    """
    latest_batch_date = df.agg(F.max(BATCH_DATE)).scalar()
    by_person = df.groupBy(
        F.lit(source.name).alias("source"), F.col(source.key).alias("person_id")
    )
    last_seen_df = by_person.agg(F.max(BATCH_DATE).alias("last_seen_date")).dropna(
        subset="person_id"
    )
    return last_seen_df.withColumn(
        "departed", F.datediff(latest_batch_date, "last_seen_date") >= absent_days
    )


def erase_people(
    warehouse: Warehouse, people_df: DataFrame, sources: list[Source]
) -> list[str]:
    """Delete people, keyed by `source` and `person_id`, from the vault and quarantine, and log the row counts.

    Affected parts are rewritten. Superseded parts are deleted only if this run wrote them. The paths of those
    from earlier runs are returned, and their data remains until an operator removes them.
    """
    snapshot = warehouse.snapshot()
    person_keys = [*warehouse.scope, "source", "person_id"]
    pii_df = lookup(
        _get_pii_rows(snapshot, sources),
        people_df.select(*person_keys),
        person_keys,
        "semi",
    )
    erasures_df = materialize(
        pii_df.groupBy(*person_keys).agg(F.count("*").alias("rows_erased"))
    )
    if not erasures_df.isEmpty():
        record_keys_df = erasures_df.select(
            *warehouse.scope,
            "source",
            F.col("person_id").cast("string").alias("record_key")
        )
        changes = [
            TableChange(ERASURES, erasures_df),
            snapshot.exchanging(BAD_ROWS, record_keys_df),
        ]
        for source in sources:
            source_erasures_df = erasures_df.filter(
                F.col("source") == source.name
            ).withColumnRenamed("person_id", source.key)
            changes.append(
                snapshot.exchanging(
                    vault(source),
                    source_erasures_df.select(*warehouse.scope, source.key),
                )
            )
        warehouse.publish(*changes)

    stale_paths = [
        path
        for table in (BAD_ROWS, *map(vault, sources))
        for path in warehouse.discard_superseded(table)
    ]
    if stale_paths:
        log.warning(
            "Erased data may remain until these unlisted folders are removed: %s",
            ", ".join(stale_paths),
        )
    return stale_paths


def build_erasure_report(
    snapshot: Snapshot, people_df: DataFrame, sources: list[Source]
) -> DataFrame:
    """Report erased rows, remaining rows and dimension membership for each person from `detect_departures`."""
    member_dfs = (
        _tag_person_rows(snapshot.read(member_table(source)), source, "in_dimension")
        for source in sources
    )
    combined_df = union_all(
        [
            people_df,
            snapshot.read(ERASURES),
            _get_pii_rows(snapshot, sources),
            *member_dfs,
        ]
    )
    totals_df = combined_df.groupBy(*snapshot.scope, "source", "person_id").agg(
        F.max("last_seen_date").alias("last_seen_date"),
        F.bool_or("departed").alias("departed"),
        sum_counts("rows_erased").alias("rows_erased"),
        F.count("in_vault").alias("vault_rows"),
        F.count("in_quarantine").alias("quarantine_rows"),
        (F.count("in_dimension") > 0).alias("in_dimension"),
    )
    return totals_df.dropna(subset="last_seen_date")


def _get_pii_rows(snapshot: Snapshot, sources: list[Source]) -> DataFrame:
    """Return all stored rows that contain PII, from the quarantine and the vault."""
    quarantined_df = snapshot.read(BAD_ROWS).filter(
        F.col("source").isin([source.name for source in sources])
    )
    tag_columns = {
        "person_id": F.col("record_key").try_cast("bigint"),
        "in_quarantine": F.lit(True),
    }
    vault_dfs = (
        _tag_person_rows(snapshot.read(vault(source)), source, "in_vault")
        for source in sources
    )
    return union_all([quarantined_df.withColumns(tag_columns), *vault_dfs])


def _tag_person_rows(df: DataFrame, source: Source, flag_column: str) -> DataFrame:
    return df.withColumns(
        {
            "source": F.lit(source.name),
            "person_id": F.col(source.key),
            flag_column: F.lit(True),
        }
    )
