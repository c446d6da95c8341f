"""Maintain the incidents table, which drives operator alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import start_of_day
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR
from tiffin.model.registry import HOURLY_SOURCES, SITE_DAILY_SOURCES
from tiffin.model.tables import INCIDENTS
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.ledger import FAILED
from tiffin.session import materialize
from tiffin.sources import landing
from tiffin.sources.delivery import MISSING_COLUMNS, NOT_FOUND
from tiffin.storage.upserts import read_current_rows, upsert
from tiffin.storage.warehouse import Warehouse

DAILY_RUN = "daily"
HOURLY_RUN = "hourly"
RUN_FAILED = "RUN_FAILED"
BATCH_FAILED = "BATCH_FAILED"


def upsert_incidents(warehouse: Warehouse, *incident_dfs: DataFrame) -> None:
    """Upsert new or changed incidents. Missing INCIDENTS columns are filled with nulls."""
    existing_df = read_current_rows(warehouse, INCIDENTS)
    upsert(
        warehouse,
        INCIDENTS,
        union_all([existing_df.limit(0), *incident_dfs])
        .select(*existing_df.columns)
        .subtract(existing_df),
    )


def get_ledger_incidents(ledger_df: DataFrame) -> DataFrame:
    """Return one incident per failed attempt at a site's batch: BATCH_FAILED if none followed, else RUN_FAILED."""
    batch_keys = ["site", BATCH_DATE]
    last_attempt_df = ledger_df.groupBy(*batch_keys).agg(
        F.max("seq_no").alias("last_seq_no")
    )
    return lookup(
        ledger_df.filter(F.col("status") == FAILED), last_attempt_df, batch_keys
    ).select(
        "site",
        F.lit(DAILY_RUN).alias("job"),
        start_of_day(BATCH_DATE).alias("folder_time"),
        "seq_no",
        F.when(F.col("seq_no") == F.col("last_seq_no"), BATCH_FAILED)
        .otherwise(RUN_FAILED)
        .alias("incident"),
        F.col("reason").alias("detail"),
    )


def get_file_incidents(classified_df: DataFrame) -> DataFrame:
    """Return one incident per invalid or missing file in a daily or hourly folder."""
    classified_df = materialize(classified_df.drop("content"))
    missing_columns = F.when(
        F.col("file_class") == MISSING_COLUMNS, F.array_join("missing_columns", ", ")
    )
    incident_dfs = []
    for job, folder_column, expected_sources in (
        (DAILY_RUN, BATCH_DATE, SITE_DAILY_SOURCES),
        (HOURLY_RUN, FOLDER_HOUR, HOURLY_SOURCES),
    ):
        files_df = classified_df.filter(F.isnotnull(folder_column))
        invalid_df = files_df.filter(landing.is_invalid_file()).withColumns(
            {"incident": F.col("file_class"), "detail": missing_columns}
        )
        missing_df = landing.find_missing_files(
            files_df, folder_column, expected_sources
        ).withColumn("incident", F.lit(NOT_FOUND))
        context_columns = {
            "job": F.lit(job),
            "folder_time": F.col(folder_column).cast("timestamp_ntz"),
        }
        incident_dfs.append(
            union_all([invalid_df, missing_df]).withColumns(context_columns)
        )
    return union_all(incident_dfs)
