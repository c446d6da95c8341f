"""Queries that discover, classify and read landing files from remote sites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.jobs.incidents import (
    get_file_incidents,
    get_ledger_incidents,
    upsert_incidents,
)
from tiffin.jobs.quarantine import add_bad_files
from tiffin.marts import landing as reports
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import ORDERS, TICKETS
from tiffin.model.tables import BAD_FILES, INCIDENTS
from tiffin.operators.casting import to_stored_types
from tiffin.operators.frames import repartition_if_small
from tiffin.sources import landing
from tiffin.sources.delivery import MISSING_COLUMNS
from tiffin.sources.raw import RawTables
from tiffin.storage.upserts import read_current_rows
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.discovery import get_folders_created_since, track_hour_folders
from tiffin.streaming.queries import get_stateful_session

# Default start time for watching the landing area.
WATCH_START_TIME = datetime(2026, 1, 29)


def _files_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(RawTables(spark, data_dir).landing_files())


def _triage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.inspect_and_classify_files(
        landing.with_path_columns(_files_to_parse(spark, data_dir))
    )


def _read_hourly_records(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    files_df = landing.filter_hourly_files(_files_to_parse(spark, data_dir))
    classified_df = landing.inspect_and_classify_files(
        files_df.filter(F.col("file_name") == source.file_name), [source]
    )
    return landing.read_records(classified_df, source).withColumnRenamed(
        "seq_no", "record_no"
    )


def triage_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landing file as usable or unusable before loading its rows."""
    missing_columns = F.when(
        F.col("file_class") == MISSING_COLUMNS, F.array_join("missing_columns", ", ")
    )
    return _triage_files(spark, data_dir).select(
        "path",
        "file_class",
        "source",
        "records",
        missing_columns.alias("missing_columns"),
    )


def read_ticket_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ticket files into one DataFrame as strings, using each file's own header."""
    return _read_hourly_records(spark, data_dir, TICKETS).select(
        "path", "record_no", "site", FOLDER_HOUR, *TICKETS.columns
    )


def read_order_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order files into one typed DataFrame. Values that fail to parse or fit the target type become null."""
    typed_df = to_stored_types(_read_hourly_records(spark, data_dir, ORDERS), ORDERS)
    return typed_df.select("path", "record_no", *ORDERS.columns)


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending batch folders in load order."""
    raw = RawTables(spark, data_dir)
    return reports.pending_batches(raw.landing_files(), raw.site_ledger())


def discover_hour_folders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = WATCH_START_TIME,
) -> DataFrame:
    """Watch the landing area and list the distinct hour folders created from `since` onward."""
    raw = RawTables(get_stateful_session(spark), data_dir)
    warehouse = Warehouse(spark, root)
    track_hour_folders(raw.landing_stream(), warehouse).awaitTermination()
    return get_folders_created_since(warehouse, since)


def route_hour_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file in an hour folder is routed and which required files are missing."""
    return reports.hour_file_routes(RawTables(spark, data_dir).landing_files())


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Idempotently quarantine whole files that are unreadable, empty or missing columns."""
    warehouse = Warehouse(spark, root)
    change = add_bad_files(
        warehouse.snapshot(), landing.bad_files(_triage_files(spark, data_dir))
    )
    return warehouse.publish(change).read(BAD_FILES).drop("rejected_at")


def operator_incidents(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert one incident for each failed site run or batch and each unusable or missing file."""
    warehouse = Warehouse(spark, root)
    ledger_df = RawTables(spark, data_dir).site_ledger()
    upsert_incidents(
        warehouse,
        get_ledger_incidents(ledger_df),
        get_file_incidents(_triage_files(spark, data_dir)),
    )
    return read_current_rows(warehouse, INCIDENTS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns dropped or added upstream, with the extent and first occurrence of each change."""
    return reports.schema_drift(_triage_files(spark, data_dir))
