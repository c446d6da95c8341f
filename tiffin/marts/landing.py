"""Reports on the landing zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import safe_divide
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR
from tiffin.model.registry import HOURLY_SOURCES, ORDERS, TICKETS
from tiffin.operators.frames import union_all
from tiffin.operators.joins import lookup
from tiffin.operators.ledger import pending_folders
from tiffin.session import materialize
from tiffin.sources.delivery import NOT_FOUND, OK
from tiffin.sources.landing import (
    filter_batch_files,
    filter_hourly_files,
    resolve_source_name,
)


def pending_batches(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the batch folders that have yet to be loaded, numbered per site in load order."""
    folders = (
        filter_batch_files(files)
        .groupBy("site", BATCH_DATE)
        .agg(F.count("*").alias("files"))
    )
    return pending_folders(folders, ledger, ["site"]).select(
        "site",
        BATCH_DATE,
        F.row_number()
        .over(Window.partitionBy("site").orderBy(BATCH_DATE))
        .alias("run_order"),
        "files",
        "last_status",
        "last_reason",
        "failed_attempts",
    )


def hour_file_routes(files: DataFrame) -> DataFrame:
    """Return the hourly job's action for each file in an hourly folder, plus a row per missing required file."""
    hourly_files = filter_hourly_files(files).select("site", FOLDER_HOUR, "file_name")
    action = (
        F.when(F.col("file_name").isin(ORDERS.file_name, TICKETS.file_name), "load")
        .when(resolve_source_name().isNotNull(), "validate_only")
        .otherwise("ignore")
    )
    required = [source.file_name for source in HOURLY_SOURCES]
    found = F.collect_set(F.when(F.col("file_name").isin(required), F.col("file_name")))
    missing_names = hourly_files.groupBy("site", FOLDER_HOUR).agg(
        F.array_except(F.lit(required), found).alias("names")
    )
    missing_files = missing_names.select(
        "site", FOLDER_HOUR, F.explode("names"), F.lit("missing")
    )
    routes = hourly_files.withColumn("action", action).union(missing_files)
    return routes.select(
        *hourly_files.columns, resolve_source_name().alias("source"), "action"
    )


def schema_drift(triaged_files: DataFrame) -> DataFrame:
    """Summarize missing and extra columns per source, with the affected file count, site count and date range."""
    schema_diffs = triaged_files.filter(F.col("records") > 0)
    schema_diffs = materialize(
        schema_diffs.select(
            "source", "site", "run_date", "missing_columns", "extra_columns"
        )
    )
    drifted_columns = union_all(
        schema_diffs.withColumn(
            "column_name", F.explode(f"{drift}_columns")
        ).withColumn("drift", F.lit(drift))
        for drift in ("missing", "extra")
    )
    drift_stats = drifted_columns.groupBy("source", "column_name", "drift").agg(
        F.count("*").alias("files"),
        F.count_distinct("site").alias("sites"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
    )
    with_file_totals = lookup(
        drift_stats, schema_diffs.groupBy("source").count(), "source"
    )
    return with_file_totals.withColumn(
        "file_share", safe_divide("files", "count")
    ).drop("count")


def hour_folder_totals(hourly_log: DataFrame) -> DataFrame:
    """Aggregate the hourly job's log by site and folder. Late-arriving files are not counted as missing."""
    is_received = F.col("outcome") != NOT_FOUND
    is_required = F.col("source").isin([source.name for source in HOURLY_SOURCES])
    required_found = F.size(
        F.collect_set(F.when(is_received & is_required, F.col("source")))
    )
    status_totals = [
        F.sum(
            F.when(F.col("source") == source.name, F.col(f"rows_{status}")).otherwise(0)
        ).alias(f"{source.name}_{status}")
        for source in (ORDERS, TICKETS)
        for status in ("loaded", "parked")
    ]
    return hourly_log.groupBy("site", FOLDER_HOUR).agg(
        F.count_if(is_received).alias("files"),
        F.count_if(is_received & (F.col("outcome") != OK)).alias("bad_files"),
        (len(HOURLY_SOURCES) - required_found).cast("bigint").alias("missing_files"),
        *(
            F.sum(name).alias(name)
            for name in ("rows_in", "rows_clean", "rows_rejected")
        ),
        *status_totals,
    )
