"""Discover new hourly folders in the landing area without parsing their files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.times import timestamp_literal
from tiffin.model.fields import FOLDER_HOUR
from tiffin.model.tables import HOUR_FOLDERS
from tiffin.sources.landing import SETTLING_SECONDS, filter_hourly_files
from tiffin.storage.upserts import read_current_rows
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.queries import start_upsert_query


def track_hour_folders(
    files_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one summary row per hourly folder, regardless of file arrival order or batching."""
    folders_df = (
        filter_hourly_files(files_df)
        .groupBy("site", FOLDER_HOUR)
        .agg(
            F.min("modified_at").alias("created_at"),
            (
                F.max("modified_at") + F.expr(f"INTERVAL {SETTLING_SECONDS} SECONDS")
            ).alias("ready_at"),
            F.count("*").alias("files"),
            F.sum(F.octet_length("content")).alias("total_bytes"),
        )
    )
    return start_upsert_query(folders_df, warehouse, HOUR_FOLDERS, every)


def get_folders_created_since(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Return tracked folders created at or after `since`. Older folders are excluded even if they have new files."""
    return read_current_rows(warehouse, HOUR_FOLDERS).filter(
        F.col("created_at") >= timestamp_literal(since)
    )
