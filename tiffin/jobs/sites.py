"""Hourly job for remote sites, which have their own fact tables but share the central dimensions."""

from pyspark.sql import DataFrame

from tiffin.jobs.dimensions import load_dimensions
from tiffin.jobs.hourly import HourlyJob
from tiffin.model.registry import ENTITIES
from tiffin.operators.frames import repartition_if_small
from tiffin.operators.joins import lookup
from tiffin.sources.landing import (
    HOUR_FOLDER_KEYS,
    build_hourly_delivery,
    filter_hourly_files,
)
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import SITE_PARTITION_COLUMNS, Warehouse


def prepare_site_job(raw_tables: RawTables, root: str | None) -> HourlyJob:
    """Update the central dimensions and return the sites' hourly job, which does not deduplicate across folders."""
    site_warehouse = Warehouse(raw_tables.spark, root, SITE_PARTITION_COLUMNS)
    central_warehouse = Warehouse(raw_tables.spark, f"{site_warehouse.root}/central")
    load_dimensions(central_warehouse, raw_tables, ENTITIES)
    return HourlyJob(site_warehouse, dimensions=central_warehouse, drop_repeats=False)


def rerun_hours(job: HourlyJob, files_df: DataFrame, hours_df: DataFrame) -> None:
    """Reprocess the folders identified by `site` and `folder_hour`, using their current files."""
    job.rerun(
        build_hourly_delivery(
            lookup(
                filter_hourly_files(repartition_if_small(files_df)),
                hours_df,
                HOUR_FOLDER_KEYS,
                "semi",
            )
        )
    )
