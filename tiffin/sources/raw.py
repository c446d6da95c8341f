"""Raw archive of all delivered data: one Parquet table per source, with each row tagged by its folder."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE, Source
from tiffin.model.registry import (
    CODE_LISTS,
    ORDER_PARENTS,
    SITE_DAILY_SOURCES,
    get_source,
)
from tiffin.operators.frames import union_all
from tiffin.operators.ledger import distinct_dates
from tiffin.operators.ordering import last_per_key
from tiffin.operators.parents import key_history
from tiffin.operators.rules import STRICT_RULES, RuleSet
from tiffin.operators.validation import accepted_rows, filter_clean_rows, validate
from tiffin.sources.delivery import BatchFolders, FolderSelector, Delivery, all_of_them
from tiffin.sources.landing import FILES_SCHEMA
from tiffin.storage.files import read_file_stream, escape_glob, stream_new_files

LOOKUPS_SCHEMA = (
    "seq_no bigint, batch_date date, list_name string, code_id bigint, code_name string, country string, "
    "timezone string, discount_pct double, priority_support string, priority_code string, "
    "sla_first_response_min bigint, sla_resolution_min bigint"
)
LEDGER_SCHEMA = (
    "seq_no bigint, site string, batch_date date, status string, reason string"
)


def get_source_for_path(path: str) -> Source:
    """Return the source for the path of a raw table or of a Parquet file inside it."""
    return get_source(re.findall(r"/raw_(\w+)\.parquet", path)[-1])


@dataclass(frozen=True)
class RawTables:
    """Reader for the `raw_<source>.parquet` tables in one folder. Code lists share `raw_lookups.parquet`.

    A table is a single file or a directory, optionally partitioned by its folder column. Producers
    must add all of a source's rows for one folder atomically, as a single file or as a partition
    renamed into place, so that no run sees a partial write.
    """

    spark: SparkSession
    folder: str

    def rows(self, source: Source) -> DataFrame:
        """Read all raw rows for a source."""
        if source not in CODE_LISTS:
            return self._read(f"raw_{source.name}", source.delivered_schema)
        key_col, name_col, *other_cols = source.columns
        codes_df = self._code_lists([source])
        return codes_df.selectExpr(
            "seq_no",
            BATCH_DATE,
            f"code_id AS {key_col}",
            f"code_name AS {name_col}",
            *other_cols,
        )

    def checked(self, source: Source, rules: RuleSet = STRICT_RULES) -> DataFrame:
        """Return all raw rows with the validation columns `first_rule` and `reasons`."""
        return validate(self.rows(source), source, rules)

    def clean(self, source: Source, as_delivered: bool = False) -> DataFrame:
        """Return the valid rows, cast to their storage types unless `as_delivered` is set."""
        return filter_clean_rows(self.rows(source), source, as_delivered=as_delivered)

    def accepted(self, source: Source, rules: RuleSet = STRICT_RULES) -> DataFrame:
        """Return the first valid row for each key."""
        return accepted_rows(self.rows(source), source, rules)

    def latest(self, source: Source) -> DataFrame:
        """Return the latest valid row for each key."""
        return last_per_key(self.clean(source), [source.key], source.arrival_order)

    def parent_histories(self) -> dict[Source, DataFrame]:
        """Return the `key_history` of each parent source that orders must reference."""
        return {
            source: key_history(self.rows(source), source) for source in ORDER_PARENTS
        }

    def batch_folders(
        self, sources: Sequence[Source], selector: FolderSelector = all_of_them
    ) -> DataFrame:
        """Return the distinct batch dates across the given sources, filtered by `selector`."""
        source_dfs = [
            self.rows(source) for source in sources if source not in CODE_LISTS
        ]
        if code_lists := [source for source in sources if source in CODE_LISTS]:
            source_dfs.append(self._code_lists(code_lists))
        return selector(
            union_all(df.select(BATCH_DATE) for df in source_dfs).distinct()
        )

    def all_batch_folders(self) -> DataFrame:
        """Return every distinct batch date with data, including dates with only unregistered code lists."""
        source_dfs = [
            *map(self.rows, SITE_DAILY_SOURCES),
            self._read("raw_lookups", LOOKUPS_SCHEMA),
        ]
        return union_all(df.select(BATCH_DATE) for df in source_dfs).distinct()

    def batch_dates(self, sources: Sequence[Source]) -> list[date]:
        return distinct_dates(self.batch_folders(sources))

    def open_batches(
        self, folders: BatchFolders, sources: Sequence[Source]
    ) -> Delivery:
        date_filter = F.col(BATCH_DATE).isin(list(folders.dates))
        return Delivery(sources, lambda source: self.rows(source).filter(date_filter))

    def delivery(self, sources: Sequence[Source]) -> Delivery:
        """Return the full history of the given sources as a single delivery."""
        return Delivery(sources, self.rows)

    def arrivals(self, sources: Sequence[Source]) -> DataFrame:
        """Stream the paths of new files. A single listing covers all sources to keep them in sync."""
        table_names = ",".join(f"raw_{source.name}.parquet" for source in sources)
        return stream_new_files(self.spark, f"{self.folder}/{{{table_names}}}").select(
            "path"
        )

    def delivery_of_files(self, paths: Sequence[str]) -> Delivery:
        """Build a delivery from specific raw table files, such as one micro-batch of `arrivals`."""
        paths_by_source: dict[Source, list[str]] = {}
        for path in paths:
            paths_by_source.setdefault(get_source_for_path(path), []).append(
                escape_glob(path)
            )

        def read_source_records(source: Source) -> DataFrame:
            table_name = f"raw_{source.name}.parquet"
            reader = self.spark.read.schema(source.delivered_schema)
            if f"/{table_name}/" in paths_by_source[source][0]:
                # The table is a directory, so Spark needs its root path for partition discovery.
                reader = reader.option("basePath", f"{self.folder}/{table_name}")
            return reader.parquet(*paths_by_source[source])

        return Delivery(list(paths_by_source), read_source_records)

    def landing_files(self) -> DataFrame:
        """Read the unparsed landing files from remote sites."""
        return self._read("landing_files", FILES_SCHEMA)

    def landing_stream(self) -> DataFrame:
        """Stream rows as they are added to `landing_files`."""
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return read_file_stream(
            self.spark,
            f"{self.folder}/{{landing_files.parquet}}",
            "parquet",
            FILES_SCHEMA,
        )

    def site_ledger(self) -> DataFrame:
        """Read the ledger of previous attempts to load the sites' batch folders."""
        return self._read("batch_ledger", LEDGER_SCHEMA)

    def _code_lists(self, sources: Sequence[Source]) -> DataFrame:
        list_names = [source.name for source in sources]
        return self._read("raw_lookups", LOOKUPS_SCHEMA).filter(
            F.col("list_name").isin(list_names)
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
