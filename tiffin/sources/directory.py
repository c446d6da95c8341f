"""Directory-based landing area. Files are read in splits, regardless of their size."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import HOURLY_SOURCES, SOURCES
from tiffin.operators.frames import empty_frame, union_all
from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.session import map_concurrently, materialize
from tiffin.sources import json_text, landing, splits
from tiffin.sources.delivery import BatchFolders, FolderSelector, Delivery, all_of_them
from tiffin.storage.files import Folder, get_input_files, escape_glob, stream_new_files


@dataclass(frozen=True)
class LandingDirectory:
    """Reader for the files under `<root>/<site>/batch/<date>` and `<root>/<site>/stream/<date>/<hour>`.

    Attributes:
        copied_bytes: Maximum size of an invalid file whose content is copied into its quarantine row.
            Larger files are quarantined with null content and must be read from their path.
    """

    spark: SparkSession
    root: str
    copied_bytes: int = 64 << 20

    def arrivals(self, run_date: date | None = None) -> DataFrame:
        """Stream the `path` and `modificationTime` of new files in hourly folders, optionally for one date."""
        files_df = stream_new_files(
            self.spark, f"{self.root.rstrip('/')}/*/stream/{run_date or '*'}/*"
        )
        return files_df.select(self._relative(F.col("path")), "modificationTime")

    def folders(self, pattern: str) -> list[str]:
        """List the folders that match a glob pattern, relative to the root."""
        root = Folder(self.spark, self.root)
        prefix = f"{root.uri().rstrip('/')}/"
        return [uri.removeprefix(prefix) for uri in root.matches(pattern)]

    def hour_folders(self, run_date: date, hour: int | None = None) -> list[str]:
        return self.folders(
            f"*/stream/{run_date}/{'*' if hour is None else f'{hour:02d}'}"
        )

    def files(self, folders: Sequence[str]) -> DataFrame:
        """List the `path` and `modified_at` of the files in the given folders without opening them."""
        if not folders:
            return empty_frame(self.spark, "path string, modified_at timestamp_ntz")
        listing_df = self._scan(folders, "binaryFile")
        mtimes_df = listing_df.select(
            self._relative(F.col("path")),
            F.col("modificationTime").cast("timestamp_ntz"),
        )
        # Spark lists zero-byte files but returns no rows for them, and they must be reported as invalid.
        paths_df = get_input_files(listing_df).select(
            self._relative(_decode_uri(F.col("uri")))
        )
        return paths_df.join(mtimes_df.toDF("path", "modified_at"), "path", "left")

    def open_hours(
        self, folders: Sequence[str], selector: FolderSelector = all_of_them
    ) -> Delivery:
        """Build a delivery from the files in the given hourly folders, filtered by `selector`."""
        return self._open(
            folders,
            selector(landing.filter_hourly_files(self.files(folders))),
            FOLDER_HOUR,
            SOURCES,
            HOURLY_SOURCES,
        )

    def batch_folders(
        self, sources: Sequence[Source], selector: FolderSelector = all_of_them
    ) -> DataFrame:
        """Return the selected batch folders that contain a file. Unselected folders are not scanned."""

        def get_batch_folders(files_df: DataFrame) -> DataFrame:
            return (
                landing.filter_batch_files(files_df)
                .select("site", BATCH_DATE)
                .distinct()
            )

        placeholder_paths = "\0".join(
            f"{folder}/file" for folder in self.folders("*/batch/*")
        )
        placeholders_df = self.spark.range(1).select(
            F.explode(F.split(F.lit(placeholder_paths), "\0")).alias("path")
        )
        return get_batch_folders(
            self.files(_batch_paths(selector(get_batch_folders(placeholders_df))))
        )

    def open_batches(
        self, folders: BatchFolders, sources: Sequence[Source]
    ) -> Delivery:
        paths = _batch_paths(folders.rows)
        return self._open(
            paths,
            landing.filter_batch_files(self.files(paths)),
            BATCH_DATE,
            sources,
            sources,
        )

    def _open(
        self,
        paths: Sequence[str],
        files_df: DataFrame,
        folder_col: str,
        sources: Sequence[Source],
        expected: Sequence[Source],
    ) -> Delivery:
        with_source_df = materialize(landing.with_source(files_df, sources))
        present_names = {
            row.source for row in with_source_df.select("source").distinct().collect()
        }
        present_sources = [source for source in sources if source.name in present_names]
        formats = sorted({source.file_format for source in present_sources})

        def read_format(file_format: str) -> DataFrame:
            file_names = [
                source.file_name
                for source in present_sources
                if source.file_format == file_format
            ]
            return splits.FORMATS[file_format].records(
                self._pieces(paths, file_names, splits.FORMATS[file_format].separator)
            )

        records_by_format = dict(
            zip(formats, map_concurrently(self.spark, read_format, formats))
        )
        summary_dfs = [
            empty_frame(
                self.spark, "path string, columns array<string>, records bigint"
            )
        ]
        summary_dfs += [
            splits.FORMATS[file_format].outlines(records_by_format[file_format])
            for file_format in formats
        ]
        classified_df = materialize(
            landing.classify_files(
                lookup(with_source_df, union_all(summary_dfs), "path"), sources
            )
        )

        def read_source_records(valid_files_df: DataFrame, source: Source) -> DataFrame:
            source_files_df = valid_files_df.filter(F.col("source") == source.name)
            source_files_df = source_files_df.select(
                "path",
                "site",
                folder_col,
                "records",
                landing.get_column_positions(F.col("columns"), source),
            )
            records_df = lookup(
                records_by_format[source.file_format],
                broadcast_if_small(source_files_df),
                "path",
                "inner",
            )
            records_df = records_df.filter(
                "place BETWEEN 1 AND records"
            ).withColumnRenamed("place", "seq_no")
            if source.file_format == "csv":
                return landing.with_csv_values(records_df, F.col("record"), source)
            return records_df.select(
                "*", F.inline(json_text.parse_objects(F.col("record"), source.columns))
            )

        return landing.build_delivery(
            classified_df,
            read_source_records,
            self._bad_files(classified_df),
            folder_col,
            sources,
            expected,
        )

    def _pieces(
        self, folders: Sequence[str], file_names: Sequence[str], separator: str
    ) -> DataFrame:
        text_df = self._scan(
            folders,
            "text",
            lineSep=separator,
            pathGlobFilter=f"{{{','.join(file_names)}}}",
        )
        return text_df.select(
            self._relative(_decode_uri(F.col("_metadata.file_path"))),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("split"),
            "value",
        )

    def _bad_files(self, classified_df: DataFrame) -> DataFrame:
        """Build quarantine rows, rereading the folders that contain invalid files to get their content."""
        invalid_df = classified_df.filter(landing.is_invalid_file())
        folders = [
            row[0]
            for row in invalid_df.select(F.regexp_replace("path", r"/[^/]*\z", ""))
            .distinct()
            .collect()
        ]
        if not folders:
            return landing.bad_files(invalid_df.withColumn("content", F.lit("")))
        files_df = self._scan(folders, "binaryFile")
        within_size_limit = F.col("length") <= self.copied_bytes
        path = self._relative(F.col("path"))
        contents_df = files_df.filter(within_size_limit).select(
            path, F.make_valid_utf8(F.col("content").cast("string")).alias("content")
        )
        joined_df = lookup(
            invalid_df,
            union_all(
                [
                    contents_df,
                    files_df.filter(~within_size_limit).select(path, "length"),
                ]
            ),
            "path",
        )
        content = F.when(F.isnull("length"), F.coalesce("content", F.lit("")))
        return landing.bad_files(joined_df.withColumn("content", content))

    def _scan(
        self, folders: Sequence[str], file_format: str, **options: str
    ) -> DataFrame:
        paths = [escape_glob(f"{self.root.rstrip('/')}/{folder}") for folder in folders]
        return self.spark.read.load(
            paths, file_format, recursiveFileLookup=True, **options
        )

    def _relative(self, path: Column) -> Column:
        root = re.escape(Folder(self.spark, self.root).absolute_path().rstrip("/"))
        return F.regexp_replace(path, rf"\A[^/]*(?://[^/]*)?{root}/", "").alias("path")


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _batch_paths(folders_df: DataFrame) -> list[str]:
    """Collect the path of each batch folder to load, since Spark's readers need paths as a list."""
    return [
        f"{site}/batch/{batch_date}"
        for site, batch_date in folders_df.select("site", BATCH_DATE).collect()
    ]
