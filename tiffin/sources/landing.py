"""Classify and parse CSV and JSON landing files in `<site>/batch/<date>` and `<site>/stream/<date>/<hour>`.

Each file is a row (path, modified_at, content), so one Spark job can classify and parse thousands of
them, and a malformed file produces a row with an error status instead of raising an exception.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.parsing import read_time, map_from_dict
from tiffin.functions.times import as_date, timestamp_literal
from tiffin.model.fields import BATCH_DATE, FOLDER_HOUR, Source
from tiffin.model.registry import HOURLY_SOURCES, SITE_SOURCES
from tiffin.operators.frames import repartition_if_small
from tiffin.operators.joins import lookup
from tiffin.operators.ledger import pending_folders
from tiffin.session import materialize
from tiffin.sources import csv_text, json_text
from tiffin.sources.delivery import (
    BAD_PATH,
    EMPTY_FILE,
    FAILED_TO_READ,
    MISSING_COLUMNS,
    NOT_FOUND,
    OK,
    SCHEMA_NOT_FOUND,
    BatchFolders,
    FolderSelector,
    Delivery,
    all_of_them,
)

FILES_SCHEMA = "path string, modified_at timestamp_ntz, content string"
HOUR_FOLDER_KEYS = ("site", FOLDER_HOUR)

# A folder is considered complete after this long without a write.
SETTLING_SECONDS = 3

_BATCH_PATH_PATTERN = r"\A[^/]+/batch/\d{4}-\d\d-\d\d/[^/]+\z"
_HOUR_PATH_PATTERN = r"\A[^/]+/stream/\d{4}-\d\d-\d\d/\d\d/[^/]+\z"


def with_path_columns(files_df: DataFrame) -> DataFrame:
    """Add columns parsed from the path: site, file_name, batch_date or folder_hour, and run_date.

    The last three are null for files that are not directly inside a batch or hourly folder.
    """
    path = F.col("path")
    day, hour = (F.split_part(path, F.lit("/"), F.lit(position)) for position in (3, 4))
    parsed_df = files_df.withColumns(
        {
            "site": F.substring_index(path, "/", 1),
            "file_name": F.substring_index(path, "/", -1),
            BATCH_DATE: F.when(
                path.rlike(_BATCH_PATH_PATTERN), as_date(read_time(day))
            ),
            FOLDER_HOUR: F.when(
                path.rlike(_HOUR_PATH_PATTERN),
                read_time(F.concat(day, F.lit(" "), hour, F.lit(":00:00"))),
            ),
        }
    )
    return parsed_df.withColumn(
        "run_date", F.coalesce(BATCH_DATE, as_date(FOLDER_HOUR))
    )


def filter_batch_files(files_df: DataFrame) -> DataFrame:
    return with_path_columns(files_df).filter(F.isnotnull(BATCH_DATE))


def filter_hourly_files(files_df: DataFrame) -> DataFrame:
    return with_path_columns(files_df).filter(F.isnotnull(FOLDER_HOUR))


def get_folders_created_before(files_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the site and hour of each hourly folder with a file modified before `cutoff`."""
    return (
        filter_hourly_files(files_df)
        .filter(F.col("modified_at") < timestamp_literal(cutoff))
        .select(*HOUR_FOLDER_KEYS)
        .distinct()
    )


def resolve_source_name(sources: Sequence[Source] = SITE_SOURCES) -> Column:
    """Map `file_name` to its registered source name, or null if it is not registered."""
    return map_from_dict(
        "file_name", {source.file_name: source.name for source in sources}
    )


def with_source(files_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    return files_df.withColumn(
        "source", F.when(F.isnotnull("run_date"), resolve_source_name(sources))
    )


def inspect_and_classify_files(
    files_df: DataFrame, sources: Sequence[Source] = SITE_SOURCES
) -> DataFrame:
    """Add `source` and the `records` count to the output of `with_path_columns`, then apply `classify_files`."""
    with_source_df = with_source(files_df, sources)

    def get_content_for_format(file_format: str) -> Column:
        return F.when(
            F.isnotnull("source") & F.col("file_name").endswith(file_format),
            F.col("content"),
        )

    lines = F.col("_lines")
    object_keys = F.col("_objects")
    header = F.col("_header")
    parsed_df = with_source_df.withColumns(
        {
            "_lines": csv_text.records(get_content_for_format("csv")),
            "_objects": json_text.extract_object_keys(get_content_for_format("json")),
        }
    ).withColumn("_header", csv_text.parse_header(lines))

    def build_summary(columns: Column, record_count: Column) -> Column:
        return F.struct(
            columns.alias("columns"), record_count.cast("bigint").alias("records")
        )

    summary = F.when(
        csv_text.widest(lines) <= F.array_size(header),
        build_summary(header, F.array_size(lines) - 1),
    )
    summary = summary.when(
        object_keys.isNotNull(),
        build_summary(F.array_distinct(F.flatten(object_keys)), F.size(object_keys)),
    )
    # Expand the summary with a generator so that downstream filters do not parse the file again.
    return classify_files(
        parsed_df.select(*with_source_df.columns, F.inline_outer(F.array(summary))),
        sources,
    ).drop("columns")


def classify_files(summaries_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Classify files by `source`, `columns` and `records`. The last two are null for unparsable files.

    Adds the arrays `missing_columns` and `extra_columns`, and `file_class`: the first of BAD_PATH,
    SCHEMA_NOT_FOUND, FAILED_TO_READ, EMPTY_FILE and MISSING_COLUMNS that applies, otherwise OK.
    """
    required_columns = map_from_dict(
        "file_name",
        {source.file_name: ",".join(source.required_columns) for source in sources},
    )
    schema_diff_df = summaries_df.withColumns(
        {
            "missing_columns": F.array_except(
                F.split(required_columns, ","), "columns"
            ),
            "extra_columns": F.array_except("columns", F.split(required_columns, ",")),
        }
    )
    file_class = (
        F.when(F.isnull("run_date"), BAD_PATH)
        .when(F.isnull("source"), SCHEMA_NOT_FOUND)
        .when(F.isnull("records"), FAILED_TO_READ)
        .when(F.col("records") == 0, EMPTY_FILE)
        .when(F.size("missing_columns") > 0, MISSING_COLUMNS)
        .otherwise(OK)
    )
    return schema_diff_df.withColumn("file_class", file_class)


def read_records(triaged: DataFrame, source: Source) -> DataFrame:
    """Read a source's parsable files into string columns, with each record's position in its file as `seq_no`.

    Columns are resolved by name in each file. Missing columns are null and extra columns are dropped.
    """
    files_df = triaged.filter((F.col("source") == source.name) & (F.col("records") > 0))
    lineage_cols = ["path", "site", BATCH_DATE, FOLDER_HOUR]
    if source.file_format == "json":
        objects = json_text.parse_objects(F.col("content"), source.columns)
        records_df = files_df.select(
            *lineage_cols, F.posexplode(objects).alias("_index", "_record")
        )
        records_df = records_df.select("*", "_record.*")
    else:
        lines = F.col("_lines")
        files_df = files_df.withColumn("_lines", csv_text.records(F.col("content")))
        files_df = files_df.withColumn("_header", csv_text.parse_header(lines)).select(
            "*", get_column_positions(F.col("_header"), source)
        )
        data_lines = F.posexplode(F.slice(lines, 2, F.size(lines))).alias(
            "_index", "_record"
        )
        records_df = with_csv_values(
            files_df.select(*lineage_cols, "places", data_lines),
            F.col("_record"),
            source,
        )
    return records_df.select(
        *lineage_cols,
        (F.col("_index") + 1).cast("bigint").alias("seq_no"),
        *source.columns
    )


def get_column_positions(header: Column, source: Source) -> Column:
    """Return `places`, the 1-based position of each source column in a CSV header (0 if missing)."""
    return (
        F.array(*(F.array_position(header, name) for name in source.columns))
        .cast("array<int>")
        .alias("places")
    )


def with_csv_values(records_df: DataFrame, record: Column, source: Source) -> DataFrame:
    """Add a source's columns by parsing each CSV record, using the header positions in `places`."""
    fields = F.array(
        *(F.get("_fields", F.col("places")[i] - 1) for i in range(len(source.columns)))
    )
    parsed_df = records_df.withColumn("_fields", csv_text.fields(record))
    parsed_df = parsed_df.withColumn("_values", F.transform(fields, csv_text.value))
    return parsed_df.select(
        *records_df.columns,
        *(F.col("_values")[i].alias(name) for i, name in enumerate(source.columns))
    )


def is_invalid_file() -> Column:
    """Check whether a classified file has a registered name and a valid path but unusable content."""
    return F.col("file_class").isin(FAILED_TO_READ, EMPTY_FILE, MISSING_COLUMNS)


def file_rejection_reason(
    source: Column, file_class: Column, missing_columns: Column
) -> Column:
    """Format a file's rejection reason, for example `[orders][EMPTY_FILE] File is empty`."""
    detail = (
        F.when(file_class == FAILED_TO_READ, "Could not read file")
        .when(file_class == EMPTY_FILE, "File is empty")
        .otherwise(F.concat(F.lit("Missing: "), F.array_join(missing_columns, ", ")))
    )
    return F.format_string("[%s][%s] %s", source, file_class, detail)


def bad_files(triaged: DataFrame) -> DataFrame:
    """Return one quarantine row per invalid file, including its content."""
    reason = file_rejection_reason(
        F.col("source"), F.col("file_class"), F.col("missing_columns")
    )
    return triaged.filter(is_invalid_file()).select(
        "path",
        FOLDER_HOUR,
        "run_date",
        "source",
        reason.alias("rejection_reason"),
        F.coalesce("records", F.lit(0)).alias("rows_rejected"),
        "content",
    )


def find_missing_files(
    triaged: DataFrame, folder_col: str, expected: Sequence[Source]
) -> DataFrame:
    """Return the site, folder and `source` of each expected file that is missing from a folder."""
    missing_sources = F.array_except(
        F.lit([source.name for source in expected]), F.collect_set("source")
    )
    folders_df = triaged.groupBy("site", folder_col).agg(
        missing_sources.alias("lacking")
    )
    return folders_df.select("site", folder_col, F.explode("lacking").alias("source"))


def build_delivery(
    triaged: DataFrame,
    record_reader: Callable[[DataFrame, Source], DataFrame],
    quarantine_df: DataFrame,
    folder_col: str,
    sources: Sequence[Source],
    expected: Sequence[Source],
) -> Delivery:
    """Build a delivery that reads classified files with `record_reader` and reports missing `expected` sources per folder."""
    valid_df = triaged.filter(F.col("file_class") == OK)
    present_names = {
        row.source for row in valid_df.select("source").distinct().collect()
    }
    missing_df = find_missing_files(triaged, folder_col, expected).select(
        "*", F.lit(NOT_FOUND), F.lit(0)
    )
    rejected_df = triaged.filter(is_invalid_file()).select(
        "site",
        folder_col,
        "source",
        F.col("file_class").alias("outcome"),
        F.coalesce("records", F.lit(0)).alias("rows_in"),
    )

    @cache
    def read_source_records(source: Source) -> DataFrame:
        return materialize(
            record_reader(valid_df, source).select(
                "site", folder_col, "seq_no", *source.columns
            )
        )

    present_sources = [source for source in sources if source.name in present_names]
    return Delivery(
        present_sources,
        read_source_records,
        rejected_df.union(missing_df),
        quarantine_df,
    )


def _build_delivery_from_files(
    files_df: DataFrame,
    folder_col: str,
    sources: Sequence[Source],
    expected: Sequence[Source],
) -> Delivery:
    classified_df = materialize(inspect_and_classify_files(files_df, sources))
    return build_delivery(
        classified_df,
        read_records,
        bad_files(classified_df),
        folder_col,
        sources,
        expected,
    )


def build_hourly_delivery(
    files_df: DataFrame, sources: Sequence[Source] = SITE_SOURCES
) -> Delivery:
    """Build the hourly job's delivery from the files in hourly folders."""
    return _build_delivery_from_files(
        filter_hourly_files(files_df), FOLDER_HOUR, sources, expected=HOURLY_SOURCES
    )


@dataclass(frozen=True)
class LandingBatches:
    """Reader for the batch folders in a DataFrame of landing files, used by the daily job.

    Attributes:
        earlier_ledger: Load attempts that predate this warehouse. Folders it marks as complete are skipped.
    """

    files: DataFrame
    earlier_ledger: DataFrame | None = None

    def batch_folders(
        self, sources: Sequence[Source], selector: FolderSelector = all_of_them
    ) -> DataFrame:
        folders_df = selector(
            filter_batch_files(self.files).select("site", BATCH_DATE).distinct()
        )
        if self.earlier_ledger is None:
            return folders_df
        return pending_folders(folders_df, self.earlier_ledger, ["site"]).select(
            *folders_df.columns
        )

    def open_batches(
        self, folders: BatchFolders, sources: Sequence[Source]
    ) -> Delivery:
        files_df = filter_batch_files(repartition_if_small(self.files))
        selected_df = lookup(files_df, folders.rows, ["site", BATCH_DATE], "left_semi")
        return _build_delivery_from_files(
            selected_df, BATCH_DATE, sources, expected=sources
        )
