"""Read CSV and JSON records from disk in splits, so that no file has to fit in one task or column value.

Spark's text reader breaks CSV files at each line feed and JSON files at each closing brace. In most files each
fragment is one record and only needs to be numbered. Files with a separator inside quotes are instead
streamed through a sort to reassemble their fragments. The grammar is shared with `csv_text` and
`json_text`, so a file is classified the same way whether it is read from disk or from a table.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.joins import broadcast_if_small, lookup
from tiffin.session import materialize
from tiffin.sources import csv_text, json_text


class FileFormat(NamedTuple):
    """A format's record separator and its functions for assembling records and summarizing files."""

    separator: str
    records: Callable[[DataFrame], DataFrame]
    outlines: Callable[[DataFrame], DataFrame]


def csv_records(pieces: DataFrame) -> DataFrame:
    """Return each CSV `record` and its position `place` per `path`, with the header at 0. Empty lines are skipped."""
    records_df = _assemble_records(
        pieces, FORMATS["csv"].separator, csv_text.ends_in_quotes, skipped=("", "\r")
    )
    return records_df.withColumn("record", F.regexp_replace("text", r"\r\z", "")).drop(
        "text"
    )


def csv_outlines(records: DataFrame) -> DataFrame:
    """Return the `columns` and `records` count of each parsable CSV file."""
    record = F.col("record")
    summaries_df = records.groupBy("path").agg(
        F.flatten(
            F.collect_list(
                F.when(F.col("place") == 0, csv_text.parse_header(F.array(record)))
            )
        ).alias("columns"),
        (F.count("*") - 1).alias("records"),
        F.max(F.array_size(csv_text.fields(record))).alias("widest"),
        F.bool_and(csv_text.is_valid_record(record)).alias("is_sound"),
    )
    return summaries_df.filter(
        F.col("is_sound") & (F.col("widest") <= F.size("columns"))
    ).select("path", "columns", "records")


def json_records(pieces: DataFrame) -> DataFrame:
    """Return each JSON object as a one-element array in `record`, with its 1-based position `place` per `path`.

    An extra final row per file represents the end of the array.
    """
    records_df = _assemble_records(
        pieces, FORMATS["json"].separator, json_text.ends_in_quotes
    )
    text = F.col("text")
    is_first = F.col("place") == 0
    column_exprs = {
        "record": json_text.wrap_in_array(text, is_first),
        "ends_array": json_text.ends_array(text, is_first),
        "place": F.col("place") + 1,
    }
    return records_df.withColumns(column_exprs).drop("text")


def json_outlines(records: DataFrame) -> DataFrame:
    """Return the `columns` and `records` count of each parsable JSON file."""
    with_keys_df = records.withColumn(
        "names", F.flatten(json_text.extract_object_keys(F.col("record")))
    )
    summaries_df = with_keys_df.groupBy("path").agg(
        F.array_distinct(F.flatten(F.collect_set("names"))).alias("columns"),
        F.count("names").alias("records"),
        F.count("*").alias("pieces"),
        F.max_by("ends_array", "place").alias("is_closed"),
        # The reader silently drops a byte-order mark or a trailing brace, so only the byte count reveals them.
        (F.sum("bytes") == F.max("file_bytes") + 1).alias("is_whole"),
    )
    return summaries_df.filter(
        "is_closed AND is_whole AND records = pieces - 1"
    ).select("path", "columns", "records")


FORMATS = {
    "csv": FileFormat("\n", csv_records, csv_outlines),
    "json": FileFormat("}", json_records, json_outlines),
}


def _assemble_records(
    pieces: DataFrame,
    separator: str,
    ends_in_quotes: Callable[[Column], Column],
    skipped: tuple[str, ...] = (),
) -> DataFrame:
    """Assemble and number records from fragments (`path`, `file_bytes`, `split`, `value`) given in file order."""
    text = F.make_valid_utf8("value")
    pieces = materialize(
        pieces.select(
            "path",
            "file_bytes",
            "split",
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length("value") + len(separator)).cast("bigint").alias("bytes"),
            text.alias("text"),
            ends_in_quotes(text).alias("opens"),
        )
    )
    is_record = ~F.col("text").isin(*skipped)
    numbered_df = pieces.filter(is_record).withColumn(
        "number", F.monotonically_increasing_id()
    )
    splits_df = numbered_df.groupBy("path", "split").agg(
        F.count("*").alias("pieces"),
        F.max("number").alias("last"),
        F.bool_or("opens").alias("opens"),
    )
    file_window = Window.partitionBy("path")
    splits_df = broadcast_if_small(
        splits_df.select(
            "path",
            "split",
            (
                F.sum("pieces").over(file_window.orderBy("split")) - F.col("last") - 1
            ).alias("shift"),
            F.bool_or("opens").over(file_window).alias("is_tangled"),
        )
    )

    output_cols = ("path", "file_bytes", "bytes", "text")
    unfragmented_df = lookup(
        numbered_df, splits_df.filter(~F.col("is_tangled")), ["path", "split"], "inner"
    )
    records_df = unfragmented_df.select(
        *output_cols, (F.col("number") + F.col("shift")).alias("place")
    )
    if (splits_to_merge_df := splits_df.filter("is_tangled")).isEmpty():
        return records_df
    merged_df = _merge_quoted_fragments(
        lookup(pieces, splits_to_merge_df, ["path", "split"], "semi"),
        separator,
        ends_in_quotes,
    ).filter(is_record)
    renumbered_df = merged_df.select(
        *output_cols,
        (F.count("*").over(file_window.orderBy("record_no")) - 1).alias("place"),
    )
    # Each reassembled file is sorted in a single task. Rebalance its records so they are parsed in parallel.
    return records_df.union(materialize(renumbered_df.hint("rebalance")))


def _merge_quoted_fragments(
    pieces: DataFrame, separator: str, ends_in_quotes: Callable[[Column], Column]
) -> DataFrame:
    """Merge each fragment that ends inside quotes with the next one.

    Whether a fragment ends inside quotes depends on its starting quote state. It can preserve that state, toggle it,
    or reset it to a fixed value. The state after a fragment is therefore the last reset plus all later toggles, mod 2.
    """
    file_window = Window.partitionBy("path").orderBy("split", "row")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    open_from_outside = F.col("opens")
    open_from_inside = ends_in_quotes(F.concat(F.lit('"'), "text"))
    toggles_df = pieces.withColumn(
        "flips", F.count_if(open_from_outside & ~open_from_inside).over(running_window)
    )
    reset_offset = F.when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") - F.col("flips"),
    )
    quote_state = F.coalesce(
        F.last(reset_offset, ignorenulls=True).over(running_window), F.lit(0)
    ) + F.col("flips")
    boundaries_df = toggles_df.withColumn("ends_record", quote_state % 2 == 0)
    numbered_df = boundaries_df.withColumn(
        "record_no", F.count_if("ends_record").over(preceding_window)
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct("split", "row", "text")))[
        "text"
    ]
    return numbered_df.groupBy("path", "file_bytes", "record_no").agg(
        F.sum("bytes").alias("bytes"),
        F.array_join(sorted_fragments, separator).alias("text"),
    )
