"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages.

Line frequencies are computed per host. A sentence quoted once by many sites is kept, while a footer is removed
even from a small site. Lines are shuffled only as hashes, after map-side aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import to_list_array, from_lists, offsets_to_segment_ids
from tiffin.llm.frames import pack_row, unpack_row
from tiffin.llm.tasks import apply_arrow_udf
from tiffin.operators.joins import broadcast_if_small, lookup

MAX_RATIO = 0.02
MIN_PAGES = 5


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without the `www.` prefix, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def find_boilerplate_lines(
    docs: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per `host` and boilerplate `line` hash, with its `pages` count and the host's `all_pages`.

    A host's page ratios sum to at most its mean number of lines per page, so its number of boilerplate lines is
    bounded by that mean divided by `max_ratio`, regardless of how many pages it has.
    """
    pages = docs.select(host.alias("host"), "text")
    non_blank_lines = F.filter(_lines(F.col("text")), lambda line: line.rlike(r"\S"))
    line_hashes = pages.select(
        "host", F.explode(F.array_distinct(_hash_lines(non_blank_lines))).alias("line")
    )
    frequent_lines = (
        line_hashes.groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_totals = pages.groupBy("host").agg(F.count("*").alias("all_pages"))
    return lookup(frequent_lines, host_totals, "host", nulls_match=True).filter(
        F.col("pages") / F.col("all_pages") > max_ratio
    )


def strip_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the host's pages. No rows are dropped.

    A line must also appear on at least `min_pages` pages; otherwise a single-page site would lose all its text.
    Lines are split on line feeds and compared by a 64-bit hash of all their bytes. Blank lines are always kept.
    A line is counted at most once per page.

    Every row counts as a page, including duplicates and rows with null text, which stays null. Rows with a null
    host are treated as one site. A text that is entirely boilerplate becomes empty. Other columns pass through.
    `count_as` names a column to add or replace with the number of lines removed. Empty input gives empty output.
    """
    host = F.col(host) if isinstance(host, str) else host
    boilerplate_lines = find_boilerplate_lines(docs, host, max_ratio, min_pages)
    boilerplate_by_host = broadcast_if_small(
        boilerplate_lines.groupBy("host").agg(
            F.collect_list("line").alias("boilerplate")
        )
    )
    pages = lookup(
        docs.select(pack_row(), host.alias("host")),
        boilerplate_by_host,
        "host",
        nulls_match=True,
    )

    lines = _lines(F.col("row.text"))
    keep_mask = apply_arrow_udf(
        _build_line_keep_mask,
        F.struct(_hash_lines(lines).alias("lines"), "boilerplate"),
        "array<boolean>",
    )
    updates = {
        "text": F.array_join(
            F.filter(lines, lambda _, index: F.col("stays")[index]), "\n"
        )
    }
    if count_as:
        updates[count_as] = F.size(F.array_remove("stays", True)).cast("bigint")
    return unpack_row(pages.withColumn("stays", keep_mask), **updates)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _build_line_keep_mask(pages: pa.StructArray) -> pa.ListArray:
    """Return a mask per page that is true for lines not in its boilerplate list.

    Spark's `array_contains` would scan the list for each line. Adding the page index to the hashes lets a
    single lookup cover all pages.
    """
    (line_hashes, offsets), (boilerplate_hashes, boilerplate_offsets) = map(
        from_lists, pages.flatten()
    )
    return to_list_array(
        ~np.isin(
            line_hashes + offsets_to_segment_ids(offsets),
            boilerplate_hashes + offsets_to_segment_ids(boilerplate_offsets),
        ),
        offsets,
    )
