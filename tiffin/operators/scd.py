"""Slowly changing dimension (SCD) operators that merge a backlog of snapshots in one pass.

Each function accepts clean snapshot rows for any number of dates and returns the same result as
applying the dates one by one in chronological order. A key has about one clean row per date, so
window partitions are bounded by the number of dates rather than by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tiffin.model.fields import BATCH_DATE, Source
from tiffin.operators.casting import normalize_for_comparison
from tiffin.operators.frames import union_all
from tiffin.operators.ordering import first_per_key, last_per_key, number_rows
from tiffin.session import materialize

# Stored versions have a null seq_no, so they sort before incoming rows with the same date.
_VERSION_ORDER = ("start_date", "seq_no")


def drop_unchanged_rows(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    values: Sequence[Column | str],
) -> DataFrame:
    """Keep the first row per key and every row whose values differ from the previous row (null-safe)."""
    return _keep(
        rows,
        _differs_from_previous(values, Window.partitionBy(*key).orderBy(*order_by)),
    )


def with_end_dates(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set `end_date` to the day before the key's next `start_date`, or null for the latest version."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(*key).orderBy("start_date")
    )
    return versions.withColumn("end_date", F.date_sub(next_start, 1))


def build_validity_periods(
    snapshots: DataFrame, key: str, **values: Column
) -> DataFrame:
    """Return the date ranges over which each key's values were unchanged, for as-of lookups."""
    observations = snapshots.select(
        key,
        F.col(BATCH_DATE).alias("start_date"),
        *(value.alias(name) for name, value in values.items())
    )
    return with_end_dates(
        drop_unchanged_rows(observations, [key], ["start_date"], list(values)), [key]
    )


def find_new_members(
    stored: DataFrame, snapshots: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the first clean row for each key that is not yet stored (SCD Type 1, insert-only)."""
    return first_per_key(
        snapshots.join(stored, list(key), "left_anti"), key, [BATCH_DATE, "seq_no"]
    )


def find_late_arriving_members(
    stored: DataFrame, snapshots: DataFrame, key: Sequence[str], date_column: str
) -> DataFrame:
    """Return the first clean row for each key if it predates the stored row (SCD Type 1, insert-only).

    The result also includes the columns of `stored`, except `date_column`.
    """
    late_rows = (
        snapshots.join(stored, list(key))
        .filter(F.col(BATCH_DATE) < F.col(date_column))
        .drop(date_column)
    )
    return first_per_key(late_rows, key, [BATCH_DATE, "seq_no"])


def overwrite_members(
    stored: DataFrame, snapshots: DataFrame, source: Source, scope: Sequence[str] = ()
) -> DataFrame:
    """Upsert snapshots and return the full dimension with the latest values for each key (SCD Type 1).

    `inserted_on` and `last_seen_on` are the dates of a key's first and last row; `changed_on` is the date its
    values last changed. If all incoming rows predate `last_seen_on`, no values are updated, so stale data cannot
    overwrite newer data. To repair `changed_on` too, pass a late snapshot together with the subsequent ones.
    """
    key = [*scope, source.key]
    attributes = [field.name for field in source.attributes]
    date_columns = [
        F.col(BATCH_DATE).alias(name)
        for name in ("inserted_on", "changed_on", "last_seen_on")
    ]
    rows = union_all(
        [stored, snapshots.select(*key, *attributes, *date_columns, "seq_no")]
    )

    key_window = Window.partitionBy(*key)
    is_stored = F.isnull("seq_no")
    last_seen = F.max("last_seen_on").over(key_window)
    is_up_to_date = (
        F.max(F.when(~is_stored, F.col("last_seen_on"))).over(key_window) == last_seen
    )
    date_bounds = {
        "inserted_on": F.min("inserted_on").over(key_window),
        "last_seen_on": last_seen,
    }
    candidates = rows.withColumns(
        {**date_bounds, "_counts": is_stored | is_up_to_date}
    ).filter("_counts")
    order_by = ["changed_on", "seq_no"]
    return last_per_key(
        drop_unchanged_rows(candidates, key, order_by, attributes), key, order_by
    ).drop("seq_no", "_counts")


def merge_versions(
    stored: DataFrame,
    snapshots: DataFrame,
    source: Source,
    scope: Sequence[str] = (),
    repair: bool = False,
) -> DataFrame:
    """Merge new snapshots into the stored versions (SCD Type 2). New versions have no surrogate key yet.

    A stored version is treated as another observation of its key on its start date. A snapshot with
    the same date updates that version in place, so reapplying a date is idempotent.

    By default, `stored` holds only current versions and older snapshots are ignored. To `repair`
    history with a late-arriving snapshot, pass all versions, plus that snapshot and the subsequent
    ones. Versions keep their surrogate keys even if their start date moves earlier, so the facts
    that reference them remain valid.
    """
    key = [*scope, source.key]
    attributes = [field.name for field in source.attributes]
    tracked = [normalize_for_comparison(field) for field in source.tracked]
    date_columns = [
        F.col(BATCH_DATE).alias(name) for name in ("start_date", "inserted_on")
    ]
    rows = union_all(
        [
            stored.drop("end_date", "is_current"),
            snapshots.select(*key, *attributes, *date_columns, "seq_no"),
        ]
    )

    daily_rows = _deduplicate_per_date(
        rows, key, [source.surrogate_key, "inserted_on"], ignore_older=not repair
    )
    if repair:
        daily_rows = _fill_nulls_within_unchanged_runs(
            daily_rows, key, tracked, source.surrogate_key
        )
    versions = with_end_dates(
        drop_unchanged_rows(daily_rows, key, _VERSION_ORDER, tracked), key
    )
    first_inserted_on = F.min("inserted_on").over(
        Window.partitionBy(*key).orderBy("start_date")
    )
    return versions.withColumns(
        {"is_current": F.isnull("end_date"), "inserted_on": first_inserted_on}
    )


def with_surrogate_keys(
    versions: DataFrame, source: Source, next_key: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive surrogate keys, in arrival order, to the versions that do not have one yet."""
    versions = materialize(versions)
    is_new = F.isnull(source.surrogate_key)
    new_versions = number_rows(
        versions.filter(is_new),
        ["start_date", *scope, "seq_no"],
        source.surrogate_key,
        next_key,
    )
    return versions.filter(~is_new).unionByName(new_versions)


def _deduplicate_per_date(
    rows: DataFrame,
    key: Sequence[str],
    inherited_columns: Sequence[str],
    ignore_older: bool,
) -> DataFrame:
    """Keep the first incoming row per key and date, falling back to the stored row.

    An incoming row that replaces a stored row takes its `inherited_columns` from that row.
    """
    window = Window.partitionBy(*key).orderBy(*_VERSION_ORDER)
    start_date = F.col("start_date")
    is_first_of_date = ~start_date.eqNullSafe(F.lag(start_date).over(window))
    is_last_of_date = ~start_date.eqNullSafe(F.lead(start_date).over(window))
    is_update = ~is_first_of_date & F.lag("seq_no").over(window).isNull()
    should_keep = F.when(F.isnull("seq_no"), is_last_of_date).otherwise(
        is_first_of_date | is_update
    )
    if ignore_older:
        should_keep &= _not_before_stored(start_date, window)
    values = {
        name: F.when(is_update, F.lag(name).over(window)).otherwise(F.col(name))
        for name in inherited_columns
    }
    return (
        rows.withColumns({**values, "_counts": should_keep})
        .filter("_counts")
        .drop("_counts")
    )


def _fill_nulls_within_unchanged_runs(
    rows: DataFrame, key: Sequence[str], values: Sequence[Column], column: str
) -> DataFrame:
    """Fill nulls in `column` from other rows in the same consecutive run of unchanged values."""
    window = Window.partitionBy(*key).orderBy(*_VERSION_ORDER)
    runs = rows.withColumn("_changed", _differs_from_previous(values, window))
    runs = runs.withColumn("_spell", F.count_if("_changed").over(window))
    run_window = Window.partitionBy(*key, "_spell")
    return runs.withColumn(
        column, F.coalesce(column, F.min(column).over(run_window))
    ).drop("_changed", "_spell")


def _differs_from_previous(
    values: Sequence[Column | str], window: WindowSpec
) -> Column:
    current_values = F.struct(*values)
    return ~current_values.eqNullSafe(F.lag(current_values).over(window))


def _not_before_stored(date: Column, window: WindowSpec) -> Column:
    """Return whether a row is at least as recent as its key's stored row (null seq_no), or true if there is none."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.coalesce(
        date >= F.max(F.when(F.isnull("seq_no"), date)).over(unbounded_window),
        F.lit(True),
    )


def _keep(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition containing window functions, which `where` does not support directly."""
    return rows.withColumn("_keep", condition).filter("_keep").drop("_keep")
