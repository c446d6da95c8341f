"""Data quality reports for source data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.measures import sum_counts, delivered_on_time, safe_divide
from tiffin.functions.parsing import map_from_dict
from tiffin.functions.times import as_date, start_of_hour, hours_between
from tiffin.model.fields import FOLDER_HOUR, Source
from tiffin.model.registry import ORDERS, TICKET_EVENTS, TICKETS
from tiffin.operators.casting import stored_value, to_stored_types, unparsed_columns
from tiffin.operators.frames import union_all
from tiffin.operators.histograms import histogram
from tiffin.operators.ordering import first_per_key
from tiffin.operators.rules import RELAXED_RULES, RuleSet
from tiffin.operators.validation import (
    DUPLICATE,
    filter_clean_rows,
    duplicate_reason,
    is_missing,
    passes_row_checks,
    row_checks,
    validate,
)

# The event-time column of each source.
EVENT_TIME_COLUMNS = {
    ORDERS: "order_created_at",
    TICKETS: "created_at",
    TICKET_EVENTS: "event_ts",
}

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def failures_by_rule(raw_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Return validation failure counts and rates by source, day, rule and column."""
    rule_by_reason = {}
    column_by_reason = {}
    validated_dfs = []
    for source, df in raw_by_source.items():
        checks = row_checks(df, source)
        rule_by_reason |= {check.reason: check.rule for check in checks} | {
            duplicate_reason(source): DUPLICATE
        }
        column_by_reason |= {check.reason: check.column for check in checks} | {
            duplicate_reason(source): source.key
        }
        group_cols = [
            F.lit(source.name).alias("source"),
            as_date(source.folder).alias("run_date"),
        ]
        validated_dfs.append(validate(df, source).select(*group_cols, "reasons"))

    # Pre-aggregate so that each window partition has only one row per combination of reasons.
    reason_counts = (
        union_all(validated_dfs).groupBy("source", "run_date", "reasons").count()
    )
    reason_counts = reason_counts.withColumn(
        "rows_in", F.sum("count").over(Window.partitionBy("source", "run_date"))
    )
    failures = reason_counts.withColumn(
        "reason", F.explode(F.split("reasons", "; "))
    ).groupBy(
        "source",
        "run_date",
        map_from_dict("reason", rule_by_reason).alias("rule_name"),
        map_from_dict("reason", column_by_reason).alias("column_name"),
    )
    failure_counts = failures.agg(
        F.sum("count").alias("failures"), F.max("rows_in").alias("rows_in")
    )
    return failure_counts.withColumn("failure_rate", safe_divide("failures", "rows_in"))


def rule_change_impact(
    df: DataFrame, source: Source, current: RuleSet, proposed: RuleSet
) -> DataFrame:
    """Return the rows whose outcome differs under the proposed rules, with their `change` and `failed_columns`.

    Both rule sets are evaluated in one scan. Duplicates are always rejected, so only first occurrences can change.
    """

    def get_failed_columns(rules: RuleSet) -> Column:
        checks = sorted(
            row_checks(df, source, rules),
            key=lambda check: source.columns.index(check.column),
        )
        return F.nullif(
            F.concat_ws(
                ", ", *(F.when(check.failed, check.column) for check in checks)
            ),
            F.lit(""),
        )

    evaluated = df.withColumns(
        {"_now": get_failed_columns(current), "_then": get_failed_columns(proposed)}
    )
    passes_current = F.isnull("_now")
    passes_proposed = F.isnull("_then")
    change = F.when(passes_current & ~passes_proposed, "newly_rejected").when(
        ~passes_current & passes_proposed, "newly_clean"
    )
    if source == ORDERS:
        evaluated = to_stored_types(evaluated, source)
        on_time_current, on_time_proposed = (
            delivered_on_time(rules.promise_minutes) for rules in (current, proposed)
        )
        change = change.when(
            passes_current & on_time_current & ~on_time_proposed, "newly_late"
        ).when(passes_current & ~on_time_current & on_time_proposed, "newly_on_time")
    evaluated = evaluated.withColumns(
        {"change": change, "failed_columns": F.coalesce("_now", "_then")}
    )
    changed = first_per_key(evaluated, [source.key, source.folder], ["seq_no"]).filter(
        F.isnotnull("change")
    )
    return changed.select(
        F.lit(source.name).alias("source"), "seq_no", "change", "failed_columns"
    )


def foreign_key_audit(clean_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """For each declared foreign key, count the clean rows and distinct values with no matching clean parent row.

    Each source is read once. Primary and foreign key values are combined in a single aggregation to avoid
    one join per foreign key.
    """
    relationship_cols = ["child_source", "child_column", "parent_source"]

    def build_key_struct(
        child: str | None, column: str | None, parent: str, value: Column
    ) -> Column:
        label_cols = (
            F.lit(label).cast("string").alias(name)
            for name, label in zip(relationship_cols, (child, column, parent))
        )
        return F.struct(*label_cols, value.cast("string").alias("value"))

    def unpivot_keys(source: Source, df: DataFrame) -> DataFrame:
        fk_structs = (
            build_key_struct(source.name, fk.name, fk.parent, F.col(fk.name))
            for fk in source.foreign_keys
        )
        return df.select(
            F.inline(
                F.array(
                    build_key_struct(None, None, source.name, F.col(source.key)),
                    *fk_structs
                )
            )
        )

    key_counts = (
        union_all(unpivot_keys(*entry) for entry in clean_by_source.items())
        .groupBy(*relationship_cols, "value")
        .count()
    )
    parent_exists = F.bool_or(F.isnull("child_source")).over(
        Window.partitionBy("parent_source", "value")
    )
    checked_fks = key_counts.withColumn("dangles", ~parent_exists).filter(
        F.isnotnull("child_source")
    )

    declared_fks = [
        build_key_struct(s.name, fk.name, fk.parent, F.lit(None))
        for s in clean_by_source
        for fk in s.foreign_keys
    ]
    placeholder_rows = checked_fks.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*declared_fks))
    )
    return (
        union_all([checked_fks, placeholder_rows])
        .groupBy(*relationship_cols)
        .agg(
            sum_counts("count").alias("rows_checked"),
            sum_counts(F.when(F.col("dangles"), F.col("count"))).alias("dangling_rows"),
            F.count_if("dangles").alias("dangling_keys"),
        )
    )


def released_rows(
    df: DataFrame, source: Source, relaxed_rules: RuleSet = RELAXED_RULES
) -> DataFrame:
    """Return the rows that pass the relaxed rules but fail the strict ones, cast to their stored types.

    `is_new` flags the first such row for each key that has no row passing the strict rules.
    """
    passing = filter_clean_rows(
        df.withColumn("_strict", passes_row_checks(df, source)), source, relaxed_rules
    )
    key_window = Window.partitionBy(source.key).orderBy(
        F.desc("_strict"), *source.arrival_order
    )
    ranked = passing.withColumn("is_new", F.row_number().over(key_window) == 1)
    return ranked.filter(~F.col("_strict")).drop("_strict")


def redelivered_keys(df: DataFrame, source: Source) -> DataFrame:
    """Return keys with clean rows in multiple folders, and the columns in which those rows differ.

    Decimal columns are compared by their stored values and all other columns by their raw values.
    """
    unparsed = unparsed_columns(df, source)
    clean = filter_clean_rows(df, source, as_delivered=True)
    with_counts = clean.withColumn(
        "_copies", F.count("*").over(Window.partitionBy(source.key))
    )
    decimal_cols = {
        field.name: stored_value(field, unparsed)
        for field in source.fields
        if field.is_decimal
    }
    duplicates = with_counts.filter(F.col("_copies") > 1).withColumns(decimal_cols)

    def get_name_if_changed(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when((F.min(name) != F.max(name)) | is_partly_null, name)

    changed_columns = F.concat_ws(", ", *map(get_name_if_changed, source.columns[1:]))
    return duplicates.groupBy(
        F.lit(source.name).alias("source"), F.col(source.key).alias("record_key")
    ).agg(
        F.count("*").alias("deliveries"),
        F.min(FOLDER_HOUR).alias("first_folder"),
        F.max(FOLDER_HOUR).alias("last_folder"),
        F.nullif(changed_columns, F.lit("")).alias("changed_columns"),
    )


def arrival_lags(accepted_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Return each source's distribution of arrival lag, measured from event hour to folder hour."""

    def compute_lags(source: Source, df: DataFrame) -> DataFrame:
        lag = hours_between(
            start_of_hour(EVENT_TIME_COLUMNS[source]), start_of_hour(FOLDER_HOUR)
        )
        return df.select(F.lit(source.name).alias("source"), lag.alias("lag_hours"))

    return histogram(
        union_all(compute_lags(*entry) for entry in accepted_by_source.items()),
        ["source"],
        "lag_hours",
    ).select(
        "source",
        "lag_hours",
        F.col("rows").alias("row_count"),
        safe_divide("rows_up_to", "rows_in_group").alias("cumulative_share"),
    )


def column_profile(df: DataFrame, source: Source) -> DataFrame:
    """Return row, missing-value and approximate distinct counts per day and column, before validation."""
    profiles = []
    for field in source.fields:
        # Hash first to handle all types uniformly and to count empty strings, which HLL sketches skip.
        sketch = F.hll_sketch_agg(
            F.when(~is_missing(field), F.xxhash64(field.name)), SKETCH_BITS
        )
        profile = F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing(field)).alias("missing_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
        profiles.append(profile)
    daily = df.groupBy(as_date(source.folder).alias("run_date")).agg(
        F.array(*profiles).alias("profiles")
    )
    return daily.select(
        F.lit(source.name).alias("source"), "run_date", F.inline("profiles")
    )
