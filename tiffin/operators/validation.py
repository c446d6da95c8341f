"""Row validation driven by a source's schema.

Rows contain their folder, their position in the file (`seq_no`) and the source's columns, either typed
or as strings. Validation runs in three tiers. A row that fails a tier gets all of its rejection reasons
from that tier and none from later tiers:

1. a required value is *missing*, or the key is a *duplicate* of an earlier row in the same file;
2. a value cannot be parsed as its declared *type*;
3. a value violates a *business* rule.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.model.fields import FOLDER_HOUR, Field, FieldKind, Source
from tiffin.operators.casting import to_stored_types, unparsed_columns, parsed_value
from tiffin.operators.joins import lookup
from tiffin.operators.ordering import first_per_key
from tiffin.operators.rules import STRICT_RULES, RuleSet

MISSING = "missing"
DUPLICATE = "duplicate"
TYPE = "type"
BUSINESS = "business"

# Expected type names used in rejection reasons. An unparseable REAL becomes null instead of failing a type check.
_DTYPE_NAMES = {
    FieldKind.WHOLE: "int64",
    FieldKind.NUMBER: "int64",
    FieldKind.FLAG: "bool",
    FieldKind.TIME: "datetime64[ns]",
}


@dataclass(frozen=True)
class Check:
    """A rule applied to a single column. `failed` is true for rows that violate it."""

    rule: str
    column: str
    reason: str
    failed: Column


class Split(NamedTuple):
    """The two outputs of validation. Only the rejected rows have `first_rule` and `reasons`."""

    clean: DataFrame
    rejected: DataFrame


def is_missing(field: Field, unparsed: frozenset[str] = frozenset()) -> Column:
    """Return whether a raw value is null or NaN. An empty string does not count as missing."""
    value = F.col(field.name)
    is_double = field.kind == FieldKind.REAL and field.name not in unparsed
    return value.isNull() | F.isnan(value) if is_double else value.isNull()


def _missing_checks(
    source: Source, unparsed: frozenset[str], rules: RuleSet
) -> list[Check]:
    checks = []
    for field in source.fields:
        if not field.required:
            continue
        failed = is_missing(field, unparsed)
        for exemption in rules.exemptions:
            if exemption.column == field.name:
                is_exempt = F.col(exemption.status_column).isin(*exemption.statuses)
                failed &= ~F.coalesce(is_exempt, F.lit(False))
        checks.append(Check(MISSING, field.name, f"Null: {field.name}", failed))
    return checks


def _type_checks(source: Source, unparsed: frozenset[str]) -> list[Check]:
    # Dates in snapshots are declared as strings, so a business rule validates them instead.
    checked_kinds = _DTYPE_NAMES.keys() - (
        [] if source.folder == FOLDER_HOUR else [FieldKind.TIME]
    )
    return [
        Check(
            TYPE,
            field.name,
            f"dtype_fail:{field.name}({_DTYPE_NAMES[field.kind]})",
            F.isnotnull(field.name) & parsed_value(field, unparsed).isNull(),
        )
        for field in source.fields
        if field.required and field.kind in checked_kinds and field.name in unparsed
    ]


def _business_checks(
    source: Source, unparsed: frozenset[str], rules: RuleSet
) -> list[Check]:
    fields = {field.name: field for field in source.fields}
    return [
        Check(
            BUSINESS,
            name,
            f"{rule.name}:{name}{rule.detail}",
            F.isnotnull(name) & rule.is_broken(parsed_value(fields[name], unparsed)),
        )
        for rule in rules.rules
        for name in rule.columns
        if name in fields
    ]


def row_checks(
    rows: DataFrame, source: Source, rules: RuleSet = STRICT_RULES
) -> list[Check]:
    """Build all row-level checks, i.e. every check except duplicate detection."""
    missing_columns = [name for name in source.columns if name not in rows.columns]
    if missing_columns:
        raise ValueError(f"Missing required columns: {', '.join(missing_columns)}")
    unparsed = unparsed_columns(rows, source)
    return [
        *_missing_checks(source, unparsed, rules),
        *_type_checks(source, unparsed),
        *_business_checks(source, unparsed, rules),
    ]


def duplicate_reason(source: Source) -> str:
    return f"{DUPLICATE}:{source.key}"


def passes_row_checks(
    rows: DataFrame, source: Source, rules: RuleSet = STRICT_RULES
) -> Column:
    """Return whether a row passes all row-level checks. Does not check for duplicates."""
    failed = reduce(or_, (check.failed for check in row_checks(rows, source, rules)))
    return ~F.coalesce(failed, F.lit(False))


def find_duplicate_keys(
    rows: DataFrame, source: Source, file_key: Sequence[str]
) -> DataFrame:
    """Return one row for each key duplicated within a file, with the `seq_no` of its first occurrence."""
    key_counts = rows.groupBy(*file_key, source.key).agg(
        F.min("seq_no").alias("_first_seq_no"), F.count("*").alias("_copies")
    )
    return key_counts.filter(F.col("_copies") > 1).drop("_copies")


def validate(
    rows: DataFrame,
    source: Source,
    rules: RuleSet = STRICT_RULES,
    file_key: Sequence[str] | None = None,
    duplicate_keys: DataFrame | None = None,
) -> DataFrame:
    """Add `first_rule` and `reasons` to every row, leaving its values unchanged. Both are null for clean rows.

    `file_key` lists the columns that identify a file and defaults to the source's folder column.

    Duplicates are found by aggregating by key and joining the duplicate keys back. A window would need
    only one step, but risks skew by sending all rows with the same key, or a null key, to a single task.
    The join shuffles the rows unless `duplicate_keys` is passed as a broadcast or empty DataFrame.
    """
    checks = row_checks(rows, source, rules)

    def concat_reasons(rule: str) -> Column:
        return F.concat_ws(
            "; ",
            *(
                F.when(check.failed, check.reason)
                for check in checks
                if check.rule == rule
            ),
        )

    file_key = file_key or [source.folder]
    if duplicate_keys is None:
        duplicate_keys = find_duplicate_keys(rows, source, file_key)
    flagged = rows.withColumns(
        {f"_{rule}": concat_reasons(rule) for rule in (MISSING, TYPE, BUSINESS)}
    )
    reasons = {
        rule: F.nullif(F.col(f"_{rule}"), F.lit(""))
        for rule in (MISSING, TYPE, BUSINESS)
    }
    reasons[DUPLICATE] = F.when(
        F.col("seq_no") > F.col("_first_seq_no"), duplicate_reason(source)
    )

    first_tier_reasons = F.nullif(
        F.concat_ws("; ", reasons[MISSING], reasons[DUPLICATE]), F.lit("")
    )
    first_rule = F.coalesce(
        *(
            F.when(reasons[rule].isNotNull(), rule)
            for rule in (MISSING, DUPLICATE, TYPE, BUSINESS)
        )
    )
    return lookup(
        flagged, duplicate_keys, [*file_key, source.key], nulls_match=True
    ).select(
        *rows.columns,
        first_rule.alias("first_rule"),
        F.coalesce(first_tier_reasons, reasons[TYPE], reasons[BUSINESS]).alias(
            "reasons"
        ),
    )


def mark_as_valid(clean_rows: DataFrame) -> DataFrame:
    """Add null `first_rule` and `reasons` to rows known to be clean, matching the output schema of `validate`."""
    return clean_rows.withColumns(
        dict.fromkeys(("first_rule", "reasons"), F.lit(None).cast("string"))
    )


def is_clean() -> Column:
    """Return whether a row passed validation."""
    return F.isnull("first_rule")


def stage() -> Column:
    """Return the validation stage that rejected a row ('schema' or 'business'), or 'clean' if it passed."""
    return (
        F.when(is_clean(), "clean")
        .when(F.col("first_rule") == BUSINESS, BUSINESS)
        .otherwise("schema")
    )


def reject_rows(
    validated: DataFrame, failed: Column, rule: str, reason: str
) -> DataFrame:
    """Mark clean rows as rejected where `failed` is true. Used for checks that depend on data outside the row."""
    is_newly_rejected = is_clean() & failed
    return validated.withColumns(
        {
            "first_rule": F.when(is_newly_rejected, rule).otherwise(
                F.col("first_rule")
            ),
            "reasons": F.when(is_newly_rejected, reason).otherwise(F.col("reasons")),
        }
    )


def split(validated: DataFrame) -> Split:
    """Split a validated DataFrame into clean and rejected rows. No rows are dropped."""
    return Split(
        validated.filter(is_clean()).drop("first_rule", "reasons"),
        validated.filter(~is_clean()),
    )


def filter_clean_rows(
    rows: DataFrame,
    source: Source,
    rules: RuleSet = STRICT_RULES,
    as_delivered: bool = False,
) -> DataFrame:
    """Return only the clean rows, cast to their stored types unless `as_delivered` is set.

    Cheaper than `validate` when rejection reasons are not needed: it scans once and shuffles only
    the pass/fail flag and the columns used downstream.
    """
    flagged = rows.withColumn("_passes", passes_row_checks(rows, source, rules))
    if not as_delivered:
        flagged = to_stored_types(flagged, source)
    deduplicated = first_per_key(flagged, [source.key, source.folder], ["seq_no"])
    return deduplicated.filter("_passes").drop("_passes")


def accepted_rows(
    rows: DataFrame, source: Source, rules: RuleSet = STRICT_RULES
) -> DataFrame:
    """Return the first clean row for each key in arrival order, cast to the stored types."""
    return first_per_key(
        filter_clean_rows(rows, source, rules), [source.key], source.arrival_order
    )


def validation_results_by_key(
    rows: DataFrame, source: Source, rules: RuleSet = STRICT_RULES
) -> DataFrame:
    """Return the row count (`copies`) and whether the first row passed (`is_clean`) for each folder and key."""
    return rows.groupBy(source.folder, source.key).agg(
        F.count("*").alias("copies"),
        F.min_by(passes_row_checks(rows, source, rules), "seq_no").alias("is_clean"),
    )


def count_rows_per_file(
    rows: DataFrame, source: Source, rules: RuleSet = STRICT_RULES
) -> DataFrame:
    """Return the `rows_in` and `rows_clean` counts for each file, identified by `source` and folder."""
    return (
        validation_results_by_key(rows, source, rules)
        .groupBy(F.lit(source.name).alias("source"), source.folder)
        .agg(
            F.sum("copies").alias("rows_in"), F.count_if("is_clean").alias("rows_clean")
        )
    )
