"""Cast raw source values to their warehouse types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.parsing import (
    read_flag,
    read_number,
    read_time,
    read_whole,
    trim_whitespace,
)
from tiffin.model.fields import Field, FieldKind, Source

_TEXT_PARSERS = {
    FieldKind.WHOLE: read_whole,
    FieldKind.REAL: read_number,
    FieldKind.NUMBER: read_number,
    FieldKind.FLAG: read_flag,
    FieldKind.TIME: read_time,
}


def unparsed_columns(df: DataFrame, source: Source) -> frozenset[str]:
    """Return the numeric, boolean and time columns that are still strings (all of them for CSV and JSON input)."""
    dtypes = dict(df.dtypes)
    return frozenset(
        field.name
        for field in source.fields
        if field.kind != FieldKind.TEXT and dtypes[field.name] == "string"
    )


def parsed_value(field: Field, unparsed_cols: frozenset[str]) -> Column:
    """Return the field's unrounded value, or null if it cannot be parsed."""
    value = F.col(field.name)
    return _TEXT_PARSERS[field.kind](value) if field.name in unparsed_cols else value


def stored_value(field: Field, unparsed_cols: frozenset[str]) -> Column:
    """Cast the field to its stored type. Decimals round half up and become null on overflow."""
    return parsed_value(field, unparsed_cols).try_cast(field.stored_type)


def to_stored_types(df: DataFrame, source: Source) -> DataFrame:
    """Cast a source's columns to their stored types. Values that cannot be parsed or cast become null."""
    unparsed_cols = unparsed_columns(df, source)
    fields_to_cast = [
        field
        for field in source.fields
        if field.name in unparsed_cols or field.is_decimal
    ]
    return df.withColumns(
        {field.name: stored_value(field, unparsed_cols) for field in fields_to_cast}
    )


def normalize_for_comparison(field: Field) -> Column:
    """Normalize a stored value for change detection, ignoring leading and trailing whitespace."""
    return (
        trim_whitespace(field.name)
        if field.kind == FieldKind.TEXT
        else F.col(field.name)
    )


def with_type_violations(clean_df: DataFrame, source: Source) -> DataFrame:
    """Cast rows to their stored types and record values that are too long or out of range in `violations`."""
    unparsed_cols = unparsed_columns(clean_df, source)

    def detect_violation(field: Field) -> Column:
        if field.is_decimal:
            violation_type = "out_of_range"
            length = F.lit(None).cast("int")
            is_violation = (
                parsed_value(field, unparsed_cols).isNotNull()
                & stored_value(field, unparsed_cols).isNull()
            )
        else:
            violation_type = "too_long"
            length = F.length(field.name)
            is_violation = length > field.max_length
        violation = F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(violation_type).alias("violation"),
            length.alias("value_length"),
        )
        return F.when(is_violation, violation)

    constrained_fields = [
        field
        for field in source.fields
        if field.kept and (field.is_decimal or field.max_length)
    ]
    return to_stored_types(
        clean_df.withColumn(
            "violations",
            F.array_compact(F.array(*map(detect_violation, constrained_fields))),
        ),
        source,
    )


def split_type_violations(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `with_type_violations` into valid rows and a DataFrame with one row per violation."""
    return df.filter(F.size("violations") == 0).drop("violations"), df.select(
        "seq_no", F.inline("violations")
    )
