"""Parse CSV file contents stored in a string column using built-in Spark expressions.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. These helpers
parse each file with its own header and detect malformed files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values parsed as null, whether quoted or unquoted.
NULL_TOKENS = ("", "NULL", "null", "None", "NaN", "nan")

# Possessive quantifiers avoid backtracking and stack overflows on large files.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_UNQUOTED_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"


def records(content: Column) -> Column:
    """Split CSV content into header and record strings, skipping empty lines. Return null for malformed quoting."""
    text = F.concat(F.regexp_replace(content, r"\A\uFEFF", ""), F.lit("\n"))
    matches = F.regexp_extract_all(text, F.lit(rf"\G({_RECORD})\r?\n"))
    return F.when(text.rlike(rf"\A(?:{_RECORD}\r?\n)*+\z"), F.array_remove(matches, ""))


def is_valid_record(text: Column) -> Column:
    """Check whether `text`, given without its line terminator, is a single record with valid quoting."""
    return ~text.contains('"') | text.rlike(rf"\A{_RECORD}\z")


def ends_in_quotes(text: Column) -> Column:
    """Check whether a partial record ends inside a quoted field."""
    return text.contains('"') & text.rlike(rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z')


def fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def value(field: Column) -> Column:
    """Return the unquoted field value, or null for a null token."""
    null_tokens = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]
    return F.when(~field.isin(null_tokens), unquoted(field))


def parse_header(all_records: Column) -> Column:
    """Return the column names, or null if there is no header."""
    return F.transform(fields(F.get(all_records, 0)), unquoted)


def widest(all_records: Column) -> Column:
    """Return the maximum field count across all records."""
    return F.array_max(
        F.transform(all_records, lambda record: F.array_size(fields(record)))
    )
