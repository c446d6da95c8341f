"""Parse JSON files stored in a text column with built-in expressions. Each file is one array of flat objects.

`from_json` alone would accept a top-level object, nested values and trailing text, and would
reformat numbers. Files are therefore validated with a regex first, and bare values are quoted before parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking and stack growth on large files.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_MEMBER = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null|NaN){_WHITESPACE}"
_OBJECT = (
    rf"{_WHITESPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}{_WHITESPACE}"
)
_FILE = (
    rf"\A{_WHITESPACE}\[(?:{_OBJECT}(?:,{_OBJECT})*+|{_WHITESPACE})\]{_WHITESPACE}\z"
)

# Each match starts where the previous one ended and consumes whole strings, so string contents are never replaced.
_NEXT_BARE_NAN = rf'\G((?:{_STRING}|[^"N]++)*+)NaN'
_NEXT_BARE_VALUE = rf"\G((?:{_STRING}|[\s\[\]{{}},:]++|null)*+)([^\s,}}]++)"


def extract_object_keys(content: Column) -> Column:
    """Return the keys of each object in the file, or null if the file is not a single array of flat objects."""
    objects = F.when(
        content.rlike(_FILE), F.from_json(content, "array<map<string,string>>")
    )
    return F.transform(objects, lambda obj: F.map_keys(obj))


def ends_in_quotes(text: Column) -> Column:
    """Check whether text that starts outside a JSON string ends inside one."""
    open_string_pattern = r'"(?:[^"\\]++|\\.)*+'
    return text.rlike(
        rf'(?s)\A(?:[^"]++|{open_string_pattern}")*+{open_string_pattern}\\?\z'
    )


def wrap_in_array(fragment: Column, is_first: Column) -> Column:
    """Convert the text before an object's closing brace to a one-object array, or null if its prefix is invalid."""
    expected_prefix = F.when(is_first, "[").otherwise(",")
    text = F.ltrim(fragment, F.lit(" \t\r\n"))
    return F.when(
        text.startswith(expected_prefix),
        F.concat(F.lit("["), F.substr(text, F.lit(2)), F.lit("}]")),
    )


def ends_array(fragment: Column, is_first: Column) -> Column:
    """Check whether the final fragment closes the array or, if it is also the first, is an empty array."""
    return (
        F.when(is_first, fragment)
        .otherwise(F.concat(F.lit("["), fragment))
        .rlike(rf"\A{_WHITESPACE}\[{_WHITESPACE}\]{_WHITESPACE}\z")
    )


def parse_objects(content: Column, field_names: Sequence[str]) -> Column:
    """Parse a well-formed file into an array of structs with the given fields.

    Numbers and booleans keep their original text. Missing keys, null and unquoted NaN become null.
    If an object has duplicate keys, the last value is used.
    """
    without_nan = F.when(
        content.contains("NaN"), F.regexp_replace(content, _NEXT_BARE_NAN, "$1null")
    )
    all_quoted = F.regexp_replace(
        without_nan.otherwise(content), _NEXT_BARE_VALUE, '$1"$2"'
    )
    return F.from_json(
        all_quoted,
        f"array<struct<{', '.join(f'{name} string' for name in field_names)}>>",
    )
