"""Strict JSON parsing and type casting.

Spark's casts and JSON reader are permissive: they accept ``1e2`` as a decimal, ``2024-2-1`` as a
date and ``{} junk`` as an object. A load must reject all of these, so strings are validated against
their exact format first. Invalid input becomes null and never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_zip_with,
    regexp_replace,
    substr,
    transform,
    when,
    xxhash64,
)

from rollbook.model.tables import GRADE_TYPE

TIME_OF_DAY = "time of day"

# Accepted format for each type, after trimming spaces.
_INTEGER = "[+-]?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_AND_MINUTE = "([01][0-9]|2[0-3]):[0-5][0-9]"
_FORMATS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    GRADE_TYPE: f"{_INTEGER}([.][0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_HOUR_AND_MINUTE}:[0-5][0-9]",
    TIME_OF_DAY: f"{_HOUR_AND_MINUTE}(:[0-5][0-9])?|24:00(:00)?",
}

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Patterns for fields with unquoted numeric values. Each match resumes where the previous one ended
# and skips string literals, so digits inside strings are unchanged and nesting doesn't matter.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SKIPPED_JSON_TOKEN = rf'[^":]++|{_JSON_STRING}|:(?!\s*+[-0-9])'
_UP_TO_NEXT_NUMBER = rf"\G((?:{_SKIPPED_JSON_TOKEN})*+:\s*+)({_JSON_NUMBER})"
_LOSSY_JSON_NUMBER = r":\s*+(?:-0|-?[0-9]++[.eE]|-?[0-9]{19})"


def strict_cast(column: str, value_type: str) -> Column:
    """Cast a string column to a SQL type or `TIME_OF_DAY`; null if malformed or out of range."""
    if value_type == "string":
        return col(column)
    text = f"trim({column})"
    if value_type == TIME_OF_DAY:
        hours, minutes, seconds = (
            f"int(substr({text} || ':00', {pos}, 2))" for pos in (1, 4, 7)
        )
        value = f"{hours} * 3600 + {minutes} * 60 + {seconds}"
    else:
        value = f"try_cast({text} AS {value_type})"
    return expr(
        rf"CASE WHEN {text} RLIKE r'\A(?:{_FORMATS[value_type]})\z' THEN {value} END"
    )


def parse_json_map(payload: Column) -> Column:
    """Parse a JSON object into a ``map<string,string>``; return null for any other payload.

    An explicit JSON null keeps its key in the map, which distinguishes it from an omitted field.
    """
    sentinel = xxhash64(payload).cast("string")
    quoted_map = _parse_json_object(_quote_numbers(payload), sentinel)
    # Quoting also affects numbers in nested values, so restore those from the original payload.
    restored_map = map_zip_with(
        quoted_map,
        _parse_json_object(payload, sentinel),
        lambda _, quoted, raw: when(raw.rlike(r"\A[\[{]"), raw).otherwise(quoted),
    )
    return coalesce(
        when(substr(payload, lit(2)).contains("{"), restored_map), quoted_map
    )


def _parse_json_object(text: Column, sentinel: Column) -> Column:
    # Spark stops parsing after the first value. To detect trailing content, wrap the payload in an
    # array and append a sentinel that the payload cannot contain.
    wrapped = concat(lit("["), text, lit(',{"end":'), sentinel, lit("}]"))
    objects = from_json(wrapped, "array<map<string,string>>", _STANDARD_JSON)
    # Bind the result to a lambda variable via a one-element array so the JSON is parsed only once.
    return transform(
        array(objects), lambda arr: when(get(arr, 1)["end"] == sentinel, get(arr, 0))
    )[0]


def _quote_numbers(payload: Column) -> Column:
    """Quote numeric field values if Spark might reformat any of them (e.g. 1e2 to 100.0)."""
    quoted = regexp_replace(payload, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return when(payload.rlike(_LOSSY_JSON_NUMBER), quoted).otherwise(payload)
