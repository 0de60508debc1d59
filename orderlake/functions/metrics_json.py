"""Serialize and parse run metrics, stored as a JSON object that maps metric names to numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

# The grammar of a JSON number.
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Parser output for an unquoted number that overflows a double.
_INFINITY_LITERALS = ['"Infinity"', '"-Infinity"']
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def metrics_to_json(*metrics: str | Column) -> Column:
    """Serialize metric columns as one JSON object, keeping null fields."""
    return to_json(struct(*metrics), {"ignoreNullFields": "false"})


def metrics_from_json(text: Column) -> Column:
    """Parse top-level numeric fields, quoted or unquoted, into a map. Duplicate keys use the last value.

    Return null unless the input is exactly one JSON object, so corrupt input is not mistaken for an empty object.
    """
    return _evaluate_once(
        _parse_members(text), lambda members: _extract_numeric_members(members, text)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return get(transform(array(value), func), 0)


def _parse_members(text: Column) -> Column:
    """Parse a JSON object into (key, value) pairs with string values.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    ending in a sentinel derived from the input's hash. The sentinel is the second element only if there is none.
    """
    sentinel = md5(text)
    wrapped = concat(lit("["), text, lit(',{"'), sentinel, lit('":0}]'))
    return _evaluate_once(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        lambda objects: when(
            map_contains_key(get(objects, 1), sentinel), map_entries(get(objects, 0))
        ),
    )


def _has_overflowed(member: Column, index: Column, text: Column) -> Column:
    """Detect numeric overflow, reparsing with escapes masked to rule out strings that parse to the same value."""
    masked_member = get(_parse_members(regexp_replace(text, r"\\.", "_")), index)
    return member["value"].isin(_INFINITY_LITERALS) & masked_member["value"].isin(
        _INFINITY_LITERALS
    )


def _extract_numeric_members(members: Column, text: Column) -> Column:
    def is_numeric_and_last_for_key(member: Column, index: Column) -> Column:
        later_keys = F.slice(members["key"], index + 2, size(members))
        is_number = member["value"].rlike(_NUMBER_PATTERN) | _has_overflowed(
            member, index, text
        )
        return is_number & ~array_contains(later_keys, member["key"])

    numeric_members = map_from_entries(F.filter(members, is_numeric_and_last_for_key))
    return transform_values(
        numeric_members, lambda _, value: btrim(value, lit('"')).cast("double")
    )
