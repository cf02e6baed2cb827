"""Strict parsing of JSON lines.

Spark's JSON reader ignores trailing content after the first value and coerces any value to fit a string field.
These helpers require exactly one object per line and accept a field only if it has the expected JSON type.
Non-string fields are declared as variants, which preserve that type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keep the last value for duplicate keys in a variant. Without this setting, the whole line fails to parse.
SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the start of a number, object, array or boolean that Spark has coerced to a string.
_MAYBE_NOT_A_STRING = r'\A(?:[-0-9{\["]|true\z|false\z)'

# Captures everything up to the next number outside a string (group 1) and the number itself (group 2).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# Sentinel for numbers quoted before parsing. Unicode reserves these noncharacters for internal use.
_NUMBER_MARKER = "\ufdd0\ufdd1"


def parse_json_object(line: Column, fields_ddl: str) -> Column:
    """Parse the declared top-level fields into a struct. Return null unless the line is exactly one JSON object."""
    # Wrap the line in an array ending in its hash, a sentinel that comes second only after one complete
    # value. Spark keeps parsing after an error inside a string, then populates the corrupt-record field.
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit('{"_values":['), line, F.lit(',{"_seal":'), sentinel, F.lit("}]}")
    )
    schema = f"_values ARRAY<STRUCT<{fields_ddl}, _seal STRING>>, _error STRING"

    def extract_single_object(parsed: Column) -> Column:
        has_sentinel = F.get(parsed["_values"], 1)["_seal"] == sentinel
        return F.when(
            parsed["_error"].isNull() & has_sentinel, F.get(parsed["_values"], 0)
        )

    return _evaluate_once(
        F.from_json(
            wrapped,
            schema,
            {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_error"},
        ),
        extract_single_object,
    )


def get_string_field(line: Column, parsed: Column, name: str) -> Column:
    """Return a string field, or null if its JSON type is not string. Only ambiguous values are reparsed."""
    variant = F.from_json(line, f"`{name}` VARIANT", _STRICT_JSON_OPTIONS)[name]
    return F.when(
        parsed[name].rlike(_MAYBE_NOT_A_STRING), as_string(variant)
    ).otherwise(parsed[name])


def as_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def as_integer(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def as_number(variant: Column) -> Column:
    return F.when(
        F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )


def as_array(variant: Column) -> Column:
    return variant.try_cast("array<variant>")


def as_string_array(variant: Column) -> Column:
    """Cast to a string array. Return null unless the variant is an array of only strings and nulls."""
    is_string_array = F.schema_of_variant(variant).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, variant.try_cast("array<string>"))


def get_raw_number(line: Column, name: str) -> Column:
    """Return the raw text of a numeric field, so that 12.50 keeps its trailing zero."""
    quoted = F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"')
    return F.from_json(quoted, f"`{name}` STRING", _STRICT_JSON_OPTIONS)[name]


def get_string_map(line: Column, name: str) -> Column:
    """Parse an object field as a map, keeping the last value per key. Non-string values become compact JSON.

    Numbers are parsed as sentinel-prefixed strings to preserve their original formatting at any nesting depth.
    """
    quoted = F.regexp_replace(line, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    entries = F.map_entries(
        F.from_json(quoted, f"`{name}` MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)[name]
    )

    def unquote_numbers(_: Column, value: Column) -> Column:
        return F.regexp_replace(
            value, f'\\A{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
        )

    def deduplicate_keys(items: Column) -> Column:
        reversed_keys = F.reverse(items["key"])
        deduped = F.filter(
            items,
            lambda entry, i: F.array_position(reversed_keys, entry["key"])
            == F.size(items) - i,
        )
        return F.when(
            F.size(F.array_distinct(items["key"])) < F.size(items), deduped
        ).otherwise(items)

    return F.transform_values(
        F.map_from_entries(_evaluate_once(entries, deduplicate_keys)), unquote_numbers
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression, evaluating it once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
