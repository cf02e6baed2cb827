"""Conversions between strings and numbers that are stricter than Spark's casts."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces. Return null for '7.0' or on overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double. Return null for values such as 'NaN', '1e3' and '1,020.25'."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_text(value: Column) -> Column:
    """Cast to string: arrays as '[a, b]', structs as '{a}', maps as '{k -> v}', doubles in their shortest form."""
    text = value.cast("string")
    has_exponent = (F.typeof(value) == "double") & text.contains("E")
    return F.when(
        has_exponent, _format_shortest_double(text.try_cast("double"))
    ).otherwise(text)


def _format_shortest_double(number: Column) -> Column:
    """Return the shortest scientific notation that round-trips. Java 17 prints extra digits for values like 2e23."""
    candidates = F.array(
        *[F.format_string(f"%.{precision}E", number) for precision in range(1, 18)]
    )
    shortest = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == number), 0
    )
    return F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(value), value)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def converted_columns(
    names: Iterable[str], numeric: Collection[str] = (), textual: Collection[str] = ()
) -> list[Column]:
    """Build a projection of ``names``, converting ``numeric`` columns to doubles and ``textual`` columns to strings."""

    def convert_column(name: str) -> Column:
        if name in numeric:
            return parse_decimal(F.col(name))
        return to_text(F.col(name)) if name in textual else F.col(name)

    return [convert_column(name).alias(name) for name in names]
