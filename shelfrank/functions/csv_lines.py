"""Strict parsing of two-field CSV lines. Spark's built-in parser repairs malformed quoting instead of reporting it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+)'
_TWO_FIELDS = rf"\A{_FIELD},{_FIELD}\z"


def is_csv_pair(line: Column) -> Column:
    """Check that the line has exactly two fields, each either free of quotes or properly quoted."""
    return line.isNotNull() & line.rlike(_TWO_FIELDS)


def csv_pair_field(line: Column, position: int) -> Column:
    """Extract and unquote field 1 or 2. Return an empty string if the line is not a valid pair."""
    field = F.regexp_extract(line, _TWO_FIELDS, position)
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
