"""Column expressions for parsing the fields, numbers and file names of CSV point files."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sample file names encode the slope and intercept of the line used to generate the points.
SAMPLE_FILE_FORMAT = "samples_for_line_a_%s_b_%s.csv"
SAMPLE_FILE_PATTERN = r"(?:^|/)samples_for_line_a_([^_/\s]+)_b_([^_/\s]+)\.csv\z"

# Spark writes output as a directory of part files and names partition directories `column=value`.
# The lookbehind anchors matches at the start of a name to avoid quadratic matching time.
_OUTPUT_NAME_PATTERN = r"(?<![^/=])([^/=]*+)(?:/part-[^/]*+)?\z"

_FIELD_PATTERN = r',(\s*+"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
_QUOTED_PATTERN = r'^\s*"(.*)"\s*\z'
_DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
_WHITESPACE = " \t\r\n\f\v"


def has_text(line: Column) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return line.rlike(r"\S")


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, ignoring commas inside double quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field."""
    return F.when(
        field.contains('"'), F.regexp_replace(field, _QUOTED_PATTERN, "$1")
    ).otherwise(field)


def parse_header(header: Column) -> Column:
    """Parse a header into lowercase column names, stripped of quotes and surrounding whitespace."""
    fields = split_fields(F.lower(header))
    return F.transform(
        fields, lambda field: F.btrim(unquote(field), F.lit(_WHITESPACE))
    )


def decimal_number(text: Column) -> Column:
    """Parse decimal text as a double, or null if invalid. Values like `1e999` overflow to infinity.

    A plain cast would also accept `nan`, `1d` and hexadecimal numbers.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse text as a 64-bit integer, or null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def sample_file_name() -> Column:
    """Build a sample file name from columns `a` and `b`. Both values round-trip exactly."""
    return F.format_string(SAMPLE_FILE_FORMAT, "a", "b")


def written_name(path: Column | str) -> Column:
    """Extract the logical file name from a path, ignoring any partition prefix or part file."""
    return F.regexp_extract(path, _OUTPUT_NAME_PATTERN, 1)


def parse_line_from_file_name(path: Column | str) -> dict[str, Column]:
    """Parse `a` and `b` from a sample file name. Both are null unless both are finite numbers."""
    a, b = (
        decimal_number(F.regexp_extract(path, SAMPLE_FILE_PATTERN, i)) for i in (1, 2)
    )
    are_finite = (F.abs(a) < math.inf) & (F.abs(b) < math.inf)
    return {"a": F.when(are_finite, a), "b": F.when(are_finite, b)}
