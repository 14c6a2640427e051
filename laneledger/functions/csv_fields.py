"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates stray quotes, padding and thousands separators, and doesn't report why
a line is malformed. Loads need both strict validation and a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

# Quantifiers are possessive so that a very long field can't exhaust the regex engine's stack.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT_PATTERN = r'[^",]*+'
_LINE_PATTERN = rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|{_UNQUOTED_TEXT_PATTERN}),)++\z'
_FIELD_PATTERN = rf'"?+((?<="){_QUOTED_TEXT_PATTERN}|{_UNQUOTED_TEXT_PATTERN})"?+,'

# Required text format for each data type. Year 0000 is not a valid calendar year.
_TYPE_PATTERNS = {
    IntegerType: r"\A-?\d++\z",
    DecimalType: r"\A-?\d++(?:\.\d++)?\z",
    TimestampNTZType: r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z",
}
_FRACTIONAL_TIMESTAMP_PATTERN = _TYPE_PATTERNS[TimestampNTZType].replace(
    r"\z", r"(?:\.\d{1,6})?\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into fields for ``field_text``; return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(_LINE_PATTERN),
        F.regexp_extract_all(terminated, F.lit(_FIELD_PATTERN)),
    )


def field_text(fields_col: str, index: int) -> Column:
    """Return the unescaped field at ``index`` of a ``split_fields`` column, or null if empty."""
    return F.expr(f"""nullif(replace(get({fields_col}, {index}), '""', '"'), '')""")


def parse_value(
    text: Column, data_type: DataType, fractional_seconds: bool = False
) -> Column:
    """Parse text as ``data_type``; return null if it is malformed, invalid or out of range.

    With ``fractional_seconds``, timestamps may have up to six fractional digits.
    """
    if isinstance(data_type, StringType):
        return text
    allow_fraction = fractional_seconds and isinstance(data_type, TimestampNTZType)
    pattern = (
        _FRACTIONAL_TIMESTAMP_PATTERN
        if allow_fraction
        else _TYPE_PATTERNS[type(data_type)]
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type))
