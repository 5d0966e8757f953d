"""Parse text from reports and staging tables. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

from gurney.functions.columns import as_column

# Unicode whitespace. Spark's trim leaves newlines and the no-break spaces of French typography.
SPACE = r"\p{IsWhite_Space}"
# Nine digits always fit in a 32-bit integer.
_INTEGER_PATTERN = "[+-]?[0-9]{1,9}"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-[0-3][0-9]\z"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def integer(text: Column | str) -> Column:
    """Parse an integer if the trimmed text is an optional sign followed by one to nine digits."""
    text = as_column(text)
    # Fast path: nearly all numbers are in Spark's canonical format, which is far cheaper to check.
    is_candidate = (octet_length(text) <= 9) & text.between("0", "999999999")
    is_canonical = is_candidate & (text.try_cast("int").cast("string") == text)
    matches_pattern = text.rlike(rf"\A{SPACE}*+{_INTEGER_PATTERN}{SPACE}*+\z")
    return (
        when(is_canonical, text)
        .when(matches_pattern, regexp_extract(text, _INTEGER_PATTERN, 0))
        .cast("int")
    )


def real_date(text: Column | str) -> Column:
    """Parse a date if the text is exactly ``YYYY-MM-DD`` and a valid calendar date."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def padded_code(code: Column | str) -> Column:
    """Restore the leading zero that spreadsheets drop from a region code: ``7`` becomes ``07``."""
    code = as_column(code)
    return when(code.isin(*"0123456789"), concat(lit("0"), code)).otherwise(code)


def unpadded_code(code: Column | str) -> Column:
    """Strip a region code's leading zero to match analysts' exports: ``07`` becomes ``7``."""
    return regexp_replace(code, r"\A0(?=[0-9]\z)", "")


def is_total_name(name: Column | str) -> Column:
    """Check whether a name marks a total row, i.e. starts with ``total`` (case-insensitive)."""
    return as_column(name).rlike(r"(?i)\Atotal")


def format_flag(flag: Column | str) -> Column:
    """Format a boolean as ``True`` or ``False``, as used in the extracts."""
    return when(as_column(flag), "True").otherwise("False")


def flag_number(text: Column | str) -> Column:
    """Return 1 if the text is exactly ``True``, otherwise 0."""
    return when(as_column(text) == "True", 1).otherwise(0)
