"""Column expressions for cleaning and parsing codes and manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginflow.functions.arithmetic import ColumnOrName, as_column

ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def clean_text(text: ColumnOrName) -> Column:
    """Remove zero-width spaces and trim surrounding spaces. Other whitespace is preserved."""
    return F.trim(F.replace(text, F.lit(ZERO_WIDTH_SPACE)))


def remove_no_break_spaces(text: ColumnOrName) -> Column:
    """Remove no-break spaces, which spreadsheets use to pad cells."""
    return F.replace(text, F.lit(NO_BREAK_SPACE))


def parse_numeric_code(code: ColumnOrName) -> Column:
    """Parse an all-digit code as a bigint; return null for any other code."""
    code = as_column(code)
    return F.when(code.rlike(r"\A[0-9]+\z"), code.try_cast("bigint"))


def map_code(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up the code in a small static mapping; return null if it is unmapped."""
    code = as_column(code)
    return F.coalesce(*(F.when(code == key, value) for key, value in mapping.items()))


def sql_literal(value: str | int) -> str:
    """Format the value as a SQL literal, for statements that don't support bind parameters."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
