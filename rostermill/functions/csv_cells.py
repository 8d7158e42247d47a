"""Spreadsheet-safe CSV cells and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell starting with one of these would be run as a formula by a spreadsheet.
FORMULA_STARTS = ("=", "+", "-", "@")


def escape_csv_cell(c: Column) -> Column:
    """Null -> ''; a formula start gets a leading apostrophe; then quote if needed.

    Quoting applies when the text holds a comma, a double quote, CR or LF: every
    quote is doubled and the cell wrapped in quotes. Non-text values are cast to
    text first, so '-5' becomes "'-5".
    """
    t = F.coalesce(c.cast("string"), F.lit(""))
    neutral = F.when(F.substring(t, 1, 1).isin(*FORMULA_STARTS), F.concat(F.lit("'"), t)).otherwise(t)
    quoted = F.concat(F.lit('"'), F.replace(neutral, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(neutral.rlike('[,"\\r\\n]'), quoted).otherwise(neutral)


def bool_text(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("")).when(c, F.lit("true")).otherwise(F.lit("false"))


def iso_timestamp(c: Column) -> Column:
    """UTC timestamp as yyyy-MM-ddTHH:mm:ss.SSSZ (milliseconds, like JavaScript's toISOString)."""
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def csv_line(cells: list[Column]) -> Column:
    """Escape each cell and join with commas."""
    return F.concat_ws(",", *[escape_csv_cell(c) for c in cells])
