"""Parsers for machine-generated and manually entered dates, plus month arithmetic."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from meterhouse.functions.values import as_column

# The range of full years a nanosecond timestamp can represent. Dates outside it are typos, and
# pandas could not load them from the Feather tables.
MIN_YEAR = 1678
MAX_YEAR = 2261

YEAR_FIRST_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Day, month and year as entered by inspectors, each optionally separated by one non-digit.
DAY_FIRST_PATTERN = r"([0-9]{1,2})[^0-9]?([0-9]{1,2})[^0-9]?([0-9]{2,4})"


class DateParts(NamedTuple):
    """Numeric components of a manually entered date. All are null if the pattern doesn't match."""

    day: Column
    month: Column
    year: Column


def read_iso_date(text: Column | str) -> Column:
    """Parse ``yyyy-M-d``. Return null for other formats, invalid dates and out-of-range years."""
    text = as_column(text)
    year_in_range = substring(text, 1, 4).between(str(MIN_YEAR), str(MAX_YEAR))
    return when(text.rlike(YEAR_FIRST_PATTERN) & year_in_range, text.try_cast("date"))


def mask_non_digits(text: Column | str, separator: str = "-") -> Column:
    """Replace each character outside 0-9 with ``separator``, without collapsing runs."""
    escaped_separator = separator.replace("\\", "\\\\").replace("$", "\\$")
    return regexp_replace(text, "[^0-9]", escaped_separator)


def split_date_parts(text: Column | str) -> DateParts:
    """Extract the day, month and year from the first match anywhere in ``text``."""
    groups = (regexp_extract(text, DAY_FIRST_PATTERN, group) for group in (1, 2, 3))
    return DateParts(*(nullif(digits, lit("")).cast("bigint") for digits in groups))


def read_day_first_date(text: Column | str) -> Column:
    """Parse a manually entered date such as ``5/6/14``, ``04052013`` or ``17.10.2022 09:40``.

    Years below 100 map to the 2000s. Year-first input is not detected: ``2010-02-01`` parses as
    20 October 2002. Returns null if there is no valid date or the year is out of range.
    """
    day, month, year = split_date_parts(text)
    full_year = year + when(year < 100, 2000).otherwise(0)
    date_str = concat_ws("-", full_year, month, day)
    return when(full_year.between(MIN_YEAR, MAX_YEAR), date_str.try_cast("date"))


def calendar_year(date_col: Column | str) -> Column:
    """Return the year of a date as a bigint, the type of every integer in the warehouse."""
    return F.year(date_col).cast("bigint")


def epoch_month(date_col: Column | str) -> Column:
    """Return the number of months from January 1970 to the month of ``date_col``."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def first_day_of_month(months_since_epoch: Column | str) -> Column:
    """Convert an ``epoch_month`` value to the first day of that month."""
    return add_months(lit("1970-01-01").cast("date"), as_column(months_since_epoch))
