"""Expressions for accounting months and free-text dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.text import is_full_match

MONTH_SUFFIX = "月"
EXCEL_EPOCH = date(1899, 12, 30)

# Supported formats for manually entered dates.
_YEAR = "(19|2[0-9])[0-9]{2}"
_MONTH_OR_DAY = "[0-9]{1,2}"
_DATES_WITH_YEAR = (
    rf"{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}( 00:00:00)?",
    rf"{_YEAR}/{_MONTH_OR_DAY}/{_MONTH_OR_DAY}",
    rf"{_YEAR}\.{_MONTH_OR_DAY}\.{_MONTH_OR_DAY}",
    rf"{_YEAR}年{_MONTH_OR_DAY}月{_MONTH_OR_DAY}日",
)
_DATE_WITHOUT_YEAR = rf"{_MONTH_OR_DAY}月{_MONTH_OR_DAY}日"
_DAY_SERIAL = "[0-9]{5}"


def month_label(month: Column) -> Column:
    """Format a month number for sheet names and summary prefixes: 4 becomes '4月'."""
    return F.concat(month.cast("string"), F.lit(MONTH_SUFFIX))


def month_of_sheet(sheet_name: Column) -> Column:
    """Return the month number of a sheet named exactly 1月 to 12月, otherwise null."""
    return F.regexp_extract(
        sheet_name, rf"\A([1-9]|1[0-2]){MONTH_SUFFIX}\z", 1
    ).try_cast("int")


def month_in_file_name(file_name: Column) -> Column:
    """Return the basename's prefix before the first 月 as an int, or null if not all digits."""
    prefix = F.substring_index(F.substring_index(file_name, "/", -1), MONTH_SUFFIX, 1)
    return F.when(is_full_match(prefix, "[0-9]{1,9}"), prefix).cast("int")


def previous_month(month: Column) -> Column:
    """Return the previous month number, wrapping from January to December."""
    return F.when(month == 1, 12).otherwise(month - 1)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_sequence(month: Column | str) -> Column:
    """Aggregate a group into an array of every calendar month from its earliest to its latest."""
    return F.sequence(F.min(month), F.max(month), F.expr("interval 1 month"))


def parse_invoice_date(text: Column, default_year: Column) -> Column:
    """Parse a free-text date, using `default_year` if it has no year. Invalid dates return null."""
    normalized = F.translate(text, "/.年月日", "----")
    iso_text = F.when(is_full_match(text, "|".join(_DATES_WITH_YEAR)), normalized).when(
        is_full_match(text, _DATE_WITHOUT_YEAR),
        F.format_string("%04d-%s", default_year, normalized),
    )
    excel_serial = F.when(is_full_match(text, _DAY_SERIAL), text).cast("int")
    return F.coalesce(
        iso_text.try_cast("date"), F.date_add(F.lit(EXCEL_EPOCH), excel_serial)
    )
