"""Date text parsing for the exports and the rate API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first export dates: day/month/year with one or two digits for day and
# month and four for the year, optionally a space and hour:minute or
# hour:minute:second, up to 23:59:59. There is no year 0.
# Examples: "04/09/2011 00:00:00", "4/9/2011 0:00", "04/09/2011".
DAY_FIRST_PATTERN = (r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}"
                     r"( ([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d)?)?\z")

# ISO calendar dates as the rate API receives them: yyyy-mm-dd.
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_day_first(text: Column) -> Column:
    """Day-first text to a date, dropping the time; NULL when it is not a real date.

    Text that does not match the layout, or names an impossible date such as
    31/02/2019 or 00/00/0000, gives NULL. One regular-expression match checks
    the layout; the calendar check parses only the date part.
    """
    date_part = F.substring_index(text, " ", 1)
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(date_part, "d/M/y"))


def day_first_violation(text: Column) -> Column:
    """True for non-null text that does not parse as a day-first date."""
    return text.isNotNull() & parse_day_first(text).isNull()


def parse_iso_date(text: Column) -> Column:
    """Strict yyyy-mm-dd text to a date; anything else gives NULL."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "y-M-d"))


def month_start(date: Column) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")
