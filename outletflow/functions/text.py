"""Text, month and date helpers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve English month names, in calendar order, as the sales tables
# spell them.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH_SPELLINGS = {name[:n].lower(): name for name in MONTH_NAMES for n in range(3, len(name) + 1)}

# Leading or trailing white space in the Unicode sense, plus the four
# information separators (U+001C to U+001F) that Python's str.strip also
# removes.
_EDGE_WHITE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# One or two digits for day and month, four for the year.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (tabs included); NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_WHITE_SPACE, "")


def is_month_name(c: str | Column) -> Column:
    """True when the text is exactly one of the twelve month names."""
    return F.coalesce(_col(c).isin(*MONTH_NAMES), F.lit(False))


def month_number(c: str | Column) -> Column:
    """1 to 12 for an exact month name, else NULL."""
    expr = None
    for number, name in enumerate(MONTH_NAMES, start=1):
        expr = (F.when(_col(c) == name, F.lit(number)) if expr is None
                else expr.when(_col(c) == name, F.lit(number)))
    return expr


def month_index(year: str | Column, month: Column) -> Column:
    """Months since the start of year 0, as a long, for a month's number 1 to 12."""
    return _col(year).cast("bigint") * 12 + month - 1


def index_year(index: str | Column) -> Column:
    """The year of a month_index."""
    return F.floor(_col(index) / 12).cast("int")


def index_month_name(index: str | Column) -> Column:
    """The English month name of a month_index."""
    return F.element_at(F.array(*map(F.lit, MONTH_NAMES)), (F.pmod(_col(index), F.lit(12)) + 1).cast("int"))


def readable_month(c: str | Column) -> Column:
    """The month name that text stands for, else NULL. The text may be the name
    or its first three or more letters, in either case, with white space around."""
    lower = F.translate(F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r\u00a0")), ascii_uppercase, ascii_lowercase)
    names = F.create_map(*[F.lit(text) for pair in _MONTH_SPELLINGS.items() for text in pair])
    # Most lines hold an exact name, which needs no look-up.
    return F.when(_col(c).isin(*MONTH_NAMES), _col(c)).otherwise(F.try_element_at(names, lower))


def month_name_of(date: Column) -> Column:
    """Full English month name of a date (``monthname`` gives only ``Jan``)."""
    return F.date_format(date, "MMMM")


def month_end_utc(year: str | Column, month: str | Column) -> Column:
    """First instant (UTC) of the month after ``year``/``month``; NULL unless
    the month is an exact name and the year is present."""
    number = month_number(month)
    next_year = _col(year) + F.when(number == 12, F.lit(1)).otherwise(F.lit(0))
    next_month = number % 12 + 1
    return F.try_make_timestamp(
        next_year, next_month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def parse_day_month_year(c: str | Column) -> Column:
    """A date written day/month/year with one or two digits for day and month
    and four for the year; NULL for anything else, impossible dates included."""
    text = _col(c)
    return F.when(text.rlike(_DAY_MONTH_YEAR), F.try_to_date(text, "d/M/yyyy"))
