"""Text cleaning expressions for release cells: periods, counts and names.

All of these are built-in Spark expressions (regular expressions, casts and
map lookups), so they run inside whole-stage code generation on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cleaned count cell that reads as a decimal number: optional sign, digits
# with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# White space trimmed from cell edges: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE = " \t\n\x0b\x0c\r"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, CR, LF, ...)."""
    return F.trim(c, F.lit(WHITESPACE))


# Period text forms: the shape of a trimmed text picks the one format it is
# read with, so no row pays for failed parse attempts. Month names are
# English in any case; numeric forms are day first; month-only forms give
# the first day of the month.
PERIOD_FORMATS = (
    (r"^[A-Za-z]{3} [0-9]{4}$", "MMM yyyy"),              # Apr 2023
    (r"^[A-Za-z]{4,} [0-9]{4}$", "MMMM yyyy"),            # April 2023
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),    # 1/4/2023, 01/04/2023
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),      # 2023-04-01
    (r"^[0-9]{4}-[0-9]{2}$", "yyyy-MM"),                  # 2023-04
    (r"^[0-9]{1,2} [A-Za-z]{4,} [0-9]{4}$", "d MMMM yyyy"),  # 1 April 2023
    (r"^[0-9]{1,2} (?i:may) [0-9]{4}$", "d MMM yyyy"),       # 1 May 2023, whose full name is short
)


def period_from_trimmed(t: Column) -> Column:
    """The date a trimmed period text denotes, or null when no form fits."""
    expr = None
    for shape, fmt in PERIOD_FORMATS:
        parsed = F.try_to_date(t, fmt)
        expr = F.when(t.rlike(shape), parsed) if expr is None else expr.when(t.rlike(shape), parsed)
    return expr


def period_to_date(period: Column) -> Column:
    """The date a release period text denotes, or null if it fits no form.

    The text is trimmed and then read with the format of
    :data:`PERIOD_FORMATS` whose shape it has. Inside a larger projection
    prefer staging ``strip_ws`` into its own column and calling
    :func:`period_from_trimmed`, which keeps generated code small.
    """
    return period_from_trimmed(strip_ws(period))


def clean_count_text(raw: Column) -> Column:
    """A count cell with every ``*`` (suppressed count) read as ``0``, trimmed."""
    return strip_ws(F.replace(raw, F.lit("*"), F.lit("0")))


def count_from_clean_text(t: Column) -> Column:
    """The integer a cleaned count text is read as (see :func:`count_value`)."""
    value = (F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))
             .when(t.rlike(NUMBER_PATTERN), t.try_cast("double").try_cast("long")))
    return F.coalesce(value, F.lit(0).cast("long"))


def count_value(raw: Column) -> Column:
    """The integer a count cell is read as.

    Every ``*`` (suppressed count) becomes ``0``, then white space is trimmed;
    text that reads as a decimal number is truncated toward zero, anything
    else (null, empty, ``-``, ``1,234``, words) is 0.
    """
    return count_from_clean_text(clean_count_text(raw))


def count_is_number(raw: Column) -> Column:
    """True when the cleaned cell reads as a number (see :func:`count_value`)."""
    return F.coalesce(clean_count_text(raw).rlike(NUMBER_PATTERN), F.lit(False))
