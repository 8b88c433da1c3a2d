"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validity bounds of type 2 versions: a key's first version opens at the
# start of time and its current version stays open until the end of time.
BEGINNING_OF_TIME = _dt.date(1900, 1, 1)
END_OF_TIME = _dt.date(9999, 12, 31)

# Label of the Unknown member that failed lookups resolve to (surrogate key 0).
UNKNOWN = "Unknown"

# Thirty days, the readmission window, in microseconds (720 hours).
THIRTY_DAYS_US = 30 * 24 * 3600 * 1_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """Calendar date as the integer yyyyMMdd; NULL stays NULL."""
    d = F.to_date(col_(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c) -> Column:
    """Inverse of :func:`date_key`, by integer arithmetic rather than string parsing."""
    k = col_(c)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_month(c) -> Column:
    """'yyyy-MM' label of a date or timestamp."""
    return F.date_format(col_(c), "yyyy-MM")


def month_name(c) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(col_(c), "MMMM")


def is_weekend(c) -> Column:
    """True on Saturdays and Sundays (Spark numbers Sunday 1, Saturday 7)."""
    return F.dayofweek(col_(c)).isin(1, 7)


def completed_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    Compares yyyyMMdd integers, so a 29 February birthday is reached on
    1 March in non-leap years. A birth after ``as_of`` gives a negative value
    truncated toward zero, but never 0. NULL in, NULL out.
    """
    b, a = date_key(birth), date_key(as_of)
    diff = a - b
    return F.when(diff >= 0, F.floor(diff / 10000)).when(diff < 0, -F.greatest(F.floor(-diff / 10000), F.lit(1))).cast("int")


def age_group(age) -> Column:
    """Child under 18, Adult 18-39, Middle Age 40-64, Senior 65 and over, Unknown for NULL."""
    a = col_(age)
    return (F.when(a.isNull(), F.lit(UNKNOWN))
            .when(a < 18, "Child").when(a < 40, "Adult")
            .when(a < 65, "Middle Age").otherwise("Senior"))


def display_name(first, last) -> Column:
    """First name, one space, last name as stored; NULL when either is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def rate_half_up(numerator, denominator, places: int = 4) -> Column:
    """numerator / denominator rounded half-up to ``places`` decimals, as a double.

    Computed in decimal so that 1/32 gives 0.0313, not the binary 0.0312;
    NULL when the denominator is 0 or NULL.
    """
    n = col_(numerator).cast("decimal(38,0)")
    d = col_(denominator).cast("decimal(38,0)")
    return F.round(F.try_divide(n, d), places).cast("double")


def ratio(numerator, denominator) -> Column:
    """Plain double ratio; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def epoch_micros(c) -> Column:
    """Wall-clock timestamp as microseconds since 1970-01-01, independent of time zone.

    Used as the ordering of range frames over time (a 720-hour window is a
    plain integer range).
    """
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                            col_(c).cast("timestamp_ntz"))


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), keep inner text."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def normalized_status(c) -> Column:
    """Claim status trimmed of surrounding white space and lower-cased."""
    return F.lower(strip_space(c))


def normalized_text(c) -> Column:
    """Text trimmed of surrounding white space and case-folded, for matching names."""
    return F.lower(strip_space(c))
