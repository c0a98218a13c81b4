"""Column expressions that read feed text strictly.

Every feed field arrives as text.  These helpers decide whether a value is
readable and turn it into its typed form, entirely with built-in functions so
that the work stays inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time text: YYYY-MM-DD, 'T' or one space, HH:MM:SS, then an
# optional point with one to six fraction digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# An incident id: optional sign and digits, surrounding spaces allowed.
KEY_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# Decimal coordinate text: optional sign, digits, optional fraction of at
# most fifteen digits (the scale of decimal(18,15)).
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,15})?\z"

# Decimal text of any length.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Integer text for the hour of day.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """timestamp_ntz of a feed time, or NULL when NULL or unreadable.

    The text is read as written, with no zone shift and the fraction kept to
    the microsecond; impossible dates such as February 30 are unreadable.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), F.translate(c, "T", " ").try_cast("timestamp_ntz"))


def time_unreadable(c) -> Column:
    """True for non-NULL time text that parse_time cannot read."""
    c = _col(c)
    return c.isNotNull() & parse_time(c).isNull()


def parse_key(c) -> Column:
    """The incident id as a 64-bit integer, or NULL when it is not one."""
    c = _col(c)
    return F.when(c.rlike(KEY_PATTERN), F.trim(c).try_cast("bigint"))


def key_unreadable(c) -> Column:
    """True for a non-NULL id that is not an integer fitting 64 bits."""
    c = _col(c)
    return c.isNotNull() & parse_key(c).isNull()


def parse_coordinate(c) -> Column:
    """decimal(18,15) read exactly from decimal text, else NULL.

    Text with more than fifteen fraction digits or more than three integer
    digits does not fit and reads as NULL rather than being rounded.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(18,15)"))


def coordinate_unreadable(c) -> Column:
    c = _col(c)
    return c.isNotNull() & parse_coordinate(c).isNull()


def coordinate_double(c) -> Column:
    """The double nearest to readable coordinate text, else NULL."""
    c = _col(c)
    return F.when(parse_coordinate(c).isNotNull(), c.try_cast("double"))


def parse_int(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def int_unreadable(c) -> Column:
    c = _col(c)
    return c.isNotNull() & parse_int(c).isNull()


def day_window(day: Column, back: int = 14, ahead: int = 2):
    """Inclusive (start, end) dates around a day: the rolling extract window."""
    return F.date_sub(day, back), F.date_add(day, ahead)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours as a double, microsecond exact, zone free."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 3.6e9


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes as a double, microsecond exact, zone free."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / 6.0e7


def ntz(value) -> Column:
    """A timestamp_ntz literal built from text, so no time zone is ever applied."""
    if isinstance(value, Column):
        return value
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
