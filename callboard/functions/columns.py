"""Column expressions used by the scorecard jobs.

Every helper returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation; none needs a UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from callboard.functions.params import ROUNDING_TIERS

# A duration cell in the dialer's time-in-state export: hours, minutes and
# seconds of ASCII digits, with no range check on any part.
HMS_PATTERN = r"^[0-9]+:[0-9]+:[0-9]+\z"
# A decimal number, with white space around it allowed. A cast to double reads more than that:
# a type letter after the digits ('8d') and hexadecimal numbers.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_time(moment: datetime) -> Column:
    """A time without zone. It is built from text, so the machine's own zone has no part in it."""
    return F.lit(f"{moment:%Y-%m-%d %H:%M:%S.%f}").cast("timestamp_ntz")


def email_login(email: str | Column) -> Column:
    """Text before the first '@', or the whole text when there is none; case kept."""
    return F.substring_index(col(email), "@", 1)


def caller_key(caller: str | Column) -> Column:
    """Call-log key of an agent: the caller lower-cased, not trimmed."""
    return F.lower(col(caller))


def display_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space and the first character of the last name; null if either is null."""
    return F.concat(col(first), F.lit(" "), F.substring(col(last), 1, 1))


def round2(x: str | Column) -> Column:
    """Round to 2 decimals, halves to even on the binary double (NumPy's rounding)."""
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_set(bonus: str | Column, sentinel: str = "$0.00") -> Column:
    """A call counts as a set unless its bonus text is exactly the sentinel; null counts."""
    return ~col(bonus).eqNullSafe(F.lit(sentinel))


def hms_part(value: str | Column, i: int, strict: bool = True) -> Column:
    """Part i (0 hours, 1 minutes, 2 seconds) of an 'H:M:S' text as a long.

    Null gives null. With ``strict`` any other form raises an error that names
    the bad text; otherwise it gives null.
    """
    v = col(value)
    part = F.get(F.split(v, ":"), i).cast("long")
    if strict:
        return (F.when(v.isNull(), F.lit(None).cast("long"))
                .when(v.rlike(HMS_PATTERN), part)
                .otherwise(F.raise_error(F.concat(F.lit("malformed duration: "), v)).cast("long")))
    return F.when(v.rlike(HMS_PATTERN), part)


def hms_valid(value: str | Column) -> Column:
    return col(value).rlike(HMS_PATTERN)


def decimal_hours(h: str | Column, m: str | Column, s: str | Column) -> Column:
    """h + m/60 + s/3600 in doubles, added in that order."""
    return (col(h).cast("double") + col(m).cast("double") / F.lit(60.0)) + col(s).cast("double") / F.lit(3600.0)


def state_hours(h: str | Column, m: str | Column, s: str | Column) -> Column:
    """Hours of one state from its summed parts, rounded to 2 decimals half-even."""
    return round2(decimal_hours(h, m, s))


def whole_hours(hours: str | Column) -> Column:
    return col(hours).cast("long")


def hundredths(hours: str | Column) -> Column:
    """The fractional part of the hours in hundredths, rounded half-even."""
    return F.rint((col(hours) % F.lit(1.0)) * F.lit(100.0))


def tier_round_hours(hours: str | Column, tiers: Sequence[tuple[float, float]] = ROUNDING_TIERS) -> Column:
    """Whole hours plus the tier value chosen by the hundredths.

    ``tiers`` lists (lower bound in hundredths, value) in ascending order; the
    last tier has no upper bound. This is not nearest-quarter rounding.
    """
    c = hundredths(hours)
    step = None
    for low, value in sorted(tiers):
        cond = c >= F.lit(float(low))
        step = F.when(cond, F.lit(float(value))) if step is None else F.when(cond, F.lit(float(value))).otherwise(step)
    return whole_hours(hours).cast("double") + step


def payroll_first_name(name: str | Column) -> Column:
    """First name of a 'Last, First' timecard name.

    The text between the first and second comma loses its first character
    (the space the export writes), then its first letter is upper-cased and
    the rest lower-cased. Null when the name has no comma.
    """
    part = F.get(F.split(col(name), ","), 1)
    return F.concat(F.upper(F.substring(part, 2, 1)), F.lower(F.substr(part, F.lit(3))))


def payroll_initial(name: str | Column) -> Column:
    """Last initial of a 'Last, First' timecard name: its first character, unchanged."""
    return F.substring(col(name), 1, 1)


def finite_number(text: str | Column) -> Column:
    """A text cell read as a double when it is a finite number, else null."""
    v = F.when(col(text).rlike(NUMBER_PATTERN), F.regexp_replace(col(text), r"\s", "").try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def double_text(x: str | Column) -> Column:
    """Shortest decimal text that reads back as the double, with a digit after the point."""
    v = col(x)
    plain = v.cast("string")
    big = F.regexp_replace(v.cast("decimal(38,2)").cast("string"), r"(\.[0-9]*[1-9])0+$|\.0+$", "$1")
    big = F.when(big.contains("."), big).otherwise(F.concat(big, F.lit(".0")))
    return F.when(F.abs(v) >= F.lit(1e7), big).otherwise(plain)


def percent_text(x: str | Column) -> Column:
    """Round to 2 decimals half-even and append '%'; null stays null."""
    return F.concat(double_text(round2(x)), F.lit("%"))
