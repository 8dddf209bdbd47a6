"""Cleaning and typing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: the Unicode White_Space set
# plus the four information separators U+001C..U+001F.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An optional sign and ASCII digits: the accepted spelling of a year.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A finite decimal literal: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A period code: one upper-case letter and two digits.
PERIOD_PATTERN = r"^[A-Z][0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space characters other than the plain space.
OTHER_WHITESPACE = [ch for ch in UNICODE_WHITESPACE if ch != " "]


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware, like ``str.strip``).

    Fields are padded with plain spaces, which the built-in space trim removes
    cheaply; the trim over the whole white space set, several times slower per
    value, runs only on values that still start or end with another white space
    character. Both paths give the result of the full trim.
    """
    spaced = F.trim(_col(c))
    other_edge = F.left(spaced, F.lit(1)).isin(OTHER_WHITESPACE) | F.right(spaced, F.lit(1)).isin(OTHER_WHITESPACE)
    return F.when(other_edge, F.btrim(spaced, F.lit(UNICODE_WHITESPACE))).otherwise(spaced)


def clean_text(c: Column | str) -> Column:
    """Stripped text, with the empty string turned into null."""
    return F.nullif(strip(c), F.lit(""))


def parse_int(text: Column | str) -> Column:
    """Integer from text that is an optional sign and digits, else null.

    ``text`` should already be stripped. Values outside the int range are null.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_decimal_double(text: Column | str) -> Column:
    """Double from text that is a finite decimal literal, else null ('-', 'NaN', '')."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def thousandths(value: Column | str) -> Column:
    """A value with at most three decimals as an exact count of thousandths.

    Sums of these whole decimals are exact, so equal decimal totals compare equal. They
    hold values of up to 25 digits before the point; a longer one has no count (null).
    """
    return F.rint(_col(value) * F.lit(1000)).try_cast("decimal(28,0)")


def from_thousandths(total: Column | str) -> Column:
    """Back from a count of thousandths to the nearest double."""
    return _col(total).cast("double") / F.lit(1000.0)


def md5_hex(content: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of raw bytes."""
    return F.md5(_col(content))


def whole_number_text(value: Column | str) -> Column:
    """Format a number rounded half-to-even, with thousands separators and no decimals."""
    return F.format_number(_col(value), 0)
