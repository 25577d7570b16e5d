"""Strict parsing of text fields into typed values; anything malformed becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arealens.functions.text import col_of

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. 'NaN', 'inf', '12d' and blanks do not match. The end is \z because $ would
# also match before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def coerce_number(c: Column | str) -> Column:
    """Parse decimal text to a finite double, else NULL.

    The pattern is checked before the cast because Spark's cast accepts 'NaN',
    'Infinity' and suffixes such as '12d'; overflow to infinity is rejected too.
    """
    c = col_of(c)
    x = c.try_cast("double")
    return F.when(
        c.rlike(DECIMAL_PATTERN) & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x
    )


def coerce_date(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' text to a DATE; impossible dates such as 2024-02-30 become NULL.

    The pattern admits only the exact layout, so Spark's own string-to-date cast (which
    alone would also accept forms like '2024-1-1') gives the same result as a strict
    formatter, at about half the cost per row."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def coerce_timestamp(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD' text to a zone-less timestamp at midnight, else NULL."""
    return coerce_date(c).cast("timestamp_ntz")


def round_half_even_long(c: Column | str) -> Column:
    """Round half to even and cast to BIGINT; values outside the BIGINT range become NULL."""
    return F.bround(col_of(c), 0).try_cast("long")


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to `places` decimals, halves away from zero.

    Scaling by a power of ten first avoids the decimal-string rounding of Spark's
    `round` on doubles, which treats 1.005 as exactly representable.
    """
    scale = float(10**places)
    x = col_of(c) * F.lit(scale)
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)
