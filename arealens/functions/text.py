"""Name keys and code cleaning, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: the ASCII controls tab, line feed,
# vertical tab, form feed and carriage return, the separators 0x1c-0x1f, space,
# next line, no-break space, and the Unicode space, line and paragraph separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def canonical_name(c: Column | str, qualifier: str = " (nsw)") -> Column:
    """Join key of an official suburb name.

    Strip, lower-case, delete every occurrence of the state qualifier, then replace
    non-overlapping double spaces by single ones in one left-to-right pass (so three
    spaces become two). Other qualifiers are kept.
    """
    key = F.lower(strip_ws(c))
    key = F.replace(key, F.lit(qualifier), F.lit(""))
    return F.replace(key, F.lit("  "), F.lit(" "))


def simple_name_key(c: Column | str, null_as_empty: bool = True) -> Column:
    """Join key of a typed locality or offence suburb: strip and lower-case only."""
    c = col_of(c)
    if null_as_empty:
        c = F.coalesce(c, F.lit(""))
    return F.lower(strip_ws(c))


def clean_postcode(c: Column | str) -> Column:
    """Post code as text minus one trailing '.0'; null stays null."""
    s = col_of(c).cast("string")
    return F.when(s.endswith(".0"), s.substr(F.lit(1), F.length(s) - 2)).otherwise(s)


def strip_code_prefix(c: Column | str, prefix: str = "SAL") -> Column:
    """Census area code minus every literal occurrence of the prefix (case-sensitive)."""
    return F.replace(col_of(c).cast("string"), F.lit(prefix), F.lit(""))
