"""Text and amount expressions shared by the feed and page operators.

Everything here builds JVM-side ``Column`` expressions, so the work stays in
whole-stage codegen and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space (includes the non-breaking space, which plain \s misses).
WS = r"(?U)\s"

# A plain decimal number: optional sign, digits with an optional point, or a
# leading point ("12", "12.5", "12.", ".5", "-3").
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, NBSP, newlines)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c: str | Column) -> Column:
    """Collapse runs of white space to one space and trim the ends."""
    return strip_ws(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes NULL; white space and other values stay."""
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """NULL, '' or white space only."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def is_plain_number(c: str | Column) -> Column:
    return col_of(c).rlike(PLAIN_NUMBER)


def parse_amount(c: str | Column) -> Column:
    """The feed amount rule.

    Trim, drop one leading '<' and every thousands comma; a plain decimal
    number becomes a double ('<1' -> 1, '1,200' -> 1200, '12.0' -> 12),
    anything else ('', 'nan', 'About') is NULL.
    """
    t = strip_ws(c)
    t = F.regexp_replace(t, r"^<", "")
    t = F.regexp_replace(t, ",", "")
    return F.when(is_plain_number(t), t.try_cast("double"))


def parse_threshold(c: str | Column) -> Column:
    """A typed search threshold: trimmed plain decimal as double, else NULL."""
    t = strip_ws(c)
    return F.when(is_plain_number(t), t.try_cast("double"))


def capitalize_words(c: str | Column) -> Column:
    """First letter of each space-separated word upper, the rest lower."""
    return F.initcap(col_of(c))


def usable_number(c: str | Column) -> Column:
    """True when the value is a number: not NULL and not NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)
