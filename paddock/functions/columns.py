"""Generic, NULL-aware column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text value is a number when, after trimming, it reads as an optional sign,
# digits with an optional decimal fraction, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def clip(c: Column | str, lo=None, hi=None) -> Column:
    """Clamp to [lo, hi] while keeping NULL as NULL.

    ``greatest``/``least`` skip NULL arguments, so a bare ``greatest(x, lo)``
    would turn a missing value into ``lo``; the guard keeps it missing.
    """
    c = col(c)
    out = c
    if lo is not None:
        out = F.greatest(out, lit(lo))
    if hi is not None:
        out = F.least(out, lit(hi))
    return F.when(c.isNull(), F.lit(None)).otherwise(out)


def nan_to_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def trim_ws(c: Column | str) -> Column:
    """Trim ASCII white space (tabs and line breaks included) from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_double(c: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_long(c: Column | str) -> Column:
    """Text to long, accepting only whole numbers (``3.0`` gives 3, ``3.5`` NULL)."""
    t, d = trim_ws(c), parse_double(c)
    # Plain digits never pass through a double, which would merge ids above 2^53.
    plain = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.0+)?$", 1)
    return F.when(plain != "", plain.try_cast("long")).when(d == F.floor(d), d.try_cast("long"))


def safe_div(num: Column, den: Column, default=None) -> Column:
    """``num / den``, or ``default`` when the denominator is 0 or NULL."""
    q = F.try_divide(num, den)
    return q if default is None else F.coalesce(q, F.lit(default))


def fmt_num(c: Column | str, decimals: int) -> Column:
    """Format a number with fixed decimals after rounding half away from zero; NULL prints '?'."""
    c = col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit("?")).otherwise(
        F.format_number(F.round(c, decimals), decimals).alias("x")
    )


def fmt_plain(c: Column | str, decimals: int) -> Column:
    """Fixed decimals without thousands separators; NULL or NaN prints '?'."""
    c = col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit("?")).otherwise(
        F.format_string(f"%.{decimals}f", F.round(c, decimals))
    )


def text_or_q(c: Column | str) -> Column:
    """Any value as text, '?' when NULL."""
    return F.coalesce(col(c).cast("string"), F.lit("?"))
