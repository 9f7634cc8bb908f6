"""Scalar column expressions: rounding, money sums, lenient casts, buckets, dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of a decimal number with optional sign, fraction and exponent, padded by white space. They leave out
# what Spark's cast takes besides: words like 'NaN' and a type letter behind the number.
NUMBER_CHARACTERS = r"^[\s0-9+.eE-]+$"
# The two accepted timestamp layouts.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
# Text that counts as a true return flag, after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]

DAY_SECONDS = 86400


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals by scaling: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def cents(c) -> Column:
    """A two-decimal money value as exact integer cents."""
    return F.rint(col_(c) * F.lit(100.0)).cast("bigint")


def sum_money(c) -> Column:
    """Exact sum of two-decimal amounts: integer cents summed, divided once."""
    return F.sum(cents(c)) / F.lit(100.0)


def sum_money_or_zero(c) -> Column:
    return F.coalesce(sum_money(c), F.lit(0.0))


def mean_money(c) -> Column:
    """Mean of two-decimal amounts from an exact cent sum."""
    return (F.sum(cents(c)) / F.count(col_(c))) / F.lit(100.0)


def lenient_double(c) -> Column:
    """Number text to double; anything that is not a plain decimal number is null.

    Spark repeats this expression wherever the number is used, and Java only compiles short methods, so it is kept short.
    """
    c = col_(c)
    return F.when(c.rlike(NUMBER_CHARACTERS), c.try_cast("double"))


def lenient_int(c) -> Column:
    """Number text truncated toward zero; null or unparseable text gives 0."""
    return F.coalesce(lenient_double(c).try_cast("int"), F.lit(0))


def lenient_timestamp(c) -> Column:
    """'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' naming a real calendar time, else null."""
    c = col_(c)
    # The cast reads the text as it stands, whatever the session's time zone skips or repeats.
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def lenient_flag(c) -> Column:
    """True for the usual spellings of yes; false for anything else, null included."""
    return F.coalesce(F.lower(F.trim(col_(c))).isin(TRUE_WORDS), F.lit(False))


def elapsed_days(start, end) -> Column:
    """Whole elapsed days from ``start`` to ``end``: floor(seconds / 86400)."""
    seconds = F.timestamp_diff("SECOND", col_(start), col_(end))
    return F.floor(seconds / F.lit(DAY_SECONDS)).cast("int")


def month_index(c) -> Column:
    """Calendar month as one integer, year * 12 + month - 1."""
    return F.year(col_(c)) * 12 + F.month(col_(c)) - 1


def month_label(index) -> Column:
    """'yyyy-MM' text of a month index."""
    index = col_(index)
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def right_closed_bucket(c, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed interval (edges[i], edges[i+1]] holding the value.

    ``edges`` may end with None for an open upper bound. Values outside every
    interval, and nulls, give null.
    """
    c = col_(c)
    # Each interval starts where the one before ends, so its upper edge is enough.
    expr = F.when(c <= F.lit(edges[0]), F.lit(None).cast("string"))
    for hi, label in zip(edges[1:], labels):
        expr = expr.when(c.isNotNull() if hi is None else c <= F.lit(hi), F.lit(label))
    return expr


def pct_change(new, old, digits: int = 2) -> Column:
    """rnd((new - old) / old * 100), and 0 when the base is 0 or missing."""
    new, old = col_(new), col_(old)
    return F.when(old.isNull() | (old == 0), F.lit(0.0)).otherwise(rnd((new - old) / old * F.lit(100.0), digits))


def safe_ratio_pct(num, den, digits: int = 2) -> Column:
    """rnd(num / den * 100) with a null for a zero or missing denominator."""
    return rnd(F.try_divide(col_(num).cast("double"), col_(den)) * F.lit(100.0), digits)


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col_(c))
