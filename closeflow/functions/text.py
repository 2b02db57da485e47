"""Normal forms and status tests.

Account numbers and status words arrive in mixed case and with trailing blanks. The
normal form removes trailing spaces and upper-cases; leading spaces are kept, so they
still distinguish values. Every comparison of numbers, type words or status words goes
through :func:`norm`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE = "ACTIVE"
CLOSED = "CLOSED"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Normal form: trailing spaces removed, upper-cased; null stays null."""
    return F.upper(F.rtrim(_col(c)))


def is_active(status: str | Column) -> Column:
    """True when the normal status is ACTIVE; false (never null) otherwise."""
    return F.coalesce(norm(status) == F.lit(ACTIVE), F.lit(False))


def is_closed(status: str | Column) -> Column:
    """True when the normal status is CLOSED; false (never null) otherwise."""
    return F.coalesce(norm(status) == F.lit(CLOSED), F.lit(False))


def ts_text(ts: str | Column, sep: str = " ") -> Column:
    """Timestamp as text: 'yyyy-MM-dd HH:mm:ss', plus '.' and six digits when the fraction is nonzero."""
    c = _col(ts)
    base = F.date_format(c, f"yyyy-MM-dd'{sep}'HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == F.lit("000000"), base
    ).otherwise(F.concat(base, F.lit("."), frac))


def digits_like(value: Column, key: Column, seed: int, field: str) -> Column:
    """Random digits 0-9, as many as `value` has characters (code points).

    Each digit is a hash of (seed, row key, field name, position), so the result does not
    depend on the masked value, on partitioning or on task retries. Null or empty values
    become the empty string.
    """
    n = F.coalesce(F.char_length(value), F.lit(0))
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    digits = F.transform(
        positions,
        lambda i: F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field), i), F.lit(10)).cast("string"),
    )
    return F.when(n == 0, F.lit("")).otherwise(F.array_join(digits, ""))


def row_key(*cols: str | Column) -> Column:
    """A stable bigint id from a row's own values: the first 60 bits of an MD5 of the values
    joined by '|' (nulls skipped, timestamps with six fraction digits)."""
    return F.conv(F.substring(F.md5(F.concat_ws("|", *[_col(c) for c in cols])), 1, 15), 16, 10).cast("bigint")


def ts_key(ts: str | Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS' for use inside :func:`row_key`."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")
