"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(time: str | Column = "time") -> Column:
    """Calendar day of an event timestamp (session time zone, UTC)."""
    return F.to_date(col_(time))


def is_view(action: str | Column = "action") -> Column:
    """True for a view. Only the exact spelling counts; nulls are neither."""
    return F.coalesce(col_(action) == F.lit("view"), F.lit(False))


def is_like(action: str | Column = "action") -> Column:
    """True for a like. Only the exact spelling counts; nulls are neither."""
    return F.coalesce(col_(action) == F.lit("like"), F.lit(False))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    den_c = col_(den).cast("double")
    return F.when(den_c != 0, col_(num).cast("double") / den_c)


def round_half_even(x: str | Column, places: int) -> Column:
    """Round half to even on the scaled value, as binary floats are rounded
    by Python and by the legacy reports."""
    scale = float(10 ** places)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def floor_to(x: str | Column, places: int) -> Column:
    """Floor to ``places`` decimals in double precision: 29/100 gives 0.28."""
    scale = float(10 ** places)
    return F.floor(col_(x) * F.lit(scale)).cast("double") / F.lit(scale)


def day_start(day) -> Column:
    """Midnight at the start of ``day`` (a 'yyyy-mm-dd' string or a date)."""
    return F.lit(str(day)).cast("date").cast("timestamp")


def day_after(day) -> Column:
    """Midnight at the end of ``day``."""
    return F.date_add(F.lit(str(day)).cast("date"), 1).cast("timestamp")


def in_days(start, end, time: str | Column = "time") -> Column:
    """``time`` falls on a day from ``start`` to ``end``, both inclusive.

    Written as a half-open timestamp range so that it reaches the Parquet
    scan as a pushed filter on the raw column. ``None`` leaves a side open.
    """
    t = col_(time)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= day_start(start))
    if end is not None:
        cond = cond & (t < day_after(end))
    return cond


def in_period(df, start, end, time: str = "time"):
    """Rows of ``df`` on days ``start`` to ``end`` (inclusive; None is open).

    When the table is partitioned by ``event_date`` the same bounds are also
    put on that column, so whole day folders are pruned before any file is
    opened; on other tables the time range reaches the Parquet row groups.
    """
    cond = in_days(start, end, time)
    if "event_date" in df.columns:
        d = F.col("event_date")
        if start is not None:
            cond = cond & (d >= F.lit(str(start)).cast("date"))
        if end is not None:
            cond = cond & (d <= F.lit(str(end)).cast("date"))
    return df.where(cond)


def on_days(df, days) -> Column:
    """True for rows on any of ``days``; prunes day folders of a table
    partitioned by ``event_date`` and row groups by ``time`` otherwise."""
    cond = None
    for d in days:
        c = in_days(d, d)
        cond = c if cond is None else cond | c
    if "event_date" in df.columns:
        cond = cond & F.col("event_date").isin([F.lit(str(d)).cast("date") for d in days])
    return cond


def in_time_range(df, lo: Column, hi: Column, time: str = "time") -> Column:
    """``lo <= time <= hi``, with the matching day bounds on ``event_date``
    when the table is partitioned by it."""
    cond = F.col(time).between(lo, hi)
    if "event_date" in df.columns:
        cond = cond & F.col("event_date").between(F.to_date(lo), F.to_date(hi))
    return cond


# Spark chains xxhash64 over its arguments starting from seed 42; hashing this
# constant first leaves a running seed of 0, so the second argument is hashed
# exactly as XXH64 with seed 0 hashes its 8 little-endian bytes.
XXH64_SEED_ZERO_PREFIX = -365884300664092260


def xxh64_seed0(value: str | Column) -> Column:
    """Signed XXH64 (seed 0) of a BIGINT value's 8 little-endian bytes."""
    return F.xxhash64(F.lit(XXH64_SEED_ZERO_PREFIX), col_(value).cast("bigint"))


def unsigned_mod(h: Column, m: int) -> Column:
    """``h`` read as an unsigned 64-bit integer, modulo ``m``."""
    wrap = (1 << 64) % m
    return F.pmod(F.pmod(h, F.lit(m)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)),
                  F.lit(m))


def legacy_bucket(user_id: str | Column, buckets: int = 50) -> Column:
    """Bucket of a user as the legacy warehouse assigns it:
    unsigned XXH64(seed 0) of the 8-byte user id, modulo ``buckets``."""
    return unsigned_mod(xxh64_seed0(user_id), buckets).cast("int")


def hash_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A repeatable uniform draw in (0, 1) keyed by seed, purpose and keys.

    It depends only on its keys, never on partitioning or task order, so a
    rerun or a lost executor reproduces the same numbers.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col_(k) for k in keys])
    top53 = F.shiftrightunsigned(h, 11).cast("double")
    return (top53 + F.lit(0.5)) / F.lit(float(1 << 53))


def as_text(c: str | Column) -> Column:
    """A dimension value as text: numbers as decimal text, null as 'unknown'."""
    return F.coalesce(col_(c).cast("string"), F.lit("unknown"))
