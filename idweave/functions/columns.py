"""Column-level helpers: timestamps, calendar buckets, exact rounding, ordering.

All timestamps in this library are zoneless (``timestamp_ntz``).  Spark's
``date_trunc`` returns a zoned timestamp, so calendar buckets are built from
dates, which keeps them independent of the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The clock every metric is computed at unless a caller passes another one.
DEFAULT_AS_OF = "2024-07-01 06:00:00"
# The time an unswapped user's identity is considered to start from.
DEFAULT_IDENTITY_FROM = "2024-01-01 00:00:00"


def ts_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A zoneless timestamp literal from text or a datetime."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def count_before(ts: Column, starts: Sequence[_dt.datetime]) -> Column:
    """How many of the ascending ``starts`` lie before ``ts``, by binary search; 0 for NULL."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        middle = (lo + hi) // 2
        return F.when(ts > ts_lit(starts[middle]), search(middle + 1, hi)).otherwise(search(lo, middle))
    return search(0, len(starts))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts: str | Column) -> Column:
    """Midnight at the start of the timestamp's calendar day (timestamp_ntz)."""
    return F.to_date(col_of(ts)).cast("timestamp_ntz")


def month_start(ts: str | Column) -> Column:
    """First instant of the timestamp's calendar month (timestamp_ntz)."""
    return F.trunc(F.to_date(col_of(ts)), "month").cast("timestamp_ntz")


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 on or before the timestamp (timestamp_ntz)."""
    d = F.to_date(col_of(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to the hour (timestamp_ntz)."""
    t = col_of(ts).cast("timestamp_ntz")
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.extract(F.lit("SECOND"), t))


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar-date boundaries crossed from start to end (23:00 -> 01:00 is 1)."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))).cast("int")


def calendar_months(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from start to end."""
    s, e = col_of(start), col_of(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end (negative when end is earlier)."""
    s, e = col_of(start).cast("timestamp_ntz"), col_of(end).cast("timestamp_ntz")

    def of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)

    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return F.floor(days * 86_400 + of_day(e) - of_day(s)).cast("bigint")


def exact_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """numerator / denominator computed in decimal and rounded half away from zero.

    Dividing doubles and rounding gives platform-dependent answers at the
    half-way points (201/200 to 2 places); decimal division does not.
    NULL when the denominator is 0 or either side is NULL.
    """
    n = col_of(numerator).cast("decimal(20,0)")
    d = col_of(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast("double")


def whole_amount(text: str | Column) -> Column:
    """Amount text read as an exact decimal and rounded half away from zero.

    ``10.5`` gives 11 and ``-10.5`` gives -11.  Text that is not a number makes
    the job fail (ANSI cast), which is the intended behaviour for a corrupt
    feed; NULL stays NULL.
    """
    return col_of(text).cast("decimal(38,0)").cast("bigint")


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs are kept)."""
    return F.trim(col_of(c))


def desc_nulls_first(cols: Iterable[str | Column]) -> list[Column]:
    """Descending sort keys with NULL ranked above every value."""
    return [col_of(c).desc_nulls_first() for c in cols]


def null_high(c: str | Column) -> Column:
    """A sortable key that ranks NULL above every value (use with max)."""
    c = col_of(c)
    return F.struct(c.isNull().alias("is_null"), c.alias("value"))
