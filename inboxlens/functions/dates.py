"""Calendar months as plain integer arithmetic.

Engagement windows and list growth compare calendar months and ignore days, so
a month is represented by its index ``12 * year + month``.  The difference of
two indexes is the signed number of calendar months between them (31 January to
1 May is 4), which ``months_between`` does not give.  Timestamps are read as
stored, without any time-zone shift.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(ts) -> Column:
    """Calendar year of a timestamp as int."""
    return F.year(_col(ts)).cast("int")


def month_of(ts) -> Column:
    """Calendar month (1-12) of a timestamp as int."""
    return F.month(_col(ts)).cast("int")


def month_index(ts) -> Column:
    """``12 * year + month`` of a timestamp; NULL for a NULL timestamp."""
    return (F.year(_col(ts)) * 12 + F.month(_col(ts))).cast("int")


def month_gap(later, earlier) -> Column:
    """Signed number of calendar months from ``earlier`` to ``later``; days are ignored."""
    return month_index(later) - month_index(earlier)


def shift_month(ts, offset: int) -> Column:
    """Month index ``offset`` calendar months after the month of ``ts``, across year ends."""
    return month_index(ts) + F.lit(int(offset))


def index_year(index) -> Column:
    """Calendar year of a month index."""
    return F.floor((_col(index) - 1) / 12).cast("int")


def index_month(index) -> Column:
    """Calendar month (1-12) of a month index."""
    return (F.pmod(_col(index) - 1, F.lit(12)) + 1).cast("int")


def ntz(value) -> Column:
    """A timestamp-without-zone literal from a ``datetime`` or an ISO string; a column stays as it is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
