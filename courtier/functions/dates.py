"""Month buckets and tenure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtier.functions.text import _col

# NumPy's average month: 365.2425 / 12 days, in seconds.
SECONDS_PER_MONTH = 2_629_746


def month_key(ts) -> Column:
    """Timestamp to its ``yyyy-MM`` month; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_start(ym) -> Column:
    """``yyyy-MM`` text to midnight on the month's first day; bad input is null."""
    return F.concat(_col(ym), F.lit("-01 00:00:00")).try_cast("timestamp_ntz")


def tenure_months(ym_date, joined_at) -> Column:
    """Average months from joining to ``ym_date``, rounded half to even.

    May be negative: tenure is measured at the first of the month, so an agent
    joining on the 17th or later has -1 in that month.
    """
    seconds = F.timestamp_diff("SECOND", _col(joined_at), _col(ym_date))
    return F.bround(seconds / F.lit(SECONDS_PER_MONTH), 0).cast("int")
