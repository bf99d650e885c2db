"""Parsing of typed-in dates and numbers.

Export values are text as typed into spreadsheets.  These expressions accept
only a small set of unambiguous forms and turn everything else into null, so a
bad value never raises under ANSI mode and never becomes NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtier.functions.text import clean_text

_TIME = r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME
_SLASH = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME
# yyyy-MM-dd, optional time and offset.
ISO_DATE = "^" + _ISO + "$"
# M/d/yyyy (or d/M/yyyy), one or two digits each, optional time and offset.
SLASH_DATE = "^" + _SLASH + "$"
ANY_DATE = "^(" + _ISO + "|" + _SLASH + ")$"
SLASH_PREFIX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
# A trailing UTC offset; it is dropped and the wall-clock time kept.
OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
# Optional sign, digits with at most one '.', optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_timestamp(c, day_first: bool = False) -> Column:
    """Parse date text into ``timestamp_ntz``; anything unrecognised is null.

    Accepted after stripping: ``yyyy-MM-dd`` and ``M/d/yyyy`` (``d/M/yyyy``
    with ``day_first``), each optionally followed by ``HH:mm[:ss]`` after a
    space or ``T`` and an offset that is dropped.  Impossible dates are null.
    The shape is checked by one regex; slash dates are reordered to ISO and
    Spark's zone-free cast validates the calendar, so no session time zone
    is involved.
    """
    s = clean_text(c)
    iso_order = "$3-$2-$1" if day_first else "$3-$1-$2"
    text = F.regexp_replace(F.regexp_replace(s, SLASH_PREFIX, iso_order), OFFSET, "")
    return F.when(s.rlike(ANY_DATE), text.try_cast("timestamp_ntz"))


def parse_number(c) -> Column:
    """Parse plain decimal or exponent notation into a double; else null.

    The pattern admits no NaN or infinity text; an exponent beyond the double
    range gives null rather than infinity.
    """
    s = clean_text(c)
    x = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.nullif(F.nullif(x, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_fee(c, scale: int = 2) -> Column:
    """Parse a euro amount and round it half up to the cent (``decimal(18,2)``)."""
    return parse_number(c).try_cast(f"decimal(18,{scale})")
