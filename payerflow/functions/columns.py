"""Column expressions shared by the claims jobs.

All of them are built-in Spark SQL functions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from payerflow.sources.schemas import MONEY


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c) -> Column:
    """Key for names, NPIs and codes: case and trailing spaces do not count."""
    return F.upper(F.rtrim(col(c)))


def tax_key(c) -> Column:
    """Key for tax ids: surrounding spaces and case do not count."""
    return F.upper(F.trim(col(c)))


def is_blank(c) -> Column:
    """NULL, empty or only spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def money(c) -> Column:
    """Cast to the money type, decimal(19,4)."""
    return col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Sum of a money column, NULLs skipped, NULL when nothing to add."""
    return F.sum(col(c)).cast(MONEY)


def money_sum0(c) -> Column:
    """Sum of a money column with NULL counted as 0; 0 for no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def ts_lit(as_of: datetime) -> Column:
    """A business timestamp as a timestamp_ntz literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def calendar_days(start, end) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``.

    23:59 one day to 00:01 the next is one day, as on a calendar.
    """
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def array_size(c) -> Column:
    """Number of elements, 0 for a NULL array."""
    c = col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


_TIME = r"(?:(?: +|T)[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?: ?[AaPp][Mm])?)?$"
#: A US or ISO date, else any text, so that one replacement leaves year-month-day or only dashes.
_DATE = r"^(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})|([0-9]{4}-[0-9]{2}-[0-9]{2}))" + _TIME + r"|^(?s:.*)$"


def us_date(c) -> Column:
    """Parse delivered birth-date text as a US date.

    After trimming, ``M/D/YYYY`` with one- or two-digit month and day, or
    ``YYYY-MM-DD``, either with or without a time of day.  Anything else,
    impossible dates and other text after the date included, gives NULL.
    """
    return F.trim(F.regexp_replace(F.trim(col(c)), _DATE, "$3-$1-$2$4"), F.lit("-")).try_cast("date")


def seeded_phone(key, seed: int) -> Column:
    """A placeholder phone ``(AAA) BBB-CCCC`` derived from a key and a seed.

    AAA and BBB lie in 100-999 and CCCC in 0000-9999; the same key and seed
    always give the same number.
    """
    k = col(key)
    area = F.pmod(F.xxhash64(F.lit(seed), F.lit(1), k), F.lit(900)) + 100
    exchange = F.pmod(F.xxhash64(F.lit(seed), F.lit(2), k), F.lit(900)) + 100
    line = F.pmod(F.xxhash64(F.lit(seed), F.lit(3), k), F.lit(10000))
    return F.format_string("(%03d) %03d-%04d", area, exchange, line)
