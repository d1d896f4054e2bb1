"""Date and time expressions.

All of them are independent of the session time zone: landed timestamps are
instants, and days are UTC days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd``: two-digit month and day and a real calendar day.

    Anything else (``2017-02-30``, ``2016-3-3``, ``2017/01/05``, ``NULL``) gives
    null, never an error, whatever the ANSI setting.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(end, start)


def month_key(d: Column | str) -> Column:
    """Accounting month of a date as sortable ``yyyy/MM`` text."""
    return F.date_format(d, "yyyy/MM")


def year_of(d: Column | str) -> Column:
    """Calendar year of a date."""
    return F.year(d)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` rendering of a timestamp in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    in_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    secs = F.floor(in_day / 1_000_000)
    frac = F.pmod(in_day, F.lit(1_000_000))
    return F.concat(
        F.date_format(utc_date(c), "yyyy-MM-dd"), F.lit(" "),
        F.lpad(F.floor(secs / 3600).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0"), F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
    )
