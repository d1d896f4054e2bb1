"""Text expressions used by cleaning and contact normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space, as Java regular expressions see it with the
# UNICODE_CHARACTER_CLASS flag, plus the ASCII separators 0x1C-0x1F.
_WS = r"[\s\x{1C}-\x{1F}]"
_U = "(?U)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text counts as missing."""
    return F.nullif(_c(c), F.lit(""))


def digits_to_int(c: Column | str) -> Column:
    """Text made only of ASCII digits read as an int (leading zeros lost); else null."""
    col = _c(c)
    return F.when(col.rlike(r"\A[0-9]+\z"), col.try_cast("int"))


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(c), _U + rf"^{_WS}+|{_WS}+$", "")


def squeeze_spaces(c: Column | str) -> Column:
    """Strip, make inner runs of white space one space; empty gives null."""
    return blank_to_null(F.regexp_replace(strip_spaces(c), _U + rf"{_WS}+", " "))


def email_key(c: Column | str) -> Column:
    """E-mail trimmed and lower-cased; null when empty."""
    return blank_to_null(F.lower(strip_spaces(c)))


def phone_digits(c: Column | str, min_digits: int = 1) -> Column:
    """ASCII digits of a phone number in order; null when fewer than ``min_digits``."""
    digits = F.regexp_replace(_c(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= max(min_digits, 1), digits)


def zip5(c: Column | str) -> Column:
    """First five characters of a postal code when all are ASCII digits; else null."""
    head = F.substring(_c(c), 1, 5)
    return F.when(head.rlike(r"^[0-9]{5}$"), head)
