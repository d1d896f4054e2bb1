"""Scalar column functions: dates, money and text normalisation."""

from spokewise.functions.dates import (
    days_between,
    month_key,
    parse_date,
    utc_date,
    utc_timestamp_text,
    year_of,
)
from spokewise.functions.money import discount_pct, line_amount, to_cents
from spokewise.functions.text import (
    blank_to_null,
    digits_to_int,
    email_key,
    phone_digits,
    squeeze_spaces,
    strip_spaces,
    zip5,
)

__all__ = [
    "blank_to_null", "days_between", "digits_to_int", "discount_pct", "email_key",
    "line_amount", "month_key", "parse_date", "phone_digits", "squeeze_spaces",
    "strip_spaces", "to_cents", "utc_date", "utc_timestamp_text", "year_of", "zip5",
]
