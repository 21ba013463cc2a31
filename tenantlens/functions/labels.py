"""Decoding, flags, ratios and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens import config


def decode_platform(code: Column, names: dict | None = None, unknown: str | None = config.UNKNOWN_PLATFORM,
                    others_as_digits: bool = True) -> Column:
    """Platform text from its code.

    ``names`` maps codes to text (default 1 web, 2 app). A NULL code gives
    ``unknown`` (which may itself be None); other codes give their digits, or
    NULL when ``others_as_digits`` is false.
    """
    names = names or config.PLATFORM_NAMES
    expr = F.when(code.isNull(), F.lit(unknown))
    for value, text in names.items():
        expr = expr.when(code == value, F.lit(text))
    return expr.otherwise(code.cast("string") if others_as_digits else F.lit(None).cast("string"))


def is_staff_email(email: Column, domain: str = config.STAFF_EMAIL_DOMAIN) -> Column:
    """True when the e-mail contains the staff domain, case ignored; NULL for a NULL e-mail."""
    return F.lower(email).contains(domain.lower())


def staff_flag(email: Column, domain: str = config.STAFF_EMAIL_DOMAIN) -> Column:
    """1 for staff, 0 otherwise (also for a NULL e-mail)."""
    return F.when(is_staff_email(email, domain), 1).otherwise(0)


def percent_half_up(numerator: Column, denominator: Column, null_on_zero_numerator: bool = True) -> Column:
    """100 * n / d rounded half-up to a whole number with exact integer arithmetic.

    NULL when the divisor is NULL or zero, and (by default) when the numerator
    is zero too. Inputs are non-negative counts.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    value = F.floor((n * 200 + d) / (d * 2))
    valid = denominator != 0
    if null_on_zero_numerator:
        valid = valid & (numerator != 0)
    return F.when(valid, value.cast("bigint"))


def percent_one_decimal(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half-up to one decimal; NULL for a zero or missing divisor."""
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    tenths = F.floor((n * 2000 + d) / (d * 2))
    return F.when(denominator != 0, tenths.cast("double") / 10.0)


def users_with_share(users: Column, ratio: Column) -> Column:
    """Display text 'N users (R%)' with R at one decimal; a NULL ratio shows as 0.0."""
    return F.format_string("%d users (%.1f%%)", F.coalesce(users, F.lit(0)), F.coalesce(ratio, F.lit(0.0)))


def pieces(count: Column) -> Column:
    """Display text 'N pcs'; NULL shows as 0."""
    return F.format_string("%d pcs", F.coalesce(count, F.lit(0)))


def strip_newlines(text: Column) -> Column:
    """Each CR and each LF becomes one space."""
    return F.translate(text, "\r\n", "  ")


def endpoint_name(url: Column) -> Column:
    """Last path segment of a URL, used as the operation name."""
    return F.substring_index(url, "/", -1)


def format_id(value: Column) -> Column:
    """A nullable id as digits, or '' when NULL."""
    return F.coalesce(value.cast("string"), F.lit(""))
