"""Cleaning expressions for identifiers and free text.

All are built-in Spark expressions, so they run inside whole-stage code
generation.  Each returns NULL for a value that is empty after cleaning, so a
blank field never looks like a real identifier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_COUNTRY_CODE = "62"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_empty(c: Column | str) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(_col(c), F.lit(""))  # works the value out once


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def squash_spaces(c: Column | str) -> Column:
    """Trim, and make each inner run of white space a single space; case and accents kept."""
    return null_if_empty(strip(F.regexp_replace(_col(c), r"\s+", " ")))


def clean_email(c: Column | str) -> Column:
    """E-mail trimmed and lower-cased; empty becomes NULL."""
    return null_if_empty(F.lower(strip(c)))


def clean_loyalty_id(c: Column | str) -> Column:
    """Loyalty id trimmed and upper-cased; empty becomes NULL."""
    return null_if_empty(F.upper(strip(c)))


def clean_phone(c: Column | str, country_code: str = DEFAULT_COUNTRY_CODE) -> Column:
    """Phone as '+' and digits, a leading trunk 0 replaced by the country code.

    '0812 3456', '(0812) 3456', '62 812-3456' and '+62-812-3456' all give '+628123456'.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    national = F.when(digits.startswith("0"), F.concat(F.lit(country_code), F.substring(digits, 2, 1 << 30))).otherwise(
        digits
    )
    return F.when(digits != F.lit(""), F.concat(F.lit("+"), national))


def capitalize_first(c: Column | str) -> Column:
    """Trimmed, first letter upper-case and the rest lower-case; empty becomes NULL."""
    t = strip(c)
    return null_if_empty(F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))))


def match_text(c: Column | str) -> Column:
    """Text for comparing names: trimmed, lower-cased, white-space runs made one space."""
    return F.lower(squash_spaces(c))


def name_address_key(name: Column | str, address: Column | str) -> Column:
    """'name|address' match text, only when both parts are non-empty."""
    return F.concat(match_text(name), F.lit("|"), match_text(address))  # null if either is


def channel_of_source(source: Column | str) -> Column:
    """Sales channel of a relational order: its source trimmed and lower-cased."""
    return F.lower(strip(source))


def channel_of_platform(platform: Column | str) -> Column:
    """Sales channel of a marketplace document: 'marketplace_' and its platform."""
    return F.concat(F.lit("marketplace_"), F.lower(strip(platform)))
