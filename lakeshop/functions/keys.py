"""Deterministic keys: hashed surrogate keys and salted customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN_KEY = -1

# Timestamp text used inside hashed keys, e.g. '2024-01-02 10:00:00.000000' (UTC).
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def surrogate_key(*parts: Column | str) -> Column:
    """First 15 hex digits of the SHA-256 of the parts joined by '|', as a BIGINT.

    15 hex digits are 60 bits, so the key is always a positive BIGINT and the
    same natural key always gets the same surrogate key in every run.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = cols[0].cast("string") if len(cols) == 1 else F.concat_ws("|", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def time_key_text(c: Column | str) -> Column:
    """A UTC instant as key text with microseconds."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, KEY_TIME_FORMAT)


def salted_id(salt: str, identifier_type: Column | str, value: Column | str) -> Column:
    """Customer id: lower-case hex SHA-256 of salt, type, ':' and value.

    The caller keeps the salt secret, so a guessed e-mail cannot be turned into
    the id of an erased customer.
    """
    t = F.col(identifier_type) if isinstance(identifier_type, str) else identifier_type
    v = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(F.lit(salt), t, F.lit(":"), v), 256)


def assert_unique(df: DataFrame, cols: list[str], what: str) -> DataFrame:
    """Fail if any value of `cols` appears twice; returns `df` unchanged.

    Runs one aggregation job over the key columns only.
    """
    dupes = df.groupBy(*cols).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise ValueError(f"{what}: key {dict(zip(cols, list(dupes[0])[:-1]))} is not unique")
    return df
