"""Repeatable hashing used for sampling and for choosing from a list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_hash(text: Column) -> Column:
    """The first 8 hex digits of the MD5 of the UTF-8 text, as an unsigned 32-bit value."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def salted_hash(salt: str, key: Column | str) -> Column:
    """``md5_prefix_hash(salt + key)``; the salt carries its own separator, e.g. ``'vote:'``."""
    key = F.col(key) if isinstance(key, str) else key
    return md5_prefix_hash(F.concat(F.lit(salt), key.cast("string")))


def pick_from_array(values: Column, hash_value: Column) -> Column:
    """The element at 1-based position ``1 + hash mod size``; NULL for a NULL or empty array."""
    position = (F.lit(1) + F.pmod(hash_value, F.size(values))).cast("int")
    return F.when(F.size(values) > 0, F.try_element_at(values, position))
