"""Column helpers that the text operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, functions as F


def whole(text: Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is.

    Spark's ``lower`` also changes other letters, but does the same on text of ASCII only, where it
    is several times faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def crc32_of(doc_id: Column) -> Column:
    """CRC-32 of the id written as text; a null id counts as empty text."""
    return F.crc32(whole(doc_id.cast("string")).cast("binary"))


def evaluated(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once a row, however often ``use`` reads it, also inside lambda functions."""
    return F.get(F.transform(F.array(value), lambda bound: use(bound)), F.lit(0))


def range_number(value: Column, splitters: list[int]) -> Column:
    """How many of the ascending ``splitters`` are at most ``value``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds, steps = F.array(*map(F.lit, splitters)), [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(bounds, at + step - 1) <= value, F.lit(False)), at + step).otherwise(at))
