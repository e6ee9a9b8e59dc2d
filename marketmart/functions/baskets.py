"""Basket (underlying ISIN list) expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def members(c: Column | str) -> Column:
    """Split a comma list at every ',' keeping members exactly as sent; '' gives one empty member."""
    return F.split(_col(c), ",", -1)


def canonical_basket(c: Column | str) -> Column:
    """Sort the members by code point and rejoin them, so equal baskets compare equal.

    Members keep their spaces and repeats; applying it twice changes nothing; '' stays ''.
    """
    return F.array_join(F.array_sort(members(c)), ",")


def basket_array(c: Column | str) -> Column:
    """The list as an array; the empty string gives an empty array."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(members(c))


def trimmed_members(c: Column | str) -> Column:
    """Members trimmed of surrounding spaces, empty ones dropped."""
    return F.filter(F.transform(members(c), lambda m: F.trim(m)), lambda m: m != "")
