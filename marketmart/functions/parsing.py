"""Column-level parsers for raw feed text.

Every parser is a native Spark expression: invalid input gives NULL instead of an error, whatever the
session's ANSI setting, so one bad value never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmart.schemas import PRICE_DECIMAL, RATE_DECIMAL

# Plain decimal text: optional sign, digits, optional fraction; no exponent, no grouping commas.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Year-month-day with hyphens, one- or two-digit month and day.
LOOSE_YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Strict yyyy-MM-dd.
STRICT_YMD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 instant with a fractional second and an offset (Z, +hhmm or -hhmm).
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+(Z|[+-][0-9]{4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_loose_date(c: Column | str) -> Column:
    """Trimmed `yyyy-M-d` text to a date; NULL unless it is a real calendar date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(LOOSE_YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def parse_strict_date(c: Column | str) -> Column:
    """Exact `yyyy-MM-dd` text to a date; NULL unless it is a real calendar date."""
    c = _col(c)
    # The cast is much faster than a parse by pattern, but would trim a line feed at the end.
    return F.when(c.rlike(STRICT_YMD_PATTERN) & (F.length(c) == 10), c.try_cast("date"))


def parse_decimal(c: Column | str, dtype=PRICE_DECIMAL) -> Column:
    """Trimmed plain decimal text, rounded half up to the type's scale; NULL when malformed or too large."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(dtype))


def parse_rate(c: Column | str) -> Column:
    """An FX rate rounded half up to three decimals, as staged."""
    return parse_decimal(c, RATE_DECIMAL)


def parse_price(c: Column | str) -> Column:
    """A price rounded half up to four decimals, as staged."""
    return parse_decimal(c, PRICE_DECIMAL)


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 text with fraction and offset to a UTC timestamp; NULL for any other shape or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def split_pair(c: Column | str) -> tuple[Column, Column]:
    """Split `FROM/TO` at its first '/'. Both parts are NULL when there is no slash."""
    c = _col(c)
    pos = F.instr(c, "/")
    has_slash = pos > 0
    from_ccy = F.when(has_slash, F.substring_index(c, "/", 1))
    to_ccy = F.when(has_slash, c.substr(pos + 1, F.length(c)))
    return from_ccy, to_ccy


def strip_symbols(c: Column | str, symbols: str = "£") -> Column:
    """Remove every occurrence of each given symbol character."""
    c = _col(c)
    for s in symbols:
        c = F.replace(c, F.lit(s), F.lit(""))
    return c


def reasons(*flagged: tuple[Column, str]) -> Column:
    """Sorted array of the names whose condition holds; empty when none does."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in flagged])))


def evaluate_once(expr: Column) -> Column:
    """``expr`` behind an always-true, non-deterministic guard.

    Filters on columns derived from an expensive value (a parsed JSON or XML record referenced by many
    expressions) would otherwise be pushed below the projection that computes it, copying the parse into
    the filter once per reference. A non-deterministic projection is not crossed, so the value is
    computed once per row.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
