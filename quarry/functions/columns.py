"""Column expressions shared by the models.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Base64 text of the one-byte flag value "1" as the sync lands it.
TRUE_FLAG_TEXT = "MQ=="

#: Value tiers of an order by price: (label, lower bound inclusive), highest first.
VALUE_TIERS = (("High Value", 100), ("Medium Value", 50))
LOW_VALUE_TIER = "Low Value"

#: Channel groups keyed by the exact traffic source; anything else is "Other".
CHANNEL_GROUPS = (
    ("direct", "Direct"),
    ("gsearch", "Google Search"),
    ("bsearch", "Bing Search"),
    ("socialbook", "Social Media"),
)
OTHER_CHANNEL = "Other"

#: Defaults for missing traffic attributes of a session.
DEFAULT_SOURCE = "direct"
DEFAULT_CAMPAIGN = "none"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_flag(c: str | Column) -> Column:
    """True for the landed text of byte "1", false for other text, NULL kept."""
    return col(c) == F.lit(TRUE_FLAG_TEXT)


def date_buckets(ts: str | Column, prefix: str) -> list[Column]:
    """Calendar date, Monday week start, month start and year of a zoneless timestamp."""
    day = F.to_date(col(ts))
    return [
        day.alias(f"{prefix}_date"),
        F.trunc(day, "week").alias(f"{prefix}_week"),
        F.trunc(day, "month").alias(f"{prefix}_month"),
        F.year(day).alias(f"{prefix}_year"),
    ]


def date_parts(day: str | Column) -> list[Column]:
    """Year, month and day of a date, as ``anio``, ``mes``, ``dia``."""
    d = col(day)
    return [F.year(d).alias("anio"), F.month(d).alias("mes"), F.dayofmonth(d).alias("dia")]


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds from 1970 to a zoneless timestamp with its fraction, exact in any session time zone."""
    t = col(ts)
    whole = F.unix_date(F.to_date(t)).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return whole + F.extract(F.lit("SECOND"), t)


def as_decimal(c: str | Column) -> Column:
    """A count widened to an exact ``decimal(20,0)`` for ratio arithmetic."""
    return col(c).cast("decimal(20,0)")


def rounded_ratio(num: str | Column, den: str | Column, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 places, as a double.

    Both sides must be decimals (use ``as_decimal`` for counts): the division
    then sees the exact quotient, where a binary double would turn 1.005
    into 1.00499... and round it down. A zero or NULL divisor gives NULL.
    """
    n = col(num)
    if factor != 1:
        n = n * F.lit(factor).cast(f"decimal({len(str(factor))},0)")
    return F.round(F.try_divide(n, col(den)), 2).cast("double")


def percent(num: str | Column, den: str | Column) -> Column:
    """100 × num / den, rounded half away from zero to 2 places; NULL on a zero divisor."""
    return rounded_ratio(num, den, factor=100)


def value_tier(amount: str | Column) -> Column:
    """Order tier by price; NULL price falls into the lowest tier."""
    a = col(amount)
    expr = None
    for label, low in VALUE_TIERS:
        expr = (F.when(a >= low, label) if expr is None else expr.when(a >= low, label))
    return expr.otherwise(LOW_VALUE_TIER)


def channel_group(source: str | Column) -> Column:
    """Marketing channel of an exact traffic source; unknown or NULL is "Other"."""
    s = col(source)
    expr = None
    for value, label in CHANNEL_GROUPS:
        expr = F.when(s == value, label) if expr is None else expr.when(s == value, label)
    return expr.otherwise(OTHER_CHANNEL)


def split_name(text: str | Column, n: int, sep: str = "/") -> Column:
    """The nth ``sep``-separated piece of a text, from 1; ``""`` when missing."""
    return F.split_part(col(text), F.lit(sep), F.lit(n))


def first_element(array: str | Column) -> Column:
    """First element of an array, NULL when the array is empty or NULL."""
    return F.try_element_at(col(array), F.lit(1))
