"""Small column expressions: guarded ratios, day counts, money and text."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.schemas import MONEY

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def dec_lit(value: Decimal | float | int) -> Column:
    """An exact decimal literal (floats go through their shortest text)."""
    d = Decimal(str(value))
    digits = max(-d.as_tuple().exponent, 0)
    precision = max(len(d.as_tuple().digits), digits + 1)
    return F.lit(str(d)).cast(f"decimal({min(precision, 38)},{digits})")


def money(c: str | Column) -> Column:
    """Cast to the money type, rounding half up to 7 places."""
    return col(c).cast(MONEY)


def money_or_zero(c: str | Column) -> Column:
    return F.coalesce(money(c), F.lit(0).cast(MONEY))


def money_times_count(amount: str | Column, count: str | Column) -> Column:
    """Exact amount x count; both are narrowed so the product keeps 7 decimals."""
    return money(col(amount).cast("decimal(20,7)") * col(count).cast("decimal(17,0)"))


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as a double when b > 0, else 0 (so a negative b also gives 0)."""
    a, b = col(a), col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed time from ``earlier`` to ``later`` floored to whole days.

    Unlike ``datediff`` (counts midnights) or a DAY ``timestampdiff``
    (truncates toward zero), this floors, so one hour before launch is -1.
    """
    micros = F.timestamp_diff("MICROSECOND", col(earlier), col(later))
    whole = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.round(whole / F.lit(MICROS_PER_DAY)).cast("long")


def to_utc_ntz(zoned: Column) -> Column:
    """Instant (TIMESTAMP) to its UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), zoned.cast("timestamp_ntz"))


def parse_instant_utc(text: str | Column) -> Column:
    """ISO 8601 text with ``Z``, an offset or none (read as UTC) to UTC time; bad text is null."""
    t = col(text)
    has_zone = t.rlike(r"(Z|[+-]\d\d:?\d\d)$")
    return F.when(has_zone, to_utc_ntz(F.try_to_timestamp(t))).otherwise(t.try_cast("timestamp_ntz"))


def parse_money(text: str | Column) -> Column:
    """Decimal text (or number) to money; empty, bad or missing gives 0."""
    return F.coalesce(col(text).cast("string").try_cast(MONEY), F.lit(0).cast(MONEY))


def fmt_money(c: str | Column) -> Column:
    """Whole dollars with thousands separators, e.g. ``$12,345``."""
    return F.concat(F.lit("$"), F.format_number(col(c).cast("double"), 0))


def fmt_pct(c: str | Column) -> Column:
    """A share as a percentage with one decimal, e.g. ``87.5%``."""
    return F.concat(F.format_number(col(c).cast("double") * 100, 1), F.lit("%"))


def fmt_2(c: str | Column) -> Column:
    return F.format_number(col(c).cast("double"), 2)


def empty_skus() -> Column:
    return F.array().cast("array<string>")


def in_range(c: Column, params) -> Column:
    """Times in the analysis period [as_of - days_back, as_of]; null is outside."""
    return c.between(ts_lit(params.period_start), ts_lit(params.as_of))
