"""Scalar column expressions.  All stay inside whole-stage code generation.

Time arithmetic keeps zone-less timestamps zone-less, so results do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


def finite(c) -> Column:
    """True for a value that is not null, not NaN and not infinite."""
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def epoch_millis_to_ts(ms) -> Column:
    """Milliseconds since the UTC epoch as a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", _c(ms), ntz_literal(_EPOCH))


def day_start(ts) -> Column:
    """Midnight of the day holding ``ts``, as a zone-less timestamp."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """The start of the hour holding ``ts``, as a zone-less timestamp."""
    ts = _c(ts)
    return F.timestamp_add("HOUR", F.hour(ts), day_start(ts))


_UNITS = {"m": 60, "h": 3600, "d": 86400, "w": 7 * 86400}
# Weeks start on Mondays; the epoch was a Thursday.
_FIRST_MONDAY = 4 * 86400


def timeframe_seconds(timeframe: str) -> int:
    """The length of a timeframe such as '15m', '4h', '1d' or '1w'."""
    count, unit = timeframe[:-1], timeframe[-1:]
    if unit not in _UNITS or not count.isdecimal() or int(count) == 0:
        raise ValueError(f"timeframe must look like '15m', '4h', '1d' or '1w', not {timeframe!r}")
    return int(count) * _UNITS[unit]


def bucket_start(ts, timeframe: str) -> Column:
    """Start of the ``timeframe`` bucket holding ``ts``, e.g. '15m', '4h', '1d', '1w'.

    Buckets are aligned to the UTC epoch, weeks to its first Monday, and stay zone-less.
    """
    seconds = timeframe_seconds(timeframe)
    origin = ntz_literal(_EPOCH + dt.timedelta(seconds=_FIRST_MONDAY if timeframe.endswith("w") else 0))
    # Whole seconds, rounded down also before the origin.
    elapsed = F.floor(F.timestamp_diff("MICROSECOND", origin, _c(ts)) / 1_000_000)
    return F.timestamp_add("SECOND", F.floor(elapsed / seconds).cast("long") * seconds, origin)


def trade_order(ts, seq) -> Column:
    """One ``decimal(38,0)`` that orders like (ts, seq).

    Microseconds since the epoch, shifted past every long sequence number, plus
    the sequence number moved to be non-negative.  A single fixed-width ordering
    lets ``min_by`` / ``max_by`` run in hash aggregation, where a struct ordering
    would force a sort-based aggregation.
    """
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), _c(ts)).cast("decimal(38,0)")
    shifted_seq = _c(seq).cast("decimal(38,0)") + F.lit(str(2**63)).cast("decimal(38,0)")
    return (micros * F.lit(str(10**20)).cast("decimal(38,0)") + shifted_seq).cast("decimal(38,0)")


def days_between(start, end) -> Column:
    """Calendar days from ``start`` to ``end`` (dates or timestamps), as a long."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start))).cast("long")


def round_half_even(c, digits: int = 1) -> Column:
    """Round the binary value to ``digits`` decimals, ties to even (12.25 gives 12.2)."""
    scale = 10.0**digits
    return F.rint(_c(c) * scale) / scale


# From here on a double has so few digits after the point that cents come from them exactly.
_LARGE_PRICE = 1e12


def _large_price(price: Column) -> Column:
    """A price from _LARGE_PRICE up to 2^63, with separators and two decimals, ties to even."""
    whole = price.try_cast("long")
    cents = F.rint(F.abs(price - whole.cast("double")) * 100).cast("long")
    whole = whole + F.signum(price).cast("long") * (cents == 100).cast("long")
    return F.concat(F.format_number(whole, 0), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0"))


def price_text(price) -> Column:
    """'$' and the price with thousands separators and two decimals; null if not finite."""
    price = _c(price)
    large = (F.abs(price) >= _LARGE_PRICE) & (F.abs(price) < 2.0**63)
    text = F.when(large, _large_price(price)).otherwise(F.format_number(price, 2))
    return F.when(finite(price), F.concat(F.lit("$"), text))


def whole_dollars(price) -> Column:
    """'$' and the price truncated toward zero with separators; null if not finite."""
    price = _c(price)
    # Doubles beyond the range of long integers have no digits after the point.
    text = F.coalesce(F.format_number(price.try_cast("long"), 0), F.format_number(price, 0))
    return F.when(finite(price), F.concat(F.lit("$"), text))
