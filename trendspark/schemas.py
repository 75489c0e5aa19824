"""Declared schemas of the landed tables and of the published tables.

Landed tables are always read with these schemas, never inferred.  Timestamps are
zone-less (``TIMESTAMP_NTZ``) and mean UTC.
"""

from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_BARS = _struct(
    ("symbol", _S), ("ts", _TS), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _D), ("ingested_at", _TS),
)

TRADE_TICKS = _struct(
    ("symbol", _S), ("ts", _TS), ("seq", _L), ("price", _D), ("size", _D),
    ("venue", _S), ("received_at", _TS),
)

CANDLE_PAGES = _struct(
    ("symbol", _S), ("page_no", _L), ("exchange", _S), ("payload", _S),
    ("fetched_at", _TS),
)

INSTRUMENTS = _struct(
    ("symbol", _S), ("name", _S), ("asset_class", _S), ("venue", _S),
    ("quote_currency", _S), ("listed_on", _DATE), ("delisted_on", _DATE),
    ("tick_size", _D), ("updated_at", _TS),
)

PRICE_ADJUSTMENTS = _struct(
    ("action_id", _L), ("symbol", _S), ("ex_date", _DATE), ("kind", _S),
    ("ratio", _D), ("amount", _D), ("currency", _S), ("announced_at", _TS),
)

SIGNAL_RULES = _struct(
    ("code", _I), ("label", _S), ("fast_span", _I), ("slow_span", _I),
    ("direction", _S), ("enabled", _B),
)

LANDED = {
    "price_bars": PRICE_BARS,
    "trade_ticks": TRADE_TICKS,
    "candle_pages": CANDLE_PAGES,
    "instruments": INSTRUMENTS,
    "price_adjustments": PRICE_ADJUSTMENTS,
    "signal_rules": SIGNAL_RULES,
}

# The standard bar shape every indicator job consumes.
BARS = _struct(
    ("symbol", _S), ("ts", _TS), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _D),
)

# Published tables.
RAW_OHLCV_EMAS = _struct(
    ("symbol", _S), ("date", _DATE), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _D), ("ema_20", _D), ("ema_50", _D), ("ema_200", _D),
)

PUBLISH_STATUS = _struct(("table_name", _S), ("status", _S), ("rows", _L))
