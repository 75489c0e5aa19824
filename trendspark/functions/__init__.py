"""Column expressions shared by the operators."""

from trendspark.functions.columns import (
    bucket_start,
    day_start,
    days_between,
    epoch_millis_to_ts,
    finite,
    hour_start,
    nan_to_null,
    ntz_literal,
    price_text,
    round_half_even,
    timeframe_seconds,
    trade_order,
    whole_dollars,
)

__all__ = [
    "bucket_start",
    "day_start",
    "days_between",
    "epoch_millis_to_ts",
    "finite",
    "hour_start",
    "nan_to_null",
    "ntz_literal",
    "price_text",
    "round_half_even",
    "timeframe_seconds",
    "trade_order",
    "whole_dollars",
]
