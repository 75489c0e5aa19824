"""Readers and cleaners for the landed tables: bars, trades, candle pages, actions."""
