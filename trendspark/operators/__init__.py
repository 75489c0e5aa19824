"""DataFrame-to-DataFrame operators: averages, signals, intervals and reports.

Every operator takes ``keys`` (the series key columns, ``("symbol",)`` by
default) and works on any number of series at once.
"""
