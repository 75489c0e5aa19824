"""One feed for each series, where several carry it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import finite


def best_feed(feeds: dict[str, DataFrame], columns, keys=("symbol",), cluster=None) -> DataFrame:
    """The bars of each series from the feed with the most usable closes, with the feed's name as ``feed``.

    ``feeds`` maps names to bars, in the order in which ties are decided.  Prices of different feeds never
    mix within a series.  A series without a usable close in any feed has no rows.  ``cluster`` partitions
    the bars by series; both counts then need no further shuffle.
    """
    parts = [
        bars.select(*keys, *columns, F.lit(name).alias("feed"), F.lit(-place).alias("_order"))
        for place, (name, bars) in enumerate(feeds.items())
    ]
    every = reduce(DataFrame.unionByName, parts)
    if cluster is not None:
        every = cluster(every)
    usable = F.count_if(finite("close")).over(Window.partitionBy(*keys, "_order"))
    best = F.max(F.struct("_usable", "_order")).over(Window.partitionBy(*keys))
    return (
        every.withColumn("_usable", usable)
        .withColumn("_best", best)
        .where((F.col("_usable") > 0) & (F.col("_order") == F.col("_best._order")))
        .select(*keys, *columns, "feed")
    )
