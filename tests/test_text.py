import datetime as dt

from trendspark.operators.reports import crossover_report
from trendspark.rules import column_name


def test_report_lines_and_whole_dollars(spark):
    rows = [("S", 1, dt.date(2024, 1, 2), "GOLDEN CROSS (50/200)", 1234.125),
            ("S", 2, dt.date(2024, 1, 1), "X", 2.675),
            ("S", 3, dt.date(2024, 1, 1), "X", -1234.9),
            ("S", 4, dt.date(2024, 1, 1), "X", float("inf")),
            ("S", 5, dt.date(2024, 1, 1), "X", 1234.9)]
    df = spark.createDataFrame(rows, "symbol string, position int, event_date date, category string, price double")
    got = {r.position: r for r in crossover_report(df).collect()}
    assert got[1].line == "2024-01-02 | GOLDEN CROSS (50/200) | Price: $1,234.12"
    assert got[2].line.endswith("$2.67")
    assert got[3].line.endswith("$-1,234.90") and got[3].price_whole == "$-1,234"
    assert got[4].line is None and got[4].price_whole is None
    assert got[5].price_whole == "$1,234"


def test_column_names():
    assert column_name("BULLISH CROSS (20/50)") == "BULLISH_CROSS_20_50"
    assert column_name("x(y)z") == "XYZ"
    assert column_name("DEATH CROSS (50/200)") == "DEATH_CROSS_50_200"
