"""DuckDB statements that state what the jobs return, used to check them.

Each statement reads the landed tables by name (``price_bars``, ``trade_ticks``,
``candle_pages``, ``instruments``, ``price_adjustments``, ``signal_rules``) and
is written independently of the Spark code: the EMA is a recursive CTE that
follows the recurrence row by row, with the same floating-point operations as
pandas' ``ewm(span, adjust=False)``.

The statements are assembled from named common table expressions, so each one
is a single self-contained ``WITH ... SELECT``.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"
WINDOW_START = "TIMESTAMP '2017-01-03 00:00:00'"  # as-of minus 3,650 days
AS_OF_DATE = "DATE '2027-01-01'"

# Latest version of every landed bar, and the number of distinct versions.
LATEST_BAR_VERSIONS_CTE = """
latest AS (
    SELECT p.symbol, p.ts, p.open, p.high, p.low, p.close, p.volume, p.ingested_at, v.versions
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC) AS rk
        FROM price_bars
    ) p
    JOIN (
        SELECT symbol, ts, count(DISTINCT ingested_at) AS versions FROM price_bars GROUP BY symbol, ts
    ) v ON p.symbol = v.symbol AND p.ts = v.ts
    WHERE p.rk = 1
)"""

# The standard bar shape: NaN turned into null.
BARS_CTE = """
bars AS (
    SELECT symbol, ts,
        CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
        CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
        CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
        CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
        CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM latest
)"""

WINDOW_BARS_CTE = f"""
window_bars AS (
    SELECT * FROM bars WHERE ts >= {WINDOW_START} AND ts < {AS_OF}
)"""


def ema_ctes(source: str, spans, name: str = "emas", part=("symbol",)) -> str:
    """Recursive EMA of ``close`` over ``source`` (unique per symbol, ts) for ``spans``.

    State per span: the average ``y`` and the weight ``w`` of the previous
    average.  Before the first usable close ``y`` is null; an unusable close
    multiplies ``w`` by (1 - a); a usable one gives
    ``(w*(1-a)*y + a*x) / (w*(1-a) + a)`` unless it equals ``y``, and resets w.
    """
    def a(s):
        return f"(2.0::DOUBLE / {s + 1})"

    seed = ", ".join(f"x AS y{s}, 1.0::DOUBLE AS w{s}" for s in spans)
    steps = []
    for s in spans:
        old = f"(r.w{s} * (1.0 - {a(s)}))"
        steps.append(
            f"CASE WHEN r.y{s} IS NULL THEN n.x WHEN n.x IS NULL THEN r.y{s} WHEN n.x = r.y{s} THEN r.y{s} "
            f"ELSE ({old} * r.y{s} + {a(s)} * n.x) / ({old} + {a(s)}) END AS y{s}, "
            f"CASE WHEN r.y{s} IS NOT NULL AND n.x IS NULL THEN {old} ELSE 1.0::DOUBLE END AS w{s}"
        )
    outs = ", ".join(f"e.y{s} AS ema_{s}" for s in spans)
    keys = ", ".join(part)
    n_keys = ", ".join(f"n.{k}" for k in part)
    on = " AND ".join(f"n.{k} = r.{k}" for k in part)
    on_e = " AND ".join(f"n.{k} = e.{k}" for k in part)
    return f"""
{name}_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY ts) AS rn,
        CASE WHEN close IS NOT NULL AND NOT isnan(close) AND NOT isinf(close) THEN close END AS x
    FROM {source}
),
{name}_rec AS (
    SELECT {keys}, rn, {seed} FROM {name}_numbered WHERE rn = 1
    UNION ALL
    SELECT {n_keys}, n.rn, {", ".join(steps)}
    FROM {name}_rec r JOIN {name}_numbered n ON {on} AND n.rn = r.rn + 1
),
{name} AS (
    SELECT {n_keys}, n.ts, n.open, n.high, n.low, n.close, n.volume, {outs}
    FROM {name}_numbered n JOIN {name}_rec e ON {on_e} AND n.rn = e.rn
)"""


def signal_ctes(source: str, name: str, part=("symbol",)) -> list[str]:
    """EMAs, kept bars, flags and events over ``source``: ``{name}_emas`` ... ``{name}_events``."""
    keys = ", ".join(part)
    labels = [(1, "BULLISH CROSS (20/50)", "bullish_20_50"), (2, "BEARISH CROSS (20/50)", "bearish_20_50"),
              (3, "GOLDEN CROSS (50/200)", "golden_50_200"), (4, "DEATH CROSS (50/200)", "death_50_200")]
    union = "\n    UNION ALL\n".join(
        f"    SELECT {keys}, ts, CAST(ts AS DATE) AS event_date, '{label}' AS category, close AS price, "
        f"{code} AS category_num FROM {name}_flags WHERE {flag}"
        for code, label, flag in labels
    )
    return [ema_ctes(source, (20, 50, 200), f"{name}_emas", part), f"""
{name}_kept AS (
    SELECT * FROM {name}_emas
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND ema_20 IS NOT NULL AND ema_50 IS NOT NULL AND ema_200 IS NOT NULL
),
{name}_spreads AS (
    SELECT *, ema_20 - ema_50 AS spread_20_50, ema_50 - ema_200 AS spread_50_200,
        lag(ema_20 - ema_50) OVER (PARTITION BY {keys} ORDER BY ts) AS prev_20_50,
        lag(ema_50 - ema_200) OVER (PARTITION BY {keys} ORDER BY ts) AS prev_50_200
    FROM {name}_kept
),
{name}_flags AS (
    SELECT *,
        coalesce(prev_20_50 < 0 AND spread_20_50 > 0, false) AS bullish_20_50,
        coalesce(prev_20_50 > 0 AND spread_20_50 < 0, false) AS bearish_20_50,
        coalesce(prev_50_200 < 0 AND spread_50_200 > 0, false) AS golden_50_200,
        coalesce(prev_50_200 > 0 AND spread_50_200 < 0, false) AS death_50_200
    FROM {name}_spreads
),
{name}_events AS (
{union}
)"""]


KEPT_CTE = """
kept AS (
    SELECT * FROM emas
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND ema_20 IS NOT NULL AND ema_50 IS NOT NULL AND ema_200 IS NOT NULL
)"""

FLAGS_CTE = """
spreads AS (
    SELECT *, ema_20 - ema_50 AS spread_20_50, ema_50 - ema_200 AS spread_50_200,
        lag(ema_20 - ema_50) OVER (PARTITION BY symbol ORDER BY ts) AS prev_20_50,
        lag(ema_50 - ema_200) OVER (PARTITION BY symbol ORDER BY ts) AS prev_50_200
    FROM kept
),
flags AS (
    SELECT *,
        coalesce(prev_20_50 < 0 AND spread_20_50 > 0, false) AS bullish_20_50,
        coalesce(prev_20_50 > 0 AND spread_20_50 < 0, false) AS bearish_20_50,
        coalesce(prev_50_200 < 0 AND spread_50_200 > 0, false) AS golden_50_200,
        coalesce(prev_50_200 > 0 AND spread_50_200 < 0, false) AS death_50_200
    FROM spreads
)"""

EVENTS_CTE = """
events AS (
    SELECT symbol, ts, CAST(ts AS DATE) AS event_date, 'BULLISH CROSS (20/50)' AS category, close AS price,
        1 AS category_num FROM flags WHERE bullish_20_50
    UNION ALL
    SELECT symbol, ts, CAST(ts AS DATE), 'BEARISH CROSS (20/50)', close, 2 FROM flags WHERE bearish_20_50
    UNION ALL
    SELECT symbol, ts, CAST(ts AS DATE), 'GOLDEN CROSS (50/200)', close, 3 FROM flags WHERE golden_50_200
    UNION ALL
    SELECT symbol, ts, CAST(ts AS DATE), 'DEATH CROSS (50/200)', close, 4 FROM flags WHERE death_50_200
)"""

INTERVALS_CTE = """
intervals_raw AS (
    SELECT symbol, category, category_num, event_date,
        lag(event_date) OVER (PARTITION BY symbol, category ORDER BY event_date) AS prev_date
    FROM events
),
intervals AS (
    SELECT symbol, category, category_num, prev_date, event_date,
        CAST(date_diff('day', prev_date, event_date) AS BIGINT) AS days_between
    FROM intervals_raw WHERE prev_date IS NOT NULL
)"""

SUMMARY_CTE = """
summary AS (
    SELECT symbol, category, category_num,
        round_even(avg(days_between) * 10, 0) / 10 AS avg_days,
        CAST(median(days_between) AS DOUBLE) AS median_days,
        min(days_between) AS min_days, max(days_between) AS max_days,
        round_even(stddev_samp(days_between) * 10, 0) / 10 AS stddev_days,
        count(*) AS interval_count
    FROM intervals GROUP BY symbol, category, category_num
)"""

# Bin index for 50-day bins, with 1000 and more in bin 20.
HISTOGRAM_CTE = """
bins AS (
    SELECT i AS bin_index,
        CASE WHEN i < 20 THEN CAST(i * 50 AS VARCHAR) || '-' || CAST(i * 50 + 49 AS VARCHAR) ELSE '1000+' END
            AS days_range
    FROM range(0, 21) t(i)
),
binned AS (
    SELECT *, CAST(least(floor(days_between / 50), 20) AS INTEGER) AS b FROM intervals
),
histogram AS (
    SELECT g.symbol, g.category, g.category_num, CAST(bins.bin_index AS INTEGER) AS bin_index, bins.days_range,
        (SELECT count(*) FROM binned x
         WHERE x.symbol = g.symbol AND x.category = g.category AND x.b = bins.bin_index) AS n
    FROM (SELECT DISTINCT symbol, category, category_num FROM intervals) g, bins
)"""

# Bins at 0, 7, 30, 90, 180, 365 and 730 days, the last one open.
CUSTOM_EDGES_CTE = """
edges AS (
    SELECT * FROM (VALUES (0, 0, 7, '0-6'), (1, 7, 30, '7-29'), (2, 30, 90, '30-89'), (3, 90, 180, '90-179'),
        (4, 180, 365, '180-364'), (5, 365, 730, '365-729'), (6, 730, NULL, '730+')) t(bin_index, lo, hi, days_range)
)"""

_SIGNAL_CHAIN = [LATEST_BAR_VERSIONS_CTE, BARS_CTE, WINDOW_BARS_CTE, ema_ctes("window_bars", (20, 50, 200)),
                 KEPT_CTE, FLAGS_CTE, EVENTS_CTE]
_INTERVAL_CHAIN = [*_SIGNAL_CHAIN, INTERVALS_CTE]


def _with(ctes, select: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n" + select


def _dates(prefix: str = "") -> str:
    return (f"strftime({prefix}prev_date, '%Y-%m-%d') AS prev_date, "
            f"strftime({prefix}event_date, '%Y-%m-%d') AS event_date")


_HOUR = "time_bucket(INTERVAL 1 HOUR, ts)"

# Valid distinct trades.
TRADES_CTE = """
trades AS (
    SELECT symbol, ts, seq, any_value(price) AS price, any_value(size) AS size
    FROM trade_ticks
    WHERE price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL AND NOT isnan(size) AND price > 0 AND size > 0
    GROUP BY symbol, ts, seq
)"""


def _tick_bars(bucket: str) -> str:
    return _with([TRADES_CTE], f"""
SELECT symbol, {bucket} AS ts,
    arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (ts, seq)) AS close, sum(size) AS volume,
    count(*) AS trades
FROM trades GROUP BY symbol, {bucket}""")


HOURLY_BARS_CTE = f"""
hourly_bars AS (
    SELECT symbol, {_HOUR} AS ts,
        arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
        arg_max(price, (ts, seq)) AS close, sum(size) AS volume
    FROM trades GROUP BY ALL
)"""

DAILY_TICK_BARS_CTE = """
tick_bars AS (
    SELECT * FROM (
        SELECT symbol, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts,
            arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
            arg_max(price, (ts, seq)) AS close, sum(size) AS volume
        FROM trades GROUP BY ALL)
    WHERE ts >= TIMESTAMP '2017-01-03 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'
)"""

# Every candle of every valid page, with its position in the page.
PAGE_CANDLES_CTE = """
pages_parsed AS (
    SELECT symbol, page_no, exchange, payload, fetched_at,
        json_valid(payload) AND json_type(payload) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(payload, '$[*]'), lambda e: json_type(e) = 'ARRAY')), true)
            AS valid
    FROM candle_pages
),
page_elements AS (
    SELECT symbol, page_no, unnest(json_extract(payload, '$[*]')) AS e,
        unnest(generate_series(1, json_array_length(payload)::BIGINT)) AS pos
    FROM pages_parsed WHERE valid AND json_array_length(payload) > 0
),
page_candles AS (
    SELECT symbol, page_no, pos,
        make_timestamp(CAST(json_extract_string(e, '$[0]') AS BIGINT) * 1000) AS ts,
        TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE) AS open,
        TRY_CAST(json_extract_string(e, '$[2]') AS DOUBLE) AS high,
        TRY_CAST(json_extract_string(e, '$[3]') AS DOUBLE) AS low,
        TRY_CAST(json_extract_string(e, '$[4]') AS DOUBLE) AS close,
        TRY_CAST(json_extract_string(e, '$[5]') AS DOUBLE) AS volume
    FROM page_elements
    WHERE json_array_length(e) >= 5 AND regexp_full_match(json_extract_string(e, '$[0]'), '-?[0-9]+')
),
candle_bars AS (
    SELECT symbol, ts, open, high, low, close, volume, page_no FROM page_candles
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY page_no DESC, pos DESC) = 1
),
candle_window AS (
    SELECT symbol, ts, open, high, low, close, volume FROM candle_bars
    WHERE ts >= TIMESTAMP '2017-01-03 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'
)"""

CLEAN_ACTIONS_CTE = """
clean_actions AS (
    SELECT symbol, ex_date, kind, ratio, amount FROM (
        SELECT * REPLACE (lower(trim(kind)) AS kind) FROM price_adjustments)
    WHERE kind IN ('split', 'dividend')
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date, kind ORDER BY announced_at DESC, action_id DESC) = 1
),
action_factors AS (
    SELECT a.symbol, CAST(a.ex_date AS TIMESTAMP) AS ex_ts, a.kind,
        CASE WHEN a.kind = 'split' THEN 1.0 / a.ratio
             WHEN b.symbol IS NOT NULL AND b.close IS NOT NULL AND NOT isinf(b.close) AND b.close > a.amount
                 THEN 1.0 - a.amount / b.close
             ELSE 1.0 END AS pf,
        CASE WHEN a.kind = 'split' THEN a.ratio ELSE 1.0 END AS vf
    FROM clean_actions a
    ASOF LEFT JOIN bars b ON a.symbol = b.symbol AND CAST(a.ex_date AS TIMESTAMP) > b.ts
    WHERE (a.kind = 'split' AND a.ratio > 0) OR (a.kind = 'dividend' AND a.amount > 0)
),
adjusted AS (
    SELECT b.symbol, b.ts,
        b.open * f.price_factor AS open, b.high * f.price_factor AS high, b.low * f.price_factor AS low,
        b.close * f.price_factor AS close, b.volume * f.volume_factor AS volume, f.price_factor
    FROM bars b, LATERAL (
        SELECT coalesce(product(pf ORDER BY ex_ts DESC, kind), 1.0) AS price_factor,
            coalesce(product(vf ORDER BY ex_ts DESC, kind), 1.0) AS volume_factor
        FROM action_factors a WHERE a.symbol = b.symbol AND a.ex_ts > b.ts) f
),
adjusted_window AS (
    SELECT symbol, ts, open, high, low, close, volume FROM adjusted
    WHERE ts >= TIMESTAMP '2017-01-03 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'
)"""


# Spreads and previous spreads of every enabled rule on the kept bars (spans 9, 20, 21, 50, 200).
CUSTOM_RULE_CTES = """
ckept AS (
    SELECT * FROM cemas WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
        AND volume IS NOT NULL AND ema_9 IS NOT NULL
),
cspreads AS (
    SELECT k.symbol, k.ts, k.close, r.code, r.label, r.direction,
        CASE r.fast_span WHEN 9 THEN ema_9 WHEN 20 THEN ema_20 WHEN 21 THEN ema_21 WHEN 50 THEN ema_50
            WHEN 200 THEN ema_200 END
        - CASE r.slow_span WHEN 9 THEN ema_9 WHEN 20 THEN ema_20 WHEN 21 THEN ema_21 WHEN 50 THEN ema_50
            WHEN 200 THEN ema_200 END AS spread
    FROM ckept k, signal_rules r WHERE r.enabled
),
cflags AS (
    SELECT *, lag(spread) OVER (PARTITION BY symbol, code ORDER BY ts) AS prev FROM cspreads
)"""


# Trades with at least one copy landed by the end of its hour plus ten minutes, valid, once each.
ACCEPTED_TRADES_CTE = f"""
accepted AS (
    SELECT symbol, ts, seq, any_value(price) AS price, any_value(size) AS size
    FROM trade_ticks
    WHERE received_at <= {_HOUR} + INTERVAL 70 MINUTE
      AND price IS NOT NULL AND NOT isnan(price) AND size IS NOT NULL AND NOT isnan(size) AND price > 0 AND size > 0
    GROUP BY symbol, ts, seq
)"""

# Status rows of publishing the five tables, all non-empty on the landed data.
PUBLISH_STATUS_SELECT = """
SELECT 'raw_ohlcv_emas' AS table_name, 'written' AS status, (SELECT count(*) FROM kept) AS rows
UNION ALL SELECT 'crossover_summary', 'written', (SELECT count(*) FROM events)
UNION ALL SELECT 'crossover_intervals', 'written', (SELECT count(*) FROM intervals)
UNION ALL SELECT 'crossover_interval_summary', 'written', (SELECT count(*) FROM summary)
UNION ALL SELECT 'crossover_interval_distribution', 'written', (SELECT count(DISTINCT symbol) * 21 FROM intervals)"""

# Every bar copied into each monthly as-of run (2024-01-01 .. 2027-01-01) whose window holds it.
AS_OF_RUNS_CTE = """
as_ofs AS (
    SELECT CAST(d AS TIMESTAMP) AS as_of FROM range(DATE '2024-01-01', DATE '2027-01-02', INTERVAL 1 MONTH) t(d)
),
runs AS (
    SELECT a.as_of, b.* FROM bars b JOIN as_ofs a
        ON b.ts >= a.as_of - INTERVAL 3650 DAY AND b.ts < a.as_of
)"""


def _window_between(name: str, start: str, end: str) -> str:
    return f"""
{name} AS (
    SELECT * FROM bars WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}'
)"""


def oracle_queries() -> dict[str, str]:
    """Statement per job name."""
    sig = _SIGNAL_CHAIN
    ivl = _INTERVAL_CHAIN
    q = {
        "latest_bar_versions": _with([LATEST_BAR_VERSIONS_CTE], "SELECT * FROM latest"),
        "normalize_bars": _with([LATEST_BAR_VERSIONS_CTE, BARS_CTE], "SELECT * FROM bars"),
        "bars_lookback": _with(sig[:3], "SELECT * FROM window_bars"),
        "ema": _with(sig[:4], "SELECT * FROM emas"),
        "ema_custom_spans": _with(
            [*sig[:3], ema_ctes("window_bars", (9, 21, 100))],
            "SELECT symbol, ts, close, ema_9, ema_21, ema_100 FROM emas",
        ),
        "ema_drop_incomplete": _with(sig[:5], "SELECT * FROM kept"),
        "ema_spreads": _with(sig[:6], "SELECT symbol, ts, spread_20_50, spread_50_200 FROM flags"),
        "cross_flags": _with(
            sig[:6], "SELECT symbol, ts, bullish_20_50, bearish_20_50, golden_50_200, death_50_200 FROM flags"
        ),
        "crossover_summary": _with(sig, "SELECT * FROM events"),
        "crossovers_newest_first": _with(sig, """
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY event_date DESC, category_num) AS INTEGER)
    AS position, event_date, category, price, category_num
FROM events"""),
        "crossover_intervals": _with(ivl, f"""
SELECT symbol, category, category_num, {_dates()}, days_between FROM intervals"""),
        "intervals_for_category": _with(ivl, f"""
SELECT symbol, category, category_num, {_dates()}, days_between FROM intervals
WHERE category = 'GOLDEN CROSS (50/200)'"""),
        "crossover_interval_summary": _with([*ivl, SUMMARY_CTE], "SELECT * FROM summary"),
        "interval_histogram": _with([*ivl, HISTOGRAM_CTE], "SELECT * FROM histogram"),
        "crossover_interval_distribution": _with([*ivl, HISTOGRAM_CTE], """
SELECT symbol, bin_index, days_range,
    sum(CASE WHEN category_num = 1 THEN n ELSE 0 END) AS BULLISH_CROSS_20_50,
    sum(CASE WHEN category_num = 2 THEN n ELSE 0 END) AS BEARISH_CROSS_20_50,
    sum(CASE WHEN category_num = 3 THEN n ELSE 0 END) AS GOLDEN_CROSS_50_200,
    sum(CASE WHEN category_num = 4 THEN n ELSE 0 END) AS DEATH_CROSS_50_200
FROM histogram GROUP BY symbol, bin_index, days_range"""),
        "interval_histogram_custom_edges": _with([*ivl, CUSTOM_EDGES_CTE], """
SELECT g.symbol, g.category, CAST(e.bin_index AS INTEGER) AS bin_index, e.days_range,
    (SELECT count(*) FROM intervals x WHERE x.symbol = g.symbol AND x.category = g.category
       AND x.days_between >= e.lo AND (e.hi IS NULL OR x.days_between < e.hi)) AS n
FROM (SELECT DISTINCT symbol, category FROM intervals) g, edges e"""),
        "longest_interval": _with(ivl, f"""
SELECT symbol, category, category_num, {_dates()}, days_between FROM intervals
QUALIFY row_number() OVER (PARTITION BY symbol, category ORDER BY days_between DESC, event_date DESC) = 1"""),
        "intervals_with_summary": _with([*ivl, SUMMARY_CTE], f"""
SELECT i.symbol, i.category, i.category_num, {_dates('i.')}, i.days_between,
    s.avg_days, s.median_days, s.interval_count
FROM intervals i JOIN summary s ON i.symbol = s.symbol AND i.category = s.category"""),
        "days_since_last_cross": _with(sig, f"""
SELECT symbol, max(event_date) AS last_event_date,
    CAST(date_diff('day', max(event_date), {AS_OF_DATE}) AS BIGINT) AS days_since
FROM events GROUP BY symbol"""),
        "current_cross": _with(sig, """
SELECT symbol, event_date, category, category_num, price FROM events
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_date DESC, category_num) = 1"""),
        "latest_event_per_category": _with(sig, f"""
SELECT symbol, category, category_num, max(event_date) AS last_event_date, arg_max(price, ts) AS price,
    count(*) AS events, CAST(date_diff('day', max(event_date), {AS_OF_DATE}) AS BIGINT) AS days_since
FROM events GROUP BY symbol, category, category_num"""),
        "crossovers_by_year": _with(sig, """
SELECT symbol, CAST(year(event_date) AS INTEGER) AS year, category, category_num, count(*) AS n
FROM events GROUP BY ALL"""),
        "crossovers_by_year_pivot": _with(sig, """
SELECT symbol, CAST(year(event_date) AS INTEGER) AS year,
    count(*) FILTER (WHERE category_num = 1) AS BULLISH_CROSS_20_50,
    count(*) FILTER (WHERE category_num = 2) AS BEARISH_CROSS_20_50,
    count(*) FILTER (WHERE category_num = 3) AS GOLDEN_CROSS_50_200,
    count(*) FILTER (WHERE category_num = 4) AS DEATH_CROSS_50_200,
    count(*) AS total
FROM events GROUP BY ALL"""),
        "crossovers_in_years": _with(sig, "SELECT * FROM events WHERE year(event_date) IN (2025, 2026)"),
        "crossover_counts": _with(sig, """
SELECT symbol, count(*) AS kept_bars,
    count(*) FILTER (WHERE bullish_20_50) AS bullish, count(*) FILTER (WHERE bearish_20_50) AS bearish,
    count(*) FILTER (WHERE golden_50_200) AS golden, count(*) FILTER (WHERE death_50_200) AS death,
    count(*) FILTER (WHERE bullish_20_50::INT + bearish_20_50::INT + golden_50_200::INT + death_50_200::INT >= 2)
        AS double_event_bars
FROM flags GROUP BY symbol"""),
        "events_with_bars": _with(sig, """
SELECT e.symbol, e.ts, e.category, e.category_num, e.price, k.open, k.high, k.low, k.volume,
    k.ema_20, k.ema_50, k.ema_200
FROM events e JOIN kept k ON e.symbol = k.symbol AND e.ts = k.ts"""),
        "price_ema_series": _with(sig[:5], """
SELECT symbol, CAST(ts AS DATE) AS date, close, ema_20, ema_50, ema_200 FROM kept"""),
        "first_bars": _with(sig[:5], """
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) AS INTEGER) AS position,
    ts, open, high, low, close, volume, ema_20, ema_50, ema_200
FROM kept QUALIFY position <= 5"""),
        "raw_ohlcv_emas_refresh": _with(sig[:5], """
SELECT symbol, CAST(ts AS DATE) AS date, open, high, low, close, volume, ema_20, ema_50, ema_200 FROM kept"""),
        "crossover_tables_refresh": _with(sig, """
SELECT symbol, event_date, category, price, category_num FROM events"""),
        "distinct_trades": """
SELECT symbol, ts, seq, any_value(price) AS price, any_value(size) AS size, any_value(venue) AS venue,
    min(received_at) AS received_at, count(*) AS copies
FROM trade_ticks GROUP BY symbol, ts, seq""",
        "daily_bars_from_ticks": _tick_bars("CAST(CAST(ts AS DATE) AS TIMESTAMP)"),
        "hourly_bars_from_ticks": _tick_bars(_HOUR),
        "tick_quarantine": """
SELECT symbol, ts, seq,
    CASE WHEN price IS NULL OR isnan(price) THEN 'missing_price'
         WHEN size IS NULL OR isnan(size) THEN 'missing_size'
         WHEN price <= 0 THEN 'nonpositive_price'
         WHEN size <= 0 THEN 'nonpositive_size' END AS reason,
    copies
FROM (SELECT symbol, ts, seq, any_value(price) AS price, any_value(size) AS size, count(*) AS copies
      FROM trade_ticks GROUP BY symbol, ts, seq)
WHERE price IS NULL OR isnan(price) OR size IS NULL OR isnan(size) OR price <= 0 OR size <= 0""",
        "late_tick_report": f"""
SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS late_trades,
    max(CAST(floor(epoch_us(received_at - ts) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM (SELECT symbol, ts, seq, min(received_at) AS received_at FROM trade_ticks GROUP BY ALL)
WHERE received_at > {_HOUR} + INTERVAL 70 MINUTE
GROUP BY ALL""",
        "corporate_actions_clean": """
SELECT symbol, ex_date, kind, action_id, ratio, amount, currency, announced_at,
    CASE WHEN kind = 'split' THEN coalesce(ratio > 0, false) ELSE coalesce(amount > 0, false) END AS usable
FROM (SELECT * REPLACE (lower(trim(kind)) AS kind) FROM price_adjustments)
WHERE kind IN ('split', 'dividend')
QUALIFY row_number() OVER (PARTITION BY symbol, ex_date, kind ORDER BY announced_at DESC, action_id DESC) = 1""",
        "bar_revision_audit": """
SELECT symbol, ts, count(DISTINCT ingested_at) AS versions, min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at, arg_min_null(close, ingested_at) AS first_close,
    arg_max_null(close, ingested_at) AS last_close,
    NOT (arg_min_null(close, ingested_at) IS NOT DISTINCT FROM arg_max_null(close, ingested_at)) AS close_changed
FROM price_bars GROUP BY symbol, ts HAVING count(DISTINCT ingested_at) >= 2""",
        "bar_coverage_by_symbol": _with([LATEST_BAR_VERSIONS_CTE], """
SELECT l.symbol, min(l.ts) AS first_ts, max(l.ts) AS last_ts, count(*) AS bars, any_value(r.n) AS landed_rows,
    count(*) FILTER (WHERE l.versions > 1) AS revised_bars,
    count(*) FILTER (WHERE l.close IS NULL OR isnan(l.close) OR isinf(l.close)) AS missing_close,
    count(*) FILTER (WHERE l.ingested_at > l.ts + INTERVAL 7 DAY) AS late_bars
FROM latest l JOIN (SELECT symbol, count(*) AS n FROM price_bars GROUP BY symbol) r ON l.symbol = r.symbol
GROUP BY l.symbol"""),
        "bar_quarantine": _with([LATEST_BAR_VERSIONS_CTE], """
SELECT symbol, ts, reason FROM (
  SELECT symbol, ts, CASE
    WHEN close IS NULL OR isnan(close) THEN 'missing_close'
    WHEN isinf(close) THEN 'nonfinite_close'
    WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low) THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive_price'
    WHEN high < low THEN 'high_below_low'
    WHEN close > high OR close < low THEN 'close_outside_range'
    WHEN volume IS NULL OR isnan(volume) THEN 'missing_volume'
    WHEN volume < 0 THEN 'negative_volume' END AS reason
  FROM latest) WHERE reason IS NOT NULL"""),
        "stale_series": f"""
SELECT p.symbol, p.last_ts, CAST(date_diff('day', CAST(p.last_ts AS DATE), {AS_OF_DATE}) AS BIGINT) AS age_days,
    CASE WHEN i.symbol IS NULL THEN NULL ELSE i.delisted_on IS NOT NULL END AS delisted
FROM (SELECT symbol, max(ts) AS last_ts FROM price_bars GROUP BY symbol) p
LEFT JOIN instruments i ON p.symbol = i.symbol
WHERE p.last_ts < {AS_OF} - INTERVAL 5 DAY""",
        "orphan_symbols": """
SELECT source, symbol, rows FROM (
    SELECT 'price_bars' AS source, symbol, count(*) AS rows FROM price_bars GROUP BY symbol
    UNION ALL SELECT 'trade_ticks', symbol, count(*) FROM trade_ticks GROUP BY symbol
    UNION ALL SELECT 'candle_pages', symbol, count(*) FROM candle_pages GROUP BY symbol
    UNION ALL SELECT 'price_adjustments', symbol, count(*) FROM price_adjustments GROUP BY symbol
) s WHERE symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)""",
        "read_bars": """
SELECT * FROM price_bars WHERE symbol IN (SELECT symbol FROM instruments WHERE asset_class = 'crypto')""",
        "universe_signal_board": _with(sig, f"""
SELECT c.symbol, i.name, i.asset_class, c.category, c.category_num, c.event_date,
    CAST(date_diff('day', c.event_date, {AS_OF_DATE}) AS BIGINT) AS days_since, l.last_close
FROM (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_date DESC, category_num) = 1) c
JOIN (SELECT symbol, arg_max(close, ts) AS last_close FROM kept GROUP BY symbol) l ON c.symbol = l.symbol
LEFT JOIN instruments i ON c.symbol = i.symbol"""),
        "signal_counts_by_asset_class": _with(sig, f"""
SELECT i.asset_class, c.category, c.category_num, count(*) AS series,
    CAST(median(date_diff('day', c.event_date, {AS_OF_DATE})) AS DOUBLE) AS median_days_since
FROM (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_date DESC, category_num) = 1) c
LEFT JOIN instruments i ON c.symbol = i.symbol
GROUP BY ALL"""),
        "interval_summary_by_asset_class": _with(ivl, """
SELECT i.asset_class, v.category, v.category_num, count(DISTINCT v.symbol) AS series, count(*) AS interval_count,
    round_even(avg(v.days_between) * 10, 0) / 10 AS avg_days, CAST(median(v.days_between) AS DOUBLE) AS median_days
FROM intervals v LEFT JOIN instruments i ON v.symbol = i.symbol
GROUP BY ALL"""),
        "hourly_ohlcv_emas": _with([TRADES_CTE, HOURLY_BARS_CTE, *signal_ctes("hourly_bars", "h")], """
SELECT symbol, ts, CAST(ts AS DATE) AS date, open, high, low, close, volume, ema_20, ema_50, ema_200
FROM h_kept WHERE ts >= TIMESTAMP '2017-01-03 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'"""),
        "hourly_crossovers": _with([TRADES_CTE, HOURLY_BARS_CTE, *signal_ctes("hourly_bars", "h")], """
SELECT symbol, ts, category, category_num, price FROM h_events"""),
        "tick_crossover_refresh": _with([TRADES_CTE, DAILY_TICK_BARS_CTE, *signal_ctes("tick_bars", "d")], """
SELECT symbol, event_date, category, price, category_num FROM d_events"""),
        "flatten_candle_pages": _with([PAGE_CANDLES_CTE], "SELECT * FROM candle_bars"),
        "candle_page_quarantine": _with([PAGE_CANDLES_CTE], """
SELECT symbol, page_no, exchange, fetched_at, CAST(length(payload) AS INTEGER) AS payload_chars
FROM pages_parsed WHERE NOT coalesce(valid, false)"""),
        "candle_crossover_summary": _with([PAGE_CANDLES_CTE, *signal_ctes("candle_window", "c")],
                                          "SELECT * FROM c_events"),
        "candle_pages_ohlcv_refresh": _with([PAGE_CANDLES_CTE, *signal_ctes("candle_window", "c")], """
SELECT symbol, CAST(ts AS DATE) AS date, open, high, low, close, volume, ema_20, ema_50, ema_200 FROM c_kept"""),
        "page_overlap_conflicts": _with([PAGE_CANDLES_CTE], """
SELECT symbol, ts, count(*) AS pages, min(page_no) AS first_page_no, max(page_no) AS last_page_no,
    arg_min_null(close, page_no) AS close_first, arg_max_null(close, page_no) AS close_last
FROM (SELECT * FROM page_candles
      QUALIFY row_number() OVER (PARTITION BY symbol, ts, page_no ORDER BY pos DESC) = 1)
GROUP BY symbol, ts
HAVING count(*) >= 2 AND count(DISTINCT (open, high, low, close, volume)) >= 2"""),
        "feed_close_mismatch": _with([LATEST_BAR_VERSIONS_CTE, BARS_CTE, PAGE_CANDLES_CTE], """
SELECT b.symbol, b.ts, b.close AS landed_close, c.close AS candle_close,
    CASE WHEN b.close IS NULL OR c.close IS NULL OR b.close = 0 THEN NULL ELSE (c.close - b.close) / b.close END
        AS rel_diff
FROM bars b JOIN candle_bars c ON b.symbol = c.symbol AND b.ts = c.ts
WHERE (b.close IS NOT NULL AND c.close IS NOT NULL AND NOT isinf(b.close) AND NOT isinf(c.close)
       AND abs(c.close - b.close) > 0.01 * abs(b.close))
   OR ((b.close IS NULL) != (c.close IS NULL))"""),
        "adjusted_bars": _with([LATEST_BAR_VERSIONS_CTE, BARS_CTE, CLEAN_ACTIONS_CTE], "SELECT * FROM adjusted"),
        "adjusted_crossover_summary": _with(
            [LATEST_BAR_VERSIONS_CTE, BARS_CTE, CLEAN_ACTIONS_CTE, *signal_ctes("adjusted_window", "a")],
            "SELECT * FROM a_events"),
        "custom_rule_crossovers": _with(
            [*sig[:3], ema_ctes("window_bars", (9, 20, 21, 50, 200), "cemas"), CUSTOM_RULE_CTES], """
SELECT symbol, ts, CAST(ts AS DATE) AS event_date, code, label, close AS price FROM cflags
WHERE (direction = 'up' AND prev < 0 AND spread > 0) OR (direction = 'down' AND prev > 0 AND spread < 0)"""),
        "crossover_report": _with(sig, """
SELECT symbol, CAST(position AS INTEGER) AS position,
    CASE WHEN isfinite(price) THEN strftime(event_date, '%Y-%m-%d') || ' | ' || category || ' | Price: $'
        || format('{:,.2f}', price) END AS line,
    CASE WHEN isfinite(price) THEN '$' || format('{:,}', CAST(trunc(price) AS BIGINT)) END AS price_whole
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_date DESC, category_num) AS position
      FROM events)"""),
        "refresh_event_diff": _with(
            [LATEST_BAR_VERSIONS_CTE, BARS_CTE,
             _window_between("win_a", "2017-01-02 00:00:00", "2026-12-31 00:00:00"),
             _window_between("win_b", "2017-01-03 00:00:00", "2027-01-01 00:00:00"),
             *signal_ctes("win_a", "a"), *signal_ctes("win_b", "b")], """
SELECT coalesce(b.symbol, a.symbol) AS symbol, coalesce(b.ts, a.ts) AS ts, coalesce(b.category, a.category) AS category,
    coalesce(b.category_num, a.category_num) AS category_num, coalesce(b.price, a.price) AS price,
    CASE WHEN a.symbol IS NULL THEN 'added' ELSE 'removed' END AS change
FROM a_events a FULL OUTER JOIN b_events b ON a.symbol = b.symbol AND a.ts = b.ts AND a.category = b.category
WHERE a.symbol IS NULL OR b.symbol IS NULL"""),
        "bar_upsert": _with([LATEST_BAR_VERSIONS_CTE], """
SELECT symbol, ts, open, high, low, close, volume, ingested_at FROM latest"""),
        "ema_state_stream": _with([LATEST_BAR_VERSIONS_CTE, BARS_CTE, ema_ctes("bars", (20, 50, 200), "hist")], """
SELECT symbol, ts AS last_ts, bars, ema_20, ema_50, ema_200 FROM (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS bars FROM hist)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""),
        "crossover_alert_stream": _with([LATEST_BAR_VERSIONS_CTE, BARS_CTE, *signal_ctes("bars", "w")], """
SELECT symbol, ts, event_date, category, category_num, price FROM w_events"""),
        "hourly_bars_stream": _with([ACCEPTED_TRADES_CTE], f"""
SELECT symbol, {_HOUR} AS ts,
    arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (ts, seq)) AS close, sum(size) AS volume,
    count(*) AS trades
FROM accepted GROUP BY ALL"""),
        "publish_tables": _with([*ivl, SUMMARY_CTE, HISTOGRAM_CTE], PUBLISH_STATUS_SELECT),
        "daily_signal_refresh": _with([*ivl, SUMMARY_CTE, HISTOGRAM_CTE], PUBLISH_STATUS_SELECT),
        "publish_empty_window": """
SELECT * FROM (VALUES ('raw_ohlcv_emas', 'skipped_empty', 0::BIGINT), ('crossover_summary', 'skipped_empty', 0),
    ('crossover_intervals', 'skipped_empty', 0), ('crossover_interval_summary', 'skipped_empty', 0),
    ('crossover_interval_distribution', 'skipped_empty', 0)) t(table_name, status, rows)""",
        "as_of_signal_history": _with(
            [LATEST_BAR_VERSIONS_CTE, BARS_CTE, AS_OF_RUNS_CTE, *signal_ctes("runs", "r", ("as_of", "symbol"))], """
SELECT CAST(as_of AS DATE) AS as_of, symbol, category, category_num, event_date,
    CAST(date_diff('day', event_date, CAST(as_of AS DATE)) AS BIGINT) AS days_since
FROM r_events
QUALIFY row_number() OVER (PARTITION BY as_of, symbol ORDER BY event_date DESC, category_num) = 1"""),
        "tick_feed_close_mismatch": _with([LATEST_BAR_VERSIONS_CTE, BARS_CTE, TRADES_CTE], """
SELECT b.symbol, b.ts, b.close AS landed_close, t.close AS tick_close,
    CASE WHEN b.close IS NULL OR t.close IS NULL OR b.close = 0 THEN NULL ELSE (t.close - b.close) / b.close END
        AS rel_diff
FROM bars b JOIN (
    SELECT symbol, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts, arg_max(price, (ts, seq)) AS close
    FROM trades GROUP BY ALL) t ON b.symbol = t.symbol AND b.ts = t.ts
WHERE (b.close IS NOT NULL AND t.close IS NOT NULL AND NOT isinf(b.close) AND NOT isinf(t.close)
       AND abs(t.close - b.close) > 0.01 * abs(b.close))
   OR ((b.close IS NULL) != (t.close IS NULL))"""),
        "signal_state_changes": _with(sig, """
SELECT symbol, event_date, category, category_num, previous_category,
    CAST(date_diff('day', lag(event_date) OVER (PARTITION BY symbol ORDER BY event_date), event_date) AS BIGINT)
        AS days_in_previous
FROM (
    SELECT *, lag(category) OVER (PARTITION BY symbol ORDER BY event_date) AS previous_category,
        lag(category_num) OVER (PARTITION BY symbol ORDER BY event_date) AS previous_num
    FROM (SELECT symbol, event_date, arg_min(category, category_num) AS category, min(category_num) AS category_num
          FROM events GROUP BY symbol, event_date))
WHERE previous_num IS NULL OR previous_num != category_num"""),
        "crossover_forward_returns": _with(sig, """
SELECT e.symbol, e.ts, e.category, e.category_num, e.price, f.close_after,
    CASE WHEN isfinite(e.price) AND isfinite(f.close_after) AND e.price != 0
         THEN f.close_after / e.price - 1.0 END AS forward_return
FROM events e JOIN (
    SELECT symbol, ts, lead(close, 20) OVER (PARTITION BY symbol ORDER BY ts) AS close_after FROM kept
) f ON e.symbol = f.symbol AND e.ts = f.ts"""),
        "multi_timeframe_confirmation": _with(
            [*sig, TRADES_CTE, HOURLY_BARS_CTE, *signal_ctes("hourly_bars", "h")], """
SELECT e.symbol, e.event_date, e.category, e.category_num, e.price, h.hourly_ts
FROM events e JOIN (
    SELECT symbol, CAST(ts AS DATE) AS event_date, category_num, min(ts) AS hourly_ts
    FROM h_events GROUP BY ALL
) h ON e.symbol = h.symbol AND e.event_date = h.event_date AND e.category_num = h.category_num"""),
        "write_table_roundtrip": _with(sig[:5], """
SELECT symbol, CAST(ts AS DATE) AS date, open, high, low, close, volume, ema_20, ema_50, ema_200 FROM kept"""),
    }
    return q
