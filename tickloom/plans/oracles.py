"""DuckDB SQL stating the expected result of queries whose output is exact.

Each statement runs over the landed tables registered as views under their
own names (``bar_feed``, ``macro_series``, ...).  They are written
independently of the Spark plans -- row numbers instead of aggregates,
recursive CTEs instead of grouped Python passes -- and the tests compare
every job with its statement.
"""

from __future__ import annotations

# Daily bars: first delivery per (symbol, ts), NaN as NULL.
DAILY = """daily AS (
  SELECT symbol, ts,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival, row_id) AS rn
        FROM bar_feed WHERE bar_interval = '1d')
  WHERE rn = 1
)"""

# Complete bars with t, the 0-based row number per symbol.
COMPLETE = """complete AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS t
  FROM daily
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
)"""

RETURNS = """returns AS (
  SELECT *, CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS log_return
  FROM complete WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)"""

MINUTES = """minutes AS (
  SELECT symbol, ts,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival, row_id) AS rn
        FROM bar_feed WHERE bar_interval = '1m')
  WHERE rn = 1
)"""

VN = """vn AS (
  SELECT symbol || '.VN' AS symbol, ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at, quote_id) AS rn FROM (
      SELECT quote_id, symbol, fetched_at,
        CAST(try_strptime(substr(coalesce(time, trading_date), 1, 10), '%Y-%m-%d') AS TIMESTAMP) AS ts,
        TRY_CAST(trim(open) AS DOUBLE) AS open, TRY_CAST(trim(high) AS DOUBLE) AS high,
        TRY_CAST(trim(low) AS DOUBLE) AS low, TRY_CAST(trim(close) AS DOUBLE) AS close,
        TRY_CAST(trim(volume) AS DOUBLE) AS volume
      FROM vn_quotes_raw)
    WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL)
  WHERE rn = 1
)"""

KLINES = """klines AS (
  SELECT symbol, bar_interval, ts, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, ts ORDER BY fetched_at, fetch_id) AS rn FROM (
      SELECT fetch_id, symbol, bar_interval, fetched_at,
        make_timestamp(CAST(k[1] AS BIGINT) * 1000) AS ts,
        TRY_CAST(k[2] AS DOUBLE) AS open, TRY_CAST(k[3] AS DOUBLE) AS high, TRY_CAST(k[4] AS DOUBLE) AS low,
        TRY_CAST(k[5] AS DOUBLE) AS close, TRY_CAST(k[6] AS DOUBLE) AS volume
      FROM (SELECT fetch_id, symbol, bar_interval, fetched_at,
                   unnest(json_transform(payload, '[["VARCHAR"]]')) AS k
            FROM kline_payloads WHERE json_valid(payload))
      WHERE len(k) >= 6))
  WHERE rn = 1
)"""

PANEL = """anchor AS (
  SELECT DISTINCT ts FROM macro_series
  WHERE series = CASE WHEN (SELECT count(*) FROM macro_series WHERE series = 'DLRX') > 0 THEN 'DLRX' ELSE 'EQX500' END
),
panel_raw AS (
  SELECT a.ts,
    (SELECT max(CASE WHEN isnan(m.close) THEN NULL ELSE m.close END) FROM macro_series m WHERE m.series = 'DLRX' AND m.ts = a.ts) AS dxy,
    (SELECT max(CASE WHEN isnan(m.close) THEN NULL ELSE m.close END) FROM macro_series m WHERE m.series = 'EQX500' AND m.ts = a.ts) AS sp500
  FROM anchor a
),
panel AS (
  SELECT * FROM (
    SELECT ts, last_value(dxy IGNORE NULLS) OVER w AS dxy, last_value(sp500 IGNORE NULLS) OVER w AS sp500
    FROM panel_raw WINDOW w AS (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
  WHERE dxy IS NOT NULL AND sp500 IS NOT NULL
)"""

LABELLED_SCORES = """labels AS (
  SELECT symbol, ts, CAST(lead(close) OVER (PARTITION BY symbol ORDER BY ts) > close AS INTEGER) AS target,
         lead(close) OVER (PARTITION BY symbol ORDER BY ts) AS nxt
  FROM complete
),
scored AS (
  SELECT s.model_name, s.symbol, s.ts, s.probability, l.target,
         CAST(s.probability > 0.5 AS INTEGER) AS prediction
  FROM model_scores s JOIN labels l ON s.symbol = l.symbol AND s.ts = l.ts
  WHERE l.nxt IS NOT NULL
),
cm AS (
  SELECT model_name,
    count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY model_name
)"""

SIGNALS = """thresholds AS (
  SELECT *, quantile_cont(probability, 0.65) OVER p AS entry, quantile_cont(probability, 0.30) OVER p AS exit
  FROM model_scores WINDOW p AS (PARTITION BY model_name, symbol)
),
signals AS (
  SELECT model_name, symbol, ts, probability,
    coalesce(last_value(CASE WHEN probability >= entry THEN 1 WHEN probability < exit THEN 0 END IGNORE NULLS)
      OVER (PARTITION BY model_name, symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS signal
  FROM thresholds
)"""


def ledger_sql(source: str, keys: str, capital: str, fee: str) -> str:
    """Ledger CTEs over ``source(keys, ts, close, signal)``."""
    return f"""l1 AS (
  SELECT *,
    CASE WHEN lag(close) OVER w IS NULL THEN 0.0 ELSE close / lag(close) OVER w - 1 END AS asset_return,
    CAST(coalesce(lag(signal) OVER w, 0) AS INTEGER) AS position
  FROM {source} WINDOW w AS (PARTITION BY {keys} ORDER BY ts)
),
l2 AS (
  SELECT *, CASE WHEN lag(position) OVER w IS NOT NULL AND position <> lag(position) OVER w THEN 1 ELSE 0 END AS trade
  FROM l1 WINDOW w AS (PARTITION BY {keys} ORDER BY ts)
),
l3 AS (
  SELECT *, trade * {fee} AS cost, asset_return * position - trade * {fee} AS strategy_return FROM l2
),
ledger AS (
  SELECT *,
    {capital} * product(1 + strategy_return) OVER c AS equity_strategy,
    {capital} * product(1 + asset_return) OVER c AS equity_buy_hold
  FROM l3 WINDOW c AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dd AS (
  SELECT *,
    (max(equity_strategy) OVER c - equity_strategy) / max(equity_strategy) OVER c AS dd_strategy,
    (max(equity_buy_hold) OVER c - equity_buy_hold) / max(equity_buy_hold) OVER c AS dd_buy_hold
  FROM ledger WINDOW c AS (PARTITION BY {keys} ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
perf AS (
  SELECT {keys},
    arg_max(equity_strategy, ts) / {capital} - 1 AS total_return,
    arg_max(equity_buy_hold, ts) / {capital} - 1 AS buy_hold_return,
    CASE WHEN count(strategy_return) < 2 THEN NULL WHEN stddev_samp(strategy_return) = 0 THEN 0.0
         ELSE avg(strategy_return) / stddev_samp(strategy_return) * sqrt(252) END AS sharpe,
    max(dd_strategy) AS max_dd_strategy, max(dd_buy_hold) AS max_dd_buy_hold,
    coalesce(CAST(count(*) FILTER (WHERE position = 1 AND strategy_return > 0) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE position = 1), 0), 0.0) AS win_rate,
    CAST(sum(trade) AS BIGINT) AS n_trades
  FROM dd GROUP BY {keys}
)"""


def with_ctes(*ctes: str, recursive: bool = False) -> str:
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(ctes) + "\n"


def _window_query(select: str, ctes: tuple[str, ...] = (DAILY, COMPLETE)) -> str:
    return with_ctes(*ctes) + select


W = "WINDOW w AS (PARTITION BY symbol ORDER BY ts)"


def _rows(n: int) -> str:
    return f"(PARTITION BY symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


# Recursive EMA pieces over complete bars.
EMA_REC = """ema_r(symbol, t, y) AS (
  SELECT symbol, t, close FROM complete WHERE t = 0
  UNION ALL
  SELECT c.symbol, c.t, (1 - 2.0::DOUBLE / 21) * r.y + (2.0::DOUBLE / 21) * c.close
  FROM ema_r r JOIN complete c ON c.symbol = r.symbol AND c.t = r.t + 1
)"""

MACD_REC = """macd_r(symbol, t, e12, e26, sig, sig0) AS (
  SELECT symbol, t, close, close, NULL::DOUBLE, 0.0::DOUBLE FROM complete WHERE t = 0
  UNION ALL
  SELECT c.symbol, c.t,
    (1 - 2.0::DOUBLE / 13) * r.e12 + (2.0::DOUBLE / 13) * c.close,
    (1 - 2.0::DOUBLE / 27) * r.e26 + (2.0::DOUBLE / 27) * c.close,
    CASE WHEN c.t = 25 THEN ((1 - 2.0::DOUBLE / 13) * r.e12 + (2.0::DOUBLE / 13) * c.close)
                          - ((1 - 2.0::DOUBLE / 27) * r.e26 + (2.0::DOUBLE / 27) * c.close)
         WHEN c.t > 25 THEN (1 - 2.0::DOUBLE / 10) * r.sig + (2.0::DOUBLE / 10) * (
                          ((1 - 2.0::DOUBLE / 13) * r.e12 + (2.0::DOUBLE / 13) * c.close)
                          - ((1 - 2.0::DOUBLE / 27) * r.e26 + (2.0::DOUBLE / 27) * c.close)) END,
    (1 - 2.0::DOUBLE / 10) * r.sig0 + (2.0::DOUBLE / 10) * (
        ((1 - 2.0::DOUBLE / 13) * r.e12 + (2.0::DOUBLE / 13) * c.close)
        - ((1 - 2.0::DOUBLE / 27) * r.e26 + (2.0::DOUBLE / 27) * c.close))
  FROM macd_r r JOIN complete c ON c.symbol = r.symbol AND c.t = r.t + 1
)"""

RSI_REC = """rsi_r(symbol, t, close, g, l) AS (
  SELECT symbol, t, close, 0.0::DOUBLE, 0.0::DOUBLE FROM complete WHERE t = 0
  UNION ALL
  SELECT c.symbol, c.t, c.close,
    (13::DOUBLE / 14) * r.g + (CASE WHEN c.close - r.close > 0 THEN c.close - r.close ELSE 0.0 END) / 14,
    (13::DOUBLE / 14) * r.l + (CASE WHEN c.close - r.close < 0 THEN -(c.close - r.close) ELSE 0.0 END) / 14
  FROM rsi_r r JOIN complete c ON c.symbol = r.symbol AND c.t = r.t + 1
)"""

TR = """tr AS (
  SELECT symbol, ts, t, close,
    CASE WHEN t = 0 THEN high - low
         ELSE greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr,
    high - lag(high) OVER w AS up, lag(low) OVER w - low AS dn
  FROM complete WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)"""

ATR_REC = """atr_seed AS (
  SELECT symbol, 13 AS t, sum(tr) / 14 AS a FROM tr WHERE t <= 13 GROUP BY symbol HAVING count(*) = 14
),
atr_r(symbol, t, a) AS (
  SELECT symbol, t, a FROM atr_seed
  UNION ALL
  SELECT x.symbol, x.t, (13 * r.a + x.tr) / 14 FROM atr_r r JOIN tr x ON x.symbol = r.symbol AND x.t = r.t + 1
)"""

ADX_REC = """dm AS (
  SELECT symbol, t, tr,
    CASE WHEN up > dn AND up > 0 THEN up ELSE 0.0 END AS pdm,
    CASE WHEN dn > up AND dn > 0 THEN dn ELSE 0.0 END AS mdm
  FROM tr WHERE t >= 1
),
s_seed AS (
  SELECT symbol, 14 AS t, sum(tr) AS s_tr, sum(pdm) AS s_p, sum(mdm) AS s_m
  FROM dm WHERE t <= 14 GROUP BY symbol HAVING count(*) = 14
),
s_r(symbol, t, s_tr, s_p, s_m) AS (
  SELECT * FROM s_seed
  UNION ALL
  SELECT d.symbol, d.t, r.s_tr - r.s_tr / 14 + d.tr, r.s_p - r.s_p / 14 + d.pdm, r.s_m - r.s_m / 14 + d.mdm
  FROM s_r r JOIN dm d ON d.symbol = r.symbol AND d.t = r.t + 1
),
di AS (
  SELECT symbol, t,
    CASE WHEN s_tr <> 0 THEN 100 * s_p / s_tr ELSE 0.0 END AS di_p,
    CASE WHEN s_tr <> 0 THEN 100 * s_m / s_tr ELSE 0.0 END AS di_m
  FROM s_r
),
dx AS (
  SELECT symbol, t, CASE WHEN di_p + di_m <> 0 THEN 100 * abs(di_p - di_m) / (di_p + di_m) ELSE 0.0 END AS dx FROM di
),
adx_seed AS (
  SELECT symbol, 27 AS t, sum(dx) / 14 AS a FROM dx WHERE t <= 27 GROUP BY symbol HAVING count(*) = 14
),
adx_r(symbol, t, a) AS (
  SELECT * FROM adx_seed
  UNION ALL
  SELECT d.symbol, d.t, (13 * r.a + d.dx) / 14 FROM adx_r r JOIN dx d ON d.symbol = r.symbol AND d.t = r.t + 1
)"""

OHLCV_LIST = ("open", "high", "low", "close", "volume")


def _per_column(template: str, cols=OHLCV_LIST) -> str:
    return ",\n  ".join(template.format(c=c) for c in cols)


ORACLE_SQL: dict[str, str] = {
    "daily_bars": with_ctes(DAILY) + "SELECT symbol, ts, open, high, low, close, adj_close, volume FROM daily",
    "weekly_bars": with_ctes(DAILY) + """SELECT * FROM (
  SELECT symbol, CAST(CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS TIMESTAMP) AS ts,
    arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    coalesce(sum(volume), 0.0) AS volume
  FROM daily GROUP BY 1, 2)
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL""",
    "monthly_bars": with_ctes(DAILY) + """SELECT * FROM (
  SELECT symbol, CAST(last_day(CAST(ts AS DATE)) AS TIMESTAMP) AS ts,
    arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
    arg_max(adj_close, ts) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
    coalesce(sum(volume), 0.0) AS volume
  FROM daily GROUP BY 1, 2)
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL""",
    "hot_pair_daily_bars": with_ctes(MINUTES) + """SELECT * FROM (
  SELECT symbol, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts,
    arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
    coalesce(sum(volume), 0.0) AS volume, count(*) AS minutes
  FROM minutes GROUP BY 1, 2)
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL""",
    "clean_calendar_series": with_ctes(DAILY, """span AS (
  SELECT symbol, CAST(min(ts) AS DATE) AS d0, CAST(max(ts) AS DATE) AS d1 FROM daily GROUP BY symbol
),
grid AS (
  SELECT symbol, CAST(d AS TIMESTAMP) AS ts FROM span, generate_series(d0, d1, INTERVAL 1 DAY) g(d)
  WHERE isodow(d) <= 5
),
joined AS (
  SELECT g.symbol, g.ts, b.open, b.high, b.low, b.close, b.adj_close, b.volume
  FROM grid g LEFT JOIN daily b ON b.symbol = g.symbol AND b.ts = g.ts
)""") + """SELECT symbol, ts,
  """ + _per_column(
        "coalesce(last_value({c} IGNORE NULLS) OVER r, first_value({c} IGNORE NULLS) OVER a) AS {c}",
        ("open", "high", "low", "close", "adj_close"),
    ) + """,
  coalesce(volume, 0.0) AS volume
FROM joined
WINDOW r AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       a AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""",
    "bars_range_scan": with_ctes(DAILY) + """SELECT symbol, ts, open, high, low, close, adj_close, volume FROM daily
WHERE symbol IN (SELECT symbol FROM instruments WHERE market = 'US')
  AND ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'""",
    "bars_lookback_scan": with_ctes(DAILY) + """SELECT symbol, ts, open, high, low, close, adj_close, volume FROM daily
WHERE ts >= TIMESTAMP '2026-12-31' - INTERVAL 100 DAY AND ts <= TIMESTAMP '2026-12-31'""",
    "replace_symbol_rows": with_ctes(DAILY, """chosen AS (
  SELECT symbol FROM daily GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
),
batch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn
                 FROM daily WHERE symbol IN (SELECT symbol FROM chosen)) WHERE rn <= 100
)""") + """SELECT symbol, ts, open, high, low, close, adj_close, volume FROM daily WHERE symbol NOT IN (SELECT symbol FROM chosen)
UNION ALL SELECT symbol, ts, open, high, low, close, adj_close, volume FROM batch""",
    "latest_bars_tail": _window_query("""SELECT symbol, CAST(recency AS INTEGER) AS recency, ts, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS recency FROM complete) WHERE recency <= 30"""),
    "eligible_symbols": _window_query("""SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
FROM complete GROUP BY symbol HAVING count(*) >= 50"""),
    "null_profile": "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE {c} IS NULL"
        + (f" OR isnan({c})" if c in ("open", "high", "low", "close", "adj_close", "volume", "vwap") else "")
        + ") AS missing_count FROM bar_feed"
        for c in ("row_id", "symbol", "bar_interval", "ts", "open", "high", "low", "close", "adj_close", "volume",
                  "vwap", "trade_count", "arrival")
    ),
    "bar_quality_report": """WITH rows AS (
  SELECT symbol, ts, arrival, row_id,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival, row_id) AS rn
  FROM bar_feed WHERE bar_interval = '1d'
),
versions AS (
  SELECT symbol, ts, count(*) AS n,
    count(DISTINCT (coalesce(CAST(open AS VARCHAR), '~') || '|' || coalesce(CAST(high AS VARCHAR), '~') || '|' ||
                    coalesce(CAST(low AS VARCHAR), '~') || '|' || coalesce(CAST(close AS VARCHAR), '~') || '|' ||
                    coalesce(CAST(adj_close AS VARCHAR), '~') || '|' || coalesce(CAST(volume AS VARCHAR), '~'))) AS v
  FROM bar_feed WHERE bar_interval = '1d' GROUP BY symbol, ts
),
firsts AS (SELECT * FROM rows WHERE rn = 1)
SELECT v.symbol, sum(v.n) AS rows, count(*) AS bars, sum(v.n - 1) AS redelivered,
  count(*) FILTER (WHERE v.v > 1) AS corrected,
  sum((f.open IS NULL)::INT + (f.high IS NULL)::INT + (f.low IS NULL)::INT + (f.close IS NULL)::INT + (f.volume IS NULL)::INT) AS missing_cells,
  count(*) FILTER (WHERE isodow(f.ts) >= 6) AS weekend_bars,
  count(*) FILTER (WHERE f.arrival > f.ts + INTERVAL 2 DAY) AS late,
  count(*) FILTER (WHERE (f.open IS NOT NULL AND f.high IS NOT NULL AND f.low IS NOT NULL AND f.close IS NOT NULL AND f.high < f.low)
                      OR f.open <= 0 OR f.high <= 0 OR f.low <= 0 OR f.close <= 0) AS bad_range
FROM versions v JOIN firsts f ON f.symbol = v.symbol AND f.ts = v.ts
GROUP BY v.symbol""",
    "iqr_outlier_counts": with_ctes(DAILY, """long AS (
  SELECT * FROM (SELECT symbol, open, high, low, close, volume FROM daily)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (open, high, low, close, volume))
),
q AS (
  SELECT symbol, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY ALL
)""") + """SELECT q.symbol, q.column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN long l ON l.symbol = q.symbol AND l.column_name = q.column_name
GROUP BY ALL""",
    "iqr_clip": with_ctes(DAILY, """q AS (
  SELECT symbol, """ + _per_column("quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.75) AS {c}_3") + """
  FROM daily GROUP BY symbol
)""") + """SELECT d.symbol, d.ts,
  """ + _per_column(
        "CASE WHEN d.{c} < {c}_1 - 1.5 * ({c}_3 - {c}_1) THEN {c}_1 - 1.5 * ({c}_3 - {c}_1) "
        "WHEN d.{c} > {c}_3 + 1.5 * ({c}_3 - {c}_1) THEN {c}_3 + 1.5 * ({c}_3 - {c}_1) ELSE d.{c} END AS {c}",
        ("open", "high", "low", "close"),
    ) + """, d.adj_close,
  CASE WHEN d.volume < volume_1 - 1.5 * (volume_3 - volume_1) THEN volume_1 - 1.5 * (volume_3 - volume_1)
       WHEN d.volume > volume_3 + 1.5 * (volume_3 - volume_1) THEN volume_3 + 1.5 * (volume_3 - volume_1) ELSE d.volume END AS volume
FROM daily d JOIN q USING (symbol)""",
    "scale_standard": with_ctes(DAILY) + """SELECT symbol, ts,
  """ + _per_column(
        "({c} - avg({c}) OVER p) / CASE WHEN stddev_pop({c}) OVER p = 0 THEN 1 ELSE stddev_pop({c}) OVER p END AS {c}"
    ) + "\nFROM daily WINDOW p AS (PARTITION BY symbol)",
    "scale_minmax": with_ctes(DAILY) + """SELECT symbol, ts,
  """ + _per_column(
        "CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER p = min({c}) OVER p THEN 0.0 "
        "ELSE ({c} - min({c}) OVER p) / (max({c}) OVER p - min({c}) OVER p) END AS {c}"
    ) + "\nFROM daily WINDOW p AS (PARTITION BY symbol)",
    "scale_robust": with_ctes(DAILY, """q AS (
  SELECT symbol, """ + _per_column(
        "quantile_cont({c}, 0.25) AS {c}_1, quantile_cont({c}, 0.5) AS {c}_2, quantile_cont({c}, 0.75) AS {c}_3"
    ) + """
  FROM daily GROUP BY symbol
)""") + """SELECT d.symbol, d.ts,
  """ + _per_column("(d.{c} - {c}_2) / CASE WHEN {c}_3 - {c}_1 = 0 THEN 1 ELSE {c}_3 - {c}_1 END AS {c}") + """
FROM daily d JOIN q USING (symbol)""",
    "scale_fit_apply": with_ctes(DAILY, COMPLETE, """fit AS (
  SELECT symbol, min(close) AS c0, max(close) AS c1, min(volume) AS v0, max(volume) AS v1
  FROM complete WHERE ts < TIMESTAMP '2025-01-01' GROUP BY symbol
)""") + """SELECT c.symbol, c.ts,
  CASE WHEN f.c0 IS NULL THEN NULL WHEN f.c1 = f.c0 THEN 0.0 ELSE (c.close - f.c0) / (f.c1 - f.c0) END AS close_scaled,
  CASE WHEN f.v0 IS NULL THEN NULL WHEN f.v1 = f.v0 THEN 0.0 ELSE (c.volume - f.v0) / (f.v1 - f.v0) END AS volume_scaled
FROM complete c LEFT JOIN fit f USING (symbol)""",
    "log_return": with_ctes(DAILY, COMPLETE, RETURNS) + "SELECT symbol, ts, log_return FROM returns",
    "simple_return": _window_query(f"""SELECT symbol, ts,
  CASE WHEN lag(close) OVER w IS NULL THEN 0.0 WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS simple_return
FROM complete {W}"""),
    "trailing_profit": _window_query(f"""SELECT symbol, ts,
  CASE WHEN lag(close, 60) OVER w <> 0 THEN (close - lag(close, 60) OVER w) / lag(close, 60) OVER w * 100 END AS profit
FROM complete {W}"""),
    "rate_of_change": _window_query(f"""SELECT symbol, ts,
  CASE WHEN lag(close, 10) OVER w <> 0 THEN (close - lag(close, 10) OVER w) / lag(close, 10) OVER w * 100 END AS roc
FROM complete {W}"""),
    "sma": _window_query(f"""SELECT symbol, ts,
  CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} END AS sma_20,
  CASE WHEN t >= 49 THEN avg(close) OVER {_rows(50)} END AS sma_50
FROM complete"""),
    "sma_partial": _window_query(f"SELECT symbol, ts, avg(close) OVER {_rows(50)} AS sma_50 FROM complete"),
    "mean_range": _window_query(
        f"SELECT symbol, ts, CASE WHEN t >= 13 THEN avg(high - low) OVER {_rows(14)} END AS mean_range FROM complete"
    ),
    "bollinger_bands": _window_query(f"""SELECT symbol, ts,
  CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} + 2 * stddev_pop(close) OVER {_rows(20)} END AS bb_upper,
  CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} - 2 * stddev_pop(close) OVER {_rows(20)} END AS bb_lower
FROM complete"""),
    "stochastic_k": _window_query(f"""SELECT symbol, ts,
  CASE WHEN t >= 13 AND max(high) OVER {_rows(14)} <> min(low) OVER {_rows(14)}
       THEN 100 * (close - min(low) OVER {_rows(14)}) / (max(high) OVER {_rows(14)} - min(low) OVER {_rows(14)}) END AS stoch_k
FROM complete"""),
    "obv": _window_query(f"""SELECT symbol, ts,
  sum(CASE WHEN close < prev THEN -volume ELSE volume END) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv
FROM (SELECT *, lag(close) OVER w AS prev FROM complete {W})"""),
    "cmf": _window_query(f"""SELECT symbol, ts,
  CASE WHEN t >= 19 AND sum(volume) OVER {_rows(20)} <> 0 THEN sum(m * volume) OVER {_rows(20)} / sum(volume) OVER {_rows(20)} END AS cmf
FROM (SELECT *, CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) END AS m FROM complete)"""),
    "rsi_simple": _window_query(f"""SELECT symbol, ts,
  CASE WHEN t < 13 THEN NULL WHEN l = 0 AND g > 0 THEN 100.0 WHEN l = 0 AND g = 0 THEN NULL ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM (SELECT *, avg(gain) OVER {_rows(14)} AS g, avg(loss) OVER {_rows(14)} AS l FROM (
  SELECT *, CASE WHEN close - lag(close) OVER w > 0 THEN close - lag(close) OVER w ELSE 0.0 END AS gain,
            CASE WHEN lag(close) OVER w - close > 0 THEN lag(close) OVER w - close ELSE 0.0 END AS loss
  FROM complete {W}))"""),
    "ema": with_ctes(DAILY, COMPLETE, EMA_REC, recursive=True)
    + "SELECT c.symbol, c.ts, CASE WHEN c.t >= 19 THEN r.y END AS ema_20 FROM complete c JOIN ema_r r USING (symbol, t)",
    "macd": with_ctes(DAILY, COMPLETE, MACD_REC, recursive=True) + """SELECT c.symbol, c.ts,
  CASE WHEN c.t >= 25 THEN r.e12 - r.e26 END AS macd, CASE WHEN c.t >= 33 THEN r.sig END AS macd_signal
FROM complete c JOIN macd_r r USING (symbol, t)""",
    "macd_unmasked": with_ctes(DAILY, COMPLETE, MACD_REC, recursive=True)
    + "SELECT c.symbol, c.ts, r.e12 - r.e26 AS macd, r.sig0 AS macd_signal FROM complete c JOIN macd_r r USING (symbol, t)",
    "rsi_wilder": with_ctes(DAILY, COMPLETE, RSI_REC, recursive=True) + """SELECT c.symbol, c.ts,
  CASE WHEN c.t < 13 THEN NULL WHEN r.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + r.g / r.l) END AS rsi_14
FROM complete c JOIN rsi_r r USING (symbol, t)""",
    "atr": with_ctes(DAILY, COMPLETE, TR, ATR_REC, recursive=True) + """SELECT c.symbol, c.ts, coalesce(r.a, 0.0) AS atr
FROM complete c LEFT JOIN atr_r r USING (symbol, t)""",
    "adx": with_ctes(DAILY, COMPLETE, TR, ADX_REC, recursive=True) + """SELECT c.symbol, c.ts, coalesce(r.a, 0.0) AS adx
FROM complete c LEFT JOIN adx_r r USING (symbol, t)""",
    "profit_by_day_of_year": _window_query(f"""SELECT * FROM (SELECT symbol, ts, CAST(dayofyear(ts) AS INTEGER) AS factor,
  CASE WHEN lag(close, 60) OVER w <> 0 THEN (close - lag(close, 60) OVER w) / lag(close, 60) OVER w * 100 END AS profit
FROM complete {W}) WHERE profit IS NOT NULL"""),
    "profit_by_year": _window_query(f"""SELECT * FROM (SELECT symbol, ts, CAST(year(ts) AS INTEGER) AS factor,
  CASE WHEN lag(close, 60) OVER w <> 0 THEN (close - lag(close, 60) OVER w) / lag(close, 60) OVER w * 100 END AS profit
FROM complete {W}) WHERE profit IS NOT NULL"""),
    "profit_by_stochastic_bucket": _window_query(f"""SELECT * FROM (SELECT symbol, ts,
  round_even(CASE WHEN t >= 13 AND max(high) OVER {_rows(14)} <> min(low) OVER {_rows(14)}
       THEN 100 * (close - min(low) OVER {_rows(14)}) / (max(high) OVER {_rows(14)} - min(low) OVER {_rows(14)}) END / 10, 0) * 10 AS factor,
  CASE WHEN lag(close, 60) OVER w <> 0 THEN (close - lag(close, 60) OVER w) / lag(close, 60) OVER w * 100 END AS profit
FROM complete {W}) WHERE profit IS NOT NULL AND factor IS NOT NULL"""),
    "profit_by_rsi_bucket": _window_query(f"""SELECT * FROM (SELECT symbol, ts,
  round_even(CASE WHEN t < 13 THEN NULL WHEN l = 0 AND g > 0 THEN 100.0 WHEN l = 0 AND g = 0 THEN NULL
                  ELSE 100 - 100 / (1 + g / l) END / 10, 0) * 10 AS factor,
  CASE WHEN lag(close, 60) OVER w <> 0 THEN (close - lag(close, 60) OVER w) / lag(close, 60) OVER w * 100 END AS profit
FROM (SELECT *, avg(gain) OVER {_rows(14)} AS g, avg(loss) OVER {_rows(14)} AS l FROM (
  SELECT *, CASE WHEN close - lag(close) OVER w > 0 THEN close - lag(close) OVER w ELSE 0.0 END AS gain,
            CASE WHEN lag(close) OVER w - close > 0 THEN lag(close) OVER w - close ELSE 0.0 END AS loss
  FROM complete {W})) {W}) WHERE profit IS NOT NULL AND factor IS NOT NULL"""),
    "profit_by_macd": with_ctes(DAILY, COMPLETE, MACD_REC, recursive=True) + f"""SELECT * FROM (
  SELECT c.symbol, c.ts, r.e12 - r.e26 AS factor,
    CASE WHEN lag(c.close, 60) OVER w <> 0 THEN (c.close - lag(c.close, 60) OVER w) / lag(c.close, 60) OVER w * 100 END AS profit
  FROM complete c JOIN macd_r r USING (symbol, t) WINDOW w AS (PARTITION BY c.symbol ORDER BY c.ts))
WHERE profit IS NOT NULL""",
    "profit_by_macd_signal": with_ctes(DAILY, COMPLETE, MACD_REC, recursive=True) + """SELECT * FROM (
  SELECT c.symbol, c.ts, r.sig0 AS factor,
    CASE WHEN lag(c.close, 60) OVER w <> 0 THEN (c.close - lag(c.close, 60) OVER w) / lag(c.close, 60) OVER w * 100 END AS profit
  FROM complete c JOIN macd_r r USING (symbol, t) WINDOW w AS (PARTITION BY c.symbol ORDER BY c.ts))
WHERE profit IS NOT NULL""",
    "vn_bars": with_ctes(VN) + "SELECT * FROM vn",
    "kline_bars": with_ctes(KLINES) + "SELECT * FROM klines",
    "routed_daily_bars": with_ctes(DAILY, COMPLETE, VN, KLINES) + """SELECT c.symbol, i.market, i.currency, c.ts, c.open, c.high, c.low, c.close, c.volume
FROM complete c JOIN instruments i ON i.symbol = c.symbol AND i.market = 'US'
UNION ALL
SELECT v.symbol, i.market, i.currency, v.ts, v.open, v.high, v.low, v.close, v.volume
FROM vn v JOIN instruments i ON i.symbol = v.symbol AND i.market = 'VN'
UNION ALL
SELECT k.symbol, i.market, i.currency, k.ts, k.open, k.high, k.low, k.close, k.volume
FROM klines k JOIN instruments i ON i.symbol = k.symbol AND i.market = 'CRYPTO' WHERE k.bar_interval = '1d'""",
    "index_with_fallback": with_ctes(DAILY, """inst AS (SELECT symbol, fallback_symbol FROM instruments WHERE fallback_symbol IS NOT NULL),
own AS (SELECT i.symbol FROM inst i WHERE EXISTS (SELECT 1 FROM daily d WHERE d.symbol = i.symbol))""") + """SELECT d.symbol, d.symbol AS source_symbol, d.ts, d.open, d.high, d.low, d.close, d.volume
FROM daily d WHERE d.symbol IN (SELECT symbol FROM own)
UNION ALL
SELECT i.symbol, i.fallback_symbol, d.ts, d.open, d.high, d.low, d.close, d.volume
FROM inst i JOIN daily d ON d.symbol = i.fallback_symbol WHERE i.symbol NOT IN (SELECT symbol FROM own)""",
    "symbol_qualify": """SELECT raw_symbol,
  CASE WHEN length(raw_symbol) = 3 AND NOT starts_with(raw_symbol, '^') AND raw_symbol = upper(raw_symbol)
        AND raw_symbol <> lower(raw_symbol) AND NOT ends_with(raw_symbol, '.VN')
       THEN raw_symbol || '.VN' ELSE raw_symbol END AS qualified
FROM (SELECT symbol AS raw_symbol FROM bar_feed UNION SELECT symbol FROM vn_quotes_raw)""",
    "watchlist_resolve": """SELECT entry_id, list_name, s AS symbol, replace(s, '.VN', '') AS bare_symbol, contains(s, '.VN') AS vn,
  CASE WHEN contains(s, '.VN') THEN 'VND' ELSE 'USD' END AS currency,
  s IN (SELECT symbol FROM instruments) AS known
FROM (SELECT entry_id, list_name, upper(trim(symbol)) AS s FROM watchlist)""",
    "macro_panel": with_ctes(PANEL) + "SELECT ts, dxy, sp500 FROM panel",
    "macro_enrich": with_ctes(DAILY, COMPLETE, PANEL) + """SELECT symbol, ts, close,
  coalesce(last_value(dxy IGNORE NULLS) OVER r, first_value(dxy IGNORE NULLS) OVER a) AS dxy,
  coalesce(last_value(sp500 IGNORE NULLS) OVER r, first_value(sp500 IGNORE NULLS) OVER a) AS sp500
FROM (SELECT c.symbol, c.ts, c.close, p.dxy, p.sp500 FROM complete c LEFT JOIN panel p USING (ts))
WINDOW r AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       a AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""",
    "summary_stats": with_ctes(DAILY, COMPLETE, RETURNS, """long AS (
  SELECT * FROM (SELECT symbol, open, high, low, close, volume, log_return FROM returns) UNPIVOT INCLUDE NULLS (value FOR column_name IN (open, high, low, close, volume, log_return))
)""") + """SELECT symbol, column_name, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY ALL""",
    "shape_stats": with_ctes(DAILY, COMPLETE, RETURNS, """long AS (
  SELECT * FROM (SELECT symbol, open, high, low, close, volume, log_return FROM returns) UNPIVOT INCLUDE NULLS (value FOR column_name IN (open, high, low, close, volume, log_return))
),
dev AS (SELECT *, value - avg(value) OVER (PARTITION BY symbol, column_name) AS d FROM long),
mom AS (
  SELECT symbol, column_name, CAST(count(value) AS DOUBLE) AS n,
    avg(d * d) AS m2, avg(d * d * d) AS m3, avg(d * d * d * d) AS m4
  FROM dev GROUP BY ALL
)""") + """SELECT symbol, column_name,
  CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
  CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0 ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM mom""",
    "correlation_matrix": with_ctes(DAILY, COMPLETE, RETURNS, """cols AS (SELECT unnest(['open', 'high', 'low', 'close', 'volume', 'log_return']) AS c),
long AS (
  SELECT * FROM (SELECT symbol, ts, open, high, low, close, volume, log_return FROM returns) UNPIVOT INCLUDE NULLS (value FOR column_name IN (open, high, low, close, volume, log_return))
)""") + """SELECT a.symbol, a.column_name AS col_a, b.column_name AS col_b,
  CASE WHEN a.column_name = b.column_name THEN CASE WHEN regr_sxx(a.value, b.value) > 0 THEN 1.0 END
       WHEN regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0
       THEN regr_sxy(a.value, b.value) / sqrt(regr_sxx(a.value, b.value) * regr_syy(a.value, b.value)) END AS r
FROM long a JOIN long b ON a.symbol = b.symbol AND a.ts = b.ts
GROUP BY a.symbol, a.column_name, b.column_name""",
    "return_density": with_ctes(DAILY, COMPLETE, RETURNS, """v AS (SELECT symbol, log_return AS x FROM returns WHERE log_return IS NOT NULL),
st AS (
  SELECT symbol, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY symbol HAVING stddev_samp(x) > 0
),
grid AS (SELECT symbol, n, s * pow(n, -0.2) AS h, j, lo + j * (hi - lo) / 199 AS gx FROM st, generate_series(0, 199) g(j))""") + """SELECT grid.symbol, CAST(j AS INTEGER) AS j, gx AS x,
  sum(exp(-((gx - x) / h) * ((gx - x) / h) / 2)) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON grid.symbol = v.symbol GROUP BY grid.symbol, j, gx, n, h""",
    "return_histogram": with_ctes(DAILY, COMPLETE, RETURNS, """v AS (SELECT symbol, log_return AS x FROM returns WHERE log_return IS NOT NULL),
st AS (SELECT symbol, min(x) AS lo, max(x) AS hi, CAST(ceil(log2(count(*))) + 1 AS INTEGER) AS k FROM v GROUP BY symbol),
bins AS (
  SELECT symbol, lo, hi, k, b AS bin FROM st, generate_series(1, CASE WHEN hi = lo THEN 1 ELSE k END) g(b)
)""") + """SELECT bins.symbol, CAST(bin AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * (hi - lo) / k END AS lower,
  CASE WHEN hi = lo OR bin = k THEN hi ELSE lo + bin * (hi - lo) / k END AS upper,
  (SELECT count(*) FROM v WHERE v.symbol = bins.symbol AND (hi = lo OR (
      x >= lo + (bin - 1) * (hi - lo) / k AND (x < lo + bin * (hi - lo) / k OR bin = k)))) AS count
FROM bins""",
    "weekday_box_stats": with_ctes(DAILY, COMPLETE, RETURNS, """v AS (
  SELECT symbol, isodow(ts) - 1 AS weekday, dayname(ts) AS day_name, log_return AS x
  FROM returns WHERE log_return IS NOT NULL AND isodow(ts) <= 5
),
q AS (
  SELECT symbol, weekday, any_value(day_name) AS day_name, count(*) AS n, quantile_cont(x, 0.25) AS q1,
    quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v GROUP BY symbol, weekday
)""") + """SELECT q.symbol, CAST(q.weekday AS INTEGER) AS weekday, q.day_name, q.n, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v USING (symbol, weekday) GROUP BY ALL""",
    "classification_metrics": with_ctes(DAILY, COMPLETE, LABELLED_SCORES) + """SELECT model_name, tp + fp + tn + fn AS n,
  coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0), 0.0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM cm""",
    "confusion_matrix": with_ctes(DAILY, COMPLETE, LABELLED_SCORES) + """SELECT model_name, 0 AS actual, 0 AS predicted, tn AS count FROM cm
UNION ALL SELECT model_name, 0, 1, fp FROM cm
UNION ALL SELECT model_name, 1, 0, fn FROM cm
UNION ALL SELECT model_name, 1, 1, tp FROM cm""",
    "class_report": with_ctes(DAILY, COMPLETE, LABELLED_SCORES, """f AS (
  SELECT model_name, CAST(tp + fp + tn + fn AS BIGINT) AS total, CAST(tp + fn AS BIGINT) AS s1, CAST(tn + fp AS BIGINT) AS s0,
    coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS r1,
    coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0.0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0.0) AS r0,
    coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1_1,
    coalesce(CAST(2 * tn AS DOUBLE) / nullif(2 * tn + fn + fp, 0), 0.0) AS f1_0,
    coalesce(CAST(tp + tn AS DOUBLE) / nullif(tp + fp + tn + fn, 0), 0.0) AS acc
  FROM cm
)""") + """SELECT model_name, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model_name, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model_name, 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT model_name, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0.0),
  coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0.0), coalesce((f1_0 * s0 + f1_1 * s1) / nullif(total, 0), 0.0), total FROM f""",
    "roc_auc": with_ctes(DAILY, COMPLETE, LABELLED_SCORES, """ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_name, symbol ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, symbol, probability) - 1) / 2.0 AS r_sym,
            rank() OVER (PARTITION BY model_name ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2.0 AS r_all
  FROM scored
)""") + """SELECT model_name, symbol, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg,
  CASE WHEN count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 THEN
    (sum(r_sym) FILTER (WHERE target = 1) - count(*) FILTER (WHERE target = 1) * (count(*) FILTER (WHERE target = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE target = 1) * count(*) FILTER (WHERE target = 0)) END AS auc
FROM ranked GROUP BY model_name, symbol
UNION ALL
SELECT model_name, NULL, count(*) FILTER (WHERE target = 1), count(*) FILTER (WHERE target = 0),
  CASE WHEN count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0 THEN
    (sum(r_all) FILTER (WHERE target = 1) - count(*) FILTER (WHERE target = 1) * (count(*) FILTER (WHERE target = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE target = 1) * count(*) FILTER (WHERE target = 0)) END
FROM ranked GROUP BY model_name""",
    "probability_year_stats": """SELECT model_name, symbol, CAST(year(ts) AS INTEGER) AS year, max(probability) AS max_p,
  min(probability) AS min_p, avg(probability) AS mean_p, count(*) AS n
FROM model_scores GROUP BY ALL""",
    "directional_confidence": """SELECT model_name, symbol, ts,
  CASE WHEN probability > 0.5 THEN 'BULLISH' ELSE 'BEARISH' END AS direction,
  CASE WHEN probability > 0.5 THEN 100 * probability ELSE 100 * (1 - probability) END AS confidence
FROM model_scores""",
    "quantile_thresholds": """SELECT model_name, symbol, count(*) AS n, quantile_cont(probability, 0.65) AS entry,
  quantile_cont(probability, 0.30) AS exit
FROM model_scores GROUP BY ALL""",
    "hysteresis_signal": with_ctes(SIGNALS) + "SELECT model_name, symbol, ts, probability, signal FROM signals",
    "exposure": with_ctes(SIGNALS) + """SELECT model_name, symbol, count(*) FILTER (WHERE signal = 1) AS bars_long, count(*) AS bars,
  100.0 * count(*) FILTER (WHERE signal = 1) / count(*) AS exposure_pct
FROM signals GROUP BY ALL""",
    "strategy_ledger": with_ctes(
        DAILY, SIGNALS,
        """src AS (SELECT s.model_name, s.symbol, s.ts, d.close, s.signal FROM signals s JOIN daily d USING (symbol, ts) WHERE d.close IS NOT NULL)""",
        ledger_sql("src", "model_name, symbol", "10000.0", "0.001"),
    ) + """SELECT model_name, symbol, ts, close, signal, asset_return, position, trade, cost, strategy_return,
  equity_strategy, equity_buy_hold FROM ledger""",
    "portfolio_backtest": with_ctes(
        DAILY, SIGNALS,
        """src AS (SELECT s.model_name, s.symbol, s.ts, d.close, s.signal FROM signals s JOIN daily d USING (symbol, ts) WHERE d.close IS NOT NULL)""",
        ledger_sql("src", "model_name, symbol", "10000.0", "0.001"),
        """days AS (SELECT model_name, ts, count(*) AS n_symbols, count(*) FILTER (position = 1) AS n_long,
  avg(strategy_return) AS strategy_return, avg(asset_return) AS buy_hold_return FROM ledger GROUP BY ALL)""",
        """account AS (SELECT *, 10000 * product(1 + strategy_return) OVER w AS equity_strategy, 10000 * product(1 + buy_hold_return) OVER w AS equity_buy_hold
  FROM days WINDOW w AS (PARTITION BY model_name ORDER BY ts))""",
    ) + """SELECT *, 1 - equity_strategy / max(equity_strategy) OVER (PARTITION BY model_name ORDER BY ts) AS drawdown FROM account""",
    "ranking_track_record": with_ctes(
        DAILY, COMPLETE,
        """moves AS (SELECT symbol, ts, CASE WHEN close <> 0 THEN lead(close) OVER (PARTITION BY symbol ORDER BY ts) / close - 1 END AS next_return FROM complete)""",
        """ranked AS (SELECT model_name, ts, next_return,
  row_number() OVER (PARTITION BY model_name, ts ORDER BY round_even(100 * probability, 2) DESC, symbol) AS place
  FROM model_scores LEFT JOIN moves USING (symbol, ts))""",
    ) + """SELECT model_name, ts, count(*) AS n_scored, count(next_return) FILTER (place <= 15) AS n_picks,
  avg(next_return) FILTER (place <= 15) AS pick_return, avg(next_return) AS all_return,
  avg(CASE WHEN next_return > 0 THEN 1.0 ELSE 0.0 END) FILTER (place <= 15 AND next_return IS NOT NULL) AS hit_rate
FROM ranked GROUP BY ALL HAVING n_picks > 0""",
    "drawdown": with_ctes(
        DAILY, SIGNALS,
        """src AS (SELECT s.model_name, s.symbol, s.ts, d.close, s.signal FROM signals s JOIN daily d USING (symbol, ts) WHERE d.close IS NOT NULL)""",
        ledger_sql("src", "model_name, symbol", "10000.0", "0.001"),
    ) + "SELECT model_name, symbol, ts, dd_strategy, dd_buy_hold FROM dd",
    "performance_summary": with_ctes(
        DAILY, SIGNALS,
        """src AS (SELECT s.model_name, s.symbol, s.ts, d.close, s.signal FROM signals s JOIN daily d USING (symbol, ts) WHERE d.close IS NOT NULL)""",
        ledger_sql("src", "model_name, symbol", "10000.0", "0.001"),
    ) + "SELECT * FROM perf",
    "sma_crossover_backtest": with_ctes(
        DAILY, COMPLETE,
        f"""src AS (
  SELECT symbol, ts, close,
    coalesce(CAST(CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} END > CASE WHEN t >= 49 THEN avg(close) OVER {_rows(50)} END AS INTEGER), 0) AS signal
  FROM complete
)""",
        ledger_sql("src", "symbol", "10000.0", "0.001"),
    ) + "SELECT *, total_return > buy_hold_return AS beats FROM perf",
    "recommendation": with_ctes(
        DAILY, COMPLETE, TR, ATR_REC,
        """atrs AS (SELECT c.symbol, c.ts, c.close, coalesce(r.a, 0.0) AS atr FROM complete c LEFT JOIN atr_r r USING (symbol, t))""",
        """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, symbol ORDER BY ts DESC) AS rn FROM model_scores) WHERE rn = 1)""",
        recursive=True,
    ) + """SELECT l.model_name, l.symbol, l.ts, l.probability, a.close,
  CASE WHEN probability >= 0.42 THEN 'BULLISH' WHEN probability < 0.25 THEN 'BEARISH' ELSE 'NEUTRAL' END AS stance,
  CASE WHEN probability >= 0.42 THEN a.close - 0.2 * a.atr END AS zone_low,
  CASE WHEN probability >= 0.42 THEN a.close + 0.2 * a.atr END AS zone_high,
  CASE WHEN probability >= 0.25 THEN a.close - 1.5 * a.atr END AS stop,
  CASE WHEN probability >= 0.42 THEN a.close + 3 * a.atr END AS target
FROM latest l JOIN atrs a USING (symbol, ts)""",
    "rank_by_confidence": """SELECT model_name, CAST(rank AS INTEGER) AS rank, symbol, ts, confidence FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY confidence DESC, symbol) AS rank FROM (
    SELECT model_name, symbol, ts, round_even(100 * probability, 2) AS confidence FROM (
      SELECT *, row_number() OVER (PARTITION BY model_name, symbol ORDER BY ts DESC) AS rn FROM model_scores) WHERE rn = 1))
WHERE rank <= 15""",
}


# The feature table: every indicator joined on (symbol, t), macro closes
# filled along each symbol, rows with any undefined value dropped.
FEATURES = f"""win AS (
  SELECT symbol, t, ts, open, high, low, close, volume,
    CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} END AS sma_20,
    CASE WHEN t >= 49 THEN avg(close) OVER {_rows(50)} END AS sma_50,
    CASE WHEN t >= 13 AND max(high) OVER {_rows(14)} <> min(low) OVER {_rows(14)}
         THEN 100 * (close - min(low) OVER {_rows(14)}) / (max(high) OVER {_rows(14)} - min(low) OVER {_rows(14)}) END AS stoch_k,
    CASE WHEN lag(close, 10) OVER w <> 0 THEN (close - lag(close, 10) OVER w) / lag(close, 10) OVER w * 100 END AS roc,
    CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} + 2 * stddev_pop(close) OVER {_rows(20)} END AS bb_upper,
    CASE WHEN t >= 19 THEN avg(close) OVER {_rows(20)} - 2 * stddev_pop(close) OVER {_rows(20)} END AS bb_lower,
    sum(CASE WHEN close < prev THEN -volume ELSE volume END) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS obv,
    CASE WHEN t >= 19 AND sum(volume) OVER {_rows(20)} <> 0
         THEN sum(CASE WHEN high = low THEN 0.0 ELSE ((close - low) - (high - close)) / (high - low) END * volume) OVER {_rows(20)}
              / sum(volume) OVER {_rows(20)} END AS cmf
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM complete)
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
macro AS (
  SELECT symbol, ts,
    coalesce(last_value(dxy IGNORE NULLS) OVER r, first_value(dxy IGNORE NULLS) OVER a) AS dxy,
    coalesce(last_value(sp500 IGNORE NULLS) OVER r, first_value(sp500 IGNORE NULLS) OVER a) AS sp500
  FROM (SELECT c.symbol, c.ts, p.dxy, p.sp500 FROM complete c LEFT JOIN panel p USING (ts))
  WINDOW r AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         a AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
features AS (
  SELECT * FROM (
    SELECT w.symbol, w.ts, w.open, w.high, w.low, w.close, w.volume, w.sma_20, w.sma_50,
      CASE WHEN w.t >= 19 THEN e.y END AS ema_20,
      CASE WHEN w.t >= 25 THEN m.e12 - m.e26 END AS macd, CASE WHEN w.t >= 33 THEN m.sig END AS macd_signal,
      coalesce(ad.a, 0.0) AS adx,
      CASE WHEN w.t < 13 THEN NULL WHEN r.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + r.g / r.l) END AS rsi_14,
      w.stoch_k, w.roc, w.bb_upper, w.bb_lower, coalesce(atx.a, 0.0) AS atr, w.obv, w.cmf, mc.dxy, mc.sp500
    FROM win w
    JOIN ema_r e USING (symbol, t) JOIN macd_r m USING (symbol, t) JOIN rsi_r r USING (symbol, t)
    LEFT JOIN adx_r ad USING (symbol, t) LEFT JOIN atr_r atx USING (symbol, t)
    JOIN macro mc ON mc.symbol = w.symbol AND mc.ts = w.ts)
  WHERE COLUMNS(*) IS NOT NULL
)"""

FEATURE_CTES = (DAILY, COMPLETE, EMA_REC, MACD_REC, RSI_REC, TR, ATR_REC, ADX_REC, PANEL, FEATURES)

LABELLED = """labelled AS (
  SELECT *, lead(close) OVER w / close - 1 AS future_return, lead(close) OVER w AS nxt,
    row_number() OVER w AS pos, count(*) OVER (PARTITION BY symbol) AS n_all
  FROM features WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
forward AS (
  SELECT *, CAST(future_return > 0.0 AS INTEGER) AS target FROM labelled WHERE nxt IS NOT NULL
),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY ts)
                      <= floor(CAST(count(*) OVER (PARTITION BY symbol) AS DOUBLE) * CAST(0.8 AS DOUBLE))
                 THEN 'train' ELSE 'test' END AS split
  FROM forward
)"""

ORACLE_SQL.update(
    {
        "feature_table": with_ctes(*FEATURE_CTES, recursive=True) + "SELECT * FROM features",
        "forward_label": with_ctes(*FEATURE_CTES, LABELLED, recursive=True)
        + "SELECT symbol, ts, close, future_return, target FROM forward",
        "next_close_label": with_ctes(*FEATURE_CTES, recursive=True) + """SELECT symbol, ts,
  coalesce(CAST(lead(close) OVER (PARTITION BY symbol ORDER BY ts) > close AS INTEGER), 0) AS target FROM features""",
        "chronological_split": with_ctes(*FEATURE_CTES, LABELLED, recursive=True) + "SELECT symbol, ts, split FROM split",
        "label_distribution": with_ctes(*FEATURE_CTES, LABELLED, recursive=True)
        + "SELECT symbol, target, count(*) AS count FROM forward GROUP BY ALL",
        "class_weight": with_ctes(*FEATURE_CTES, LABELLED, recursive=True) + """SELECT symbol,
  count(*) FILTER (WHERE target = 0) AS negatives, count(*) FILTER (WHERE target = 1) AS positives,
  CAST(count(*) FILTER (WHERE target = 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE target = 1), 0) AS pos_weight
FROM split WHERE split = 'train' GROUP BY symbol""",
        "atr_trade_plan": with_ctes(
            *FEATURE_CTES,
            f"""mr AS (SELECT symbol, ts, CASE WHEN t >= 13 THEN avg(high - low) OVER {_rows(14)} END AS mean_range FROM complete)""",
            """latest AS (
  SELECT f.symbol, f.ts, f.close, CASE WHEN f.atr IS NULL OR f.atr = 0 THEN mr.mean_range ELSE f.atr END AS a
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn FROM features) f
  JOIN mr USING (symbol, ts) WHERE rn = 1
)""",
            recursive=True,
        ) + """SELECT symbol, ts, close, a AS atr, close - 0.2 * a AS zone_low, close + 0.2 * a AS zone_high,
  close - 1.5 * a AS stop, close + 3 * a AS target, (close - 1.5 * a - close) * 100 / close AS stop_pct,
  (close + 3 * a - close) * 100 / close AS target_pct,
  CASE WHEN a <> 0 THEN (close + 3 * a - close) / (close - (close - 1.5 * a)) END AS reward_risk
FROM latest""",
        "feature_align": with_ctes(
            *FEATURE_CTES,
            recursive=True,
        ) + f"""SELECT symbol, ts, close AS f1, avg(close) OVER {_rows(50)} AS f2, rsi_14 AS f3, 0.0 AS f4
FROM features""",
    }
)
