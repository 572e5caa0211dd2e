-- The regime of every market day among the look-back's candles, for each run in regime_runs.
-- uses: minute_candles, regime_runs
WITH days AS (
    SELECT computed_at, exchange, symbol, open_time::DATE::TIMESTAMP AS trade_date,
           arg_min(open_price, open_time) AS day_open, max(high_price) AS day_high, min(low_price) AS day_low,
           arg_max(close_price, open_time) AS day_close, sum(volume) AS day_volume
    FROM minute_candles JOIN regime_runs ON open_time BETWEEN computed_at - INTERVAL 90 DAY AND computed_at
    GROUP BY ALL
),
returns AS (
    SELECT *, lag(day_close) OVER (PARTITION BY computed_at, exchange, symbol ORDER BY trade_date) AS previous,
           CASE WHEN previous > 0 AND day_close > 0 THEN ln(day_close / previous) ELSE 0 END AS day_return
    FROM days
),
rolling AS (
    SELECT *, stddev_samp(day_return) OVER (market ROWS 6 PRECEDING) * sqrt(365) AS vol_7d,
           stddev_samp(day_return) OVER (market ROWS 29 PRECEDING) * sqrt(365) AS vol_30d,
           nullif(avg(day_close) OVER (market ROWS 19 PRECEDING), 0) AS mean_close,
           avg(greatest(day_high - day_low, abs(day_high - previous), abs(day_low - previous)))
               OVER (market ROWS 13 PRECEDING) AS atr_14
    FROM returns
    WINDOW market AS (PARTITION BY computed_at, exchange, symbol ORDER BY trade_date)
)
SELECT exchange, symbol, trade_date, day_open, day_high, day_low, day_close, day_volume,
       round(day_return, 8) AS log_return, round(vol_7d, 6) AS realized_vol_7d, round(vol_30d, 6) AS realized_vol_30d,
       atr_14,
       CASE WHEN vol_7d > 1.5 * avg(vol_30d) OVER (market ROWS 29 PRECEDING) THEN 'volatile'
            WHEN (day_close - mean_close) / mean_close > 0.02 THEN 'trending_up'
            WHEN (day_close - mean_close) / mean_close < -0.02 THEN 'trending_down'
            ELSE 'ranging' END AS regime,
       computed_at
FROM rolling
WINDOW market AS (PARTITION BY computed_at, exchange, symbol ORDER BY trade_date)
QUALIFY previous IS NOT NULL
