-- uses: minute_candles, latest_volatility
WITH closes AS (
    SELECT symbol, open_time::DATE AS trade_date, first(close_price ORDER BY open_time DESC, exchange) AS day_close
    FROM minute_candles WHERE age_days <= 30 GROUP BY ALL
),
trends AS (
    SELECT symbol, arg_min(day_close, trade_date) AS first_close,
           round((arg_max(day_close, trade_date) - first_close) / nullif(first_close, 0) * 100, 1) AS trend_pct
    FROM closes GROUP BY symbol
)
SELECT exchange, symbol, 100 * realized_vol_30d AS vol_30d_pct, trend_pct,
       level || CASE WHEN trend_pct > cut THEN '_up' WHEN trend_pct < -cut THEN '_down' ELSE '_sideways' END AS regime
FROM (
    SELECT *, CASE WHEN realized_vol_30d > 0.4 THEN 'high_vol' ELSE 'low_vol' END AS level,
           CASE level WHEN 'low_vol' THEN 5 ELSE 10 END AS cut
    FROM latest_volatility JOIN trends USING (symbol)
)
