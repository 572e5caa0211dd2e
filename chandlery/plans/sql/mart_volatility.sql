-- uses: daily_returns
SELECT exchange, symbol, '1d' AS timeframe, trade_date::TIMESTAMP AS window_start,
       (trade_date + 1)::TIMESTAMP AS window_end,
       round(stddev_samp(log_return) OVER (market ROWS 6 PRECEDING) * sqrt(365), 6) AS realized_vol_7d,
       round(stddev_samp(log_return) OVER (market ROWS 29 PRECEDING) * sqrt(365), 6) AS realized_vol_30d,
       avg(greatest(day_high - day_low, abs(day_high - previous), abs(day_low - previous)))
           OVER (market ROWS 13 PRECEDING) AS avg_true_range
FROM daily_returns
WINDOW market AS (PARTITION BY exchange, symbol ORDER BY trade_date)
