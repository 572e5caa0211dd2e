-- Daily bars with the previous close and the log return.
-- uses: daily_klines
SELECT *, CASE WHEN previous > 0 AND day_close > 0 THEN ln(day_close / previous) ELSE 0 END AS log_return
FROM (
    SELECT *, lag(day_close, 1, day_close) OVER (PARTITION BY exchange, symbol ORDER BY trade_date) AS previous
    FROM daily_klines
)
