-- uses: minute_candles
SELECT *, day_close / nullif(first(day_close) OVER (PARTITION BY exchange, symbol ORDER BY trade_date), 0) * 100
              AS rebased
FROM (
    SELECT exchange, symbol, open_time::DATE AS trade_date, arg_max(close_price, open_time) AS day_close
    FROM minute_candles WHERE age_days <= 30 GROUP BY ALL
)
