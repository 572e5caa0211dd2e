-- uses: mart_volatility
SELECT symbol, window_start::DATE AS trade_date, count(*) AS exchange_count, avg(realized_vol_7d) AS avg_vol_7d,
       avg(realized_vol_30d) AS avg_vol_30d
FROM mart_volatility GROUP BY ALL
