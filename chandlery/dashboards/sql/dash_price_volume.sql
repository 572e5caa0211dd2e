-- uses: daily_klines
SELECT symbol, trade_date, count(*) AS exchange_count, avg(day_close) AS avg_day_close,
       sum(day_volume) AS total_day_volume
FROM daily_klines GROUP BY ALL
