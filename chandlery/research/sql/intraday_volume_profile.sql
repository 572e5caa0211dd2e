-- uses: hourly_bars
SELECT exchange, symbol, hour(hour_start)::INTEGER AS hour_of_day, count(*) AS day_count,
       avg(quote_volume) AS avg_hourly_vol
FROM hourly_bars GROUP BY ALL
