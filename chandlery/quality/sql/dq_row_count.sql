-- uses: minute_candles
SELECT symbol, count(*) AS candles_24h FROM minute_candles WHERE age_days <= 1 GROUP BY ALL HAVING count(*) < 1000
