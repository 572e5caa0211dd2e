-- uses: data_health
SELECT symbol, max(latest) AS last_open_time, min(seconds_since_last) AS seconds_stale
FROM data_health WHERE timeframe = '1m' GROUP BY symbol HAVING seconds_stale > 7200
