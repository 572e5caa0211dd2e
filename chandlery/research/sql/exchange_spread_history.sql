-- uses: minute_spreads
SELECT symbol, date_trunc('hour', open_time) AS hour_start, count(*) AS shared_minutes,
       max(exchange_count) AS max_exchanges, avg(spread_pct) AS avg_spread_pct, max(spread_pct) AS max_spread_pct
FROM minute_spreads GROUP BY ALL
