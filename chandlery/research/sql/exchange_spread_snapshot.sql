-- uses: minute_spreads
SELECT * FROM minute_spreads QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol)
