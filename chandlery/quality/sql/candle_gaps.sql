-- uses: minute_candles
SELECT exchange, symbol, present + INTERVAL 1 MINUTE AS gap_start,
       lead(present) OVER (PARTITION BY exchange, symbol ORDER BY present) AS gap_end,
       date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM (SELECT DISTINCT exchange, symbol, date_trunc('minute', open_time) AS present FROM minute_candles)
QUALIFY missing_minutes > 0
