-- uses: daily_klines
SELECT exchange, trade_date, count(*) AS market_count, count(*) FILTER (move > 0) AS rising_count,
       count(*) FILTER (move < 0) AS falling_count, median(move) AS median_move_pct,
       first(symbol ORDER BY move DESC, symbol) AS best_symbol, max(move) AS best_move_pct,
       first(symbol ORDER BY move, symbol) AS worst_symbol, min(move) AS worst_move_pct
FROM (SELECT *, (day_close - day_open) / day_open * 100 AS move FROM daily_klines WHERE day_open > 0)
GROUP BY ALL
