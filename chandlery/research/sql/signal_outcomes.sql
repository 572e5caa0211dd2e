-- uses: candle_signals, minute_candles
WITH moves AS (
    SELECT s.exchange, s.symbol, signal_type,
           CASE WHEN later.open_time > s.open_time AND s.close_price > 0 AND later.close_price > 0
                THEN (later.close_price - s.close_price) / s.close_price * 100 END AS move
    FROM candle_signals AS s ASOF JOIN minute_candles AS later
      ON later.exchange = s.exchange AND later.symbol = s.symbol AND s.open_time + INTERVAL 60 MINUTE >= later.open_time
)
SELECT exchange, symbol, signal_type, count(*) AS signal_count, count(move) AS measured_count,
       count(*) FILTER (move > 0) AS up_count, avg(move) AS avg_move_pct, avg(abs(move)) AS avg_abs_move_pct
FROM moves GROUP BY ALL
