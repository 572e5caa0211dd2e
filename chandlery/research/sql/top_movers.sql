-- uses: minute_candles
SELECT *, row_number() OVER (ORDER BY abs(pct_change_24h) DESC NULLS LAST, exchange, symbol) AS mover_rank
FROM (
    SELECT exchange, symbol, first(open_price ORDER BY open_time) AS open_24h,
           last(close_price ORDER BY open_time) AS close_24h, max(high_price) AS high_24h, min(low_price) AS low_24h,
           (close_24h - open_24h) / nullif(open_24h, 0) * 100 AS pct_change_24h,
           sum(volume) AS volume_24h, sum(quote_volume) AS quote_volume_24h
    FROM minute_candles WHERE age_days <= 1 GROUP BY exchange, symbol
)
