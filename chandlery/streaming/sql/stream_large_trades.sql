-- uses: sound_trades
SELECT exchange, symbol, trade_id, trade_time, price, quantity, avg(quantity) OVER history AS avg_quantity,
       (quantity - avg_quantity) / stddev_pop(quantity) OVER history AS zscore
FROM sound_trades
WINDOW history AS (
    PARTITION BY exchange, symbol ORDER BY ingested_at, trade_time, trade_id ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER history >= 10 AND min(quantity) OVER history < max(quantity) OVER history AND zscore > 2.5
