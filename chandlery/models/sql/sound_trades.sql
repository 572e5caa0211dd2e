-- Each trade as first delivered, if its price and quantity are positive.
SELECT * REPLACE (epoch_ms(trade_time) AS trade_time)
FROM bronze_trades
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, trade_id ORDER BY ingested_at) = 1
    AND price > 0 AND quantity > 0
