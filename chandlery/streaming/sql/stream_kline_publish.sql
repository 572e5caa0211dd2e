-- uses: checked_messages
SELECT message_id, concat_ws(':', exchange, symbol, timeframe) AS record_key, exchange, symbol, timeframe,
       integers[1]::BIGINT AS open_time, integers[2]::BIGINT AS close_time,
       numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
       numbers[5] AS volume, numbers[6] AS quote_volume, integers[4]::INTEGER AS trade_count,
       (doc ->> '$.data.k.x')::BOOLEAN AS is_closed, integers[3]::BIGINT AS ts
FROM (
    SELECT *, regexp_replace(upper(doc ->> '$.data.k.s'), '^(.+)(USDT|BUSD|USDC|BTC|ETH|BNB)$', '\1/\2', 's') AS symbol,
           doc ->> '$.data.k.i' AS timeframe
    FROM checked_messages WHERE reason IS NULL
)
